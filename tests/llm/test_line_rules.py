import os
import re
from collections import Counter

import pytest

from paylake.llm.line_rules import clean_documents, judge, judge_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """The same counts, spelled out."""
    words = WORDS.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    marked = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    failed = len(words) < 10 or 100 * len(marked) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked), failed


@pytest.mark.parametrize("table", ["documents", "odd_documents", "clashing_documents", "no_documents"])
def test_counts(request, table):
    docs = request.getfixturevalue(table)
    for r in judge_documents(docs).collect():
        assert tuple(r.verdict)[:6] == counts(r.text or "")
        assert not (r.verdict.kept and r.verdict.base_failed)
    assert clean_documents(docs).columns == docs.columns


def test_repeats_next_to_each_other_and_apart():
    for text in ("a b c d e " * 3, "a a a a a a a", "a b c d e f g a b c d e x y c d e f g", "a b c d e a b c d"):
        assert judge(text)[4] == counts(text)[4]


def test_failing_lines_go_and_the_rest_stays():
    prose = "This is a sentence of some length, as people write them.\n" "It goes on in a second line that says something else."
    menu, noise = "Home | About us | Products | Contact", "Buy!!! now%%% cheap*** pills$$$"
    *_, kept, text = judge(f"{menu}\n{prose}\nAll rights reserved.\n{noise}")
    assert kept and text == prose
    assert not judge("\n".join([menu, noise] * 5 + [prose[:57]]))[6]


def test_sentences_may_use_the_words_of_site_furniture():
    sentences = [
        "My grandmother was baking cookies for all of us when the first snow fell.",
        "He learned JavaScript in a single summer and wrote a small game with it.",
        "The author held the copyright until her death, and then it went to her son.",
        "Few people subscribe to a printed paper now, but the village still has one.",
    ]
    for text in [*sentences, "\n".join(sentences)]:
        assert judge(text)[-2:] == (True, text)
    for line in ("Cookies", "Newsletter and login", "Please enable JavaScript to see this page.", "We use cookies to make this site better for you."):
        assert judge(f"{line}\n{sentences[0]}")[-1] == sentences[0]


def test_labelled_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).join(labels, "doc_id")
    seen = Counter((r.quality, r.kept) for r in judge_documents(docs).where("not verdict.base_failed").select("quality", "verdict.kept").collect())
    assert seen[1, True] >= 0.99 * (seen[1, True] + seen[1, False])
    assert seen[0, False] >= 0.9 * (seen[0, True] + seen[0, False])


@pytest.mark.parametrize(
    "sentence",
    [
        "I read more books in winter than in summer, and my sister does too.",
        "She asked me to sign up for the race in June, but I was ill that week.",
        "They share this view with most of their neighbours, who have lived here for years.",
        "The lawyer explained the terms of use of the old harbour to everybody in the hall.",
        "You can sign in at the front desk before you go up to the second floor.",
        "If you click here and there without a plan, the game will soon be over.",
    ],
)
def test_sentences_that_use_words_of_menus_stay(sentence):
    *_, kept, text = judge(sentence)
    assert kept and text == sentence


@pytest.mark.parametrize("line", ["© 2024 Acme", "Copyright © 2019 Example Ltd.", "Read more", "Click here to sign in", "See our privacy policy and terms of service.", "Sign up"])
def test_site_furniture_goes(line):
    prose = "This is a sentence of some length, as people write them in letters."
    assert judge(f"{prose}\n{line}")[-1] == prose
