"""Line-first cleaning of documents.

Every line is judged on its own by rules about punctuation, navigation and
boilerplate. Failing lines are removed, and a document that loses too much of its
text with them is rejected. Some counts over the whole document reject it outright.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Words that do nothing but part the items of a menu or a breadcrumb trail.
SEPARATORS = frozenset({"|", "||", "•", "·", "»", "«", "›", "‹", "→", ">", ">>", "/", "::", "¦"})
#: Phrases that only site furniture has; a short line with one of them is boilerplate.
BOILERPLATE = re.compile(
    r"©|\b(all rights reserved|lorem ipsum|(accept|allow|reject|manage) (all |our |the )?cookies|(we|(web)?site|page) uses? cookies"
    r"|cookie (policy|settings|preferences|notice)|(enable|activate|turn on) javascript|javascript (is )?(disabled|required)"
    r"|copyright (\(c\) ?)?\d{4}|(subscribe to|sign up for|join) (our|the) newsletter)\b",
    re.IGNORECASE,
)
#: Words that sentences use too; a short line needs two of them, or one and very few words or no sentence end.
FURNITURE_WORDS = re.compile(
    r"\b(cookies?|copyright|javascript|log ?in|subscribe|newsletter|terms of (?:use|service)|privacy policy|click here|read more|sign (?:in|up)"
    r"|share (?:this|on)|skip to)\b",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"[.!?…。！？।][\"'”’»)\]]*\s*\Z")
_NOISY = re.compile(r"[#*$%&|<>!?=~^_]{2,}(?!\S)")
_STOPS = re.compile(r"[.,;:!?…。，！？؟।]")
_WINDOW = 5

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, text string"
)


def failing_rule(line: str, words: list[str]) -> str | None:
    """The first rule that a line with words fails, or None."""
    parts = sum(map(SEPARATORS.__contains__, words))
    if parts >= 2 and 6 * parts >= len(words):
        return "navigation"
    if len(words) > 2 and 10 * len(_NOISY.findall(line)) > 3 * len(words):
        return "punctuation"
    if len(words) >= 40 and not _STOPS.search(line):
        return "punctuation"
    if len(words) >= 10 and 2 * sum(map(eq, words, words[1:])) > len(words):
        return "boilerplate"
    if len(words) <= 25 and BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) <= 25 and (signs := set(map(str.lower, FURNITURE_WORDS.findall(line)))):
        if len(signs) > 1 or len(words) <= 4 or not _SENTENCE_END.search(line):
            return "boilerplate"
    return None


def repeated_words(words: list) -> int:
    """Words covered by runs of five words that occur twice or more in the text."""
    if len(words) <= _WINDOW:
        return 0
    runs = list(zip(*(words[i:] for i in range(_WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, end = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            covered += at + _WINDOW - max(at, end)
            end = at + _WINDOW
    return covered


def judge(text: str, most_lost: float = 0.5) -> tuple:
    """Counts over the whole text, whether it fails on them, whether it is kept, and its cleaned text."""
    words = text.encode().split()  # bytes part at ASCII white space only
    spaces = sum(text.count(c) for c in SPACE)
    lines = text.split("\n")
    with_words = [line for line in lines if line.strip(SPACE)]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)

    kept_lines, lost = [], 0
    for line in lines:
        own = line.split()
        if own and failing_rule(line, own):
            lost += len(line)
        else:
            kept_lines.append(line)
    kept = not failed and lost <= most_lost * len(text)
    return (
        len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS), len(with_words) - len(set(with_words)),
        repeats, failed, kept, "\n".join(kept_lines),
    )


def judge_documents(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """docs with a column verdict: a struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and text (without the failing lines, or NULL where no line fails).

    base_failed: fewer than ten words, or over a fifth of them in repeated runs
    of five. Such documents are not kept, nor are those that lose more than
    most_lost of their characters with failing lines. NULL text counts as empty.
    Every row gets a verdict, repeated ones too. An input column verdict is replaced.
    """

    @F.pandas_udf(RESULT)
    def verdicts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        for series in texts:
            judged = pd.DataFrame([judge(t or "", most_lost) for t in series], columns=names)
            # Most texts stay as they are; those need not travel back.
            yield judged.assign(text=judged["text"].where(judged["text"] != series.fillna("").values, None))

    return docs.withColumn("verdict", verdicts("text"))


def clean_documents(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """The documents that are kept, without their failing lines; n_chars follows the text where it exists."""
    judged = judge_documents(docs.select(F.struct("*").alias("doc"), "text"), most_lost).where("verdict.kept")
    text = F.coalesce("verdict.text", "doc.text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return judged.select(*(changed[c].alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns))
