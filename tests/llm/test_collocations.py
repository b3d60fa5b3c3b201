import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paylake.llm.collocations import SLOTS, _phrase_slots, _phrases, _summed, collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(docs, at_least, longest=5, top=2000):
    """The same answer from all phrases of all texts."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= at_least}
        absorbed = {p[i:j]: 0 for p in candidates for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        absorbed[p[i:j]] = max(absorbed[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            if absorbed.get(p, -1) < a:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def found(docs, **settings):
    result = collocations(docs, **settings)
    assert result.columns == COLUMNS
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("at_least, shards, top", [(5, 4, 2000), (12, 3, 40), (100, 1, 2000)])
def test_against_all_phrases(documents, at_least, shards, top):
    rows = [(d.text, d.lang) for d in documents.collect()]
    expected = brute_force(rows, at_least, top=top)
    assert expected and found(documents, at_least=at_least, shards=shards, top=top, block_bytes=50_000) == expected


def test_a_phrase_that_becomes_frequent_in_the_last_shard(spark):
    """Made-up rows: every length reaches the threshold only at the end of its own cycle."""
    rows = [("the cat sat on mats. the cat", "en")] * 8 + [("a a a a a a, b a", None), ("ß É é\tÉ\x0bx", "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    for shards in (2, 4, 8):
        assert found(docs, at_least=8, shards=shards) == brute_force(rows, 8)
    assert found(docs, at_least=1) == brute_force(rows, 1)


def test_phrases_that_share_a_slot(spark):
    """Made-up words: "w7369" is frequent at once and shares its slot with "w279 w279", whose word comes a shard later."""
    both = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "phrase": ["w7369", "w279 w279"]})
    assert [batch.num_rows for batch in _phrase_slots(iter([both]))] == [1]
    rows = [("w7369 " * 5, "en"), ("w279 " * 9, "en"), ("another text", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    assert found(docs, at_least=3) == brute_force(rows, 3)


def test_rare_phrases_are_not_handed_on():
    """Made-up text: of its many phrases only the frequent ones become rows, once for all blocks of a task."""
    frequent = np.zeros(SLOTS, bool)
    known = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "phrase": ["red", "fox", "red fox"]})
    frequent[next(_phrase_slots(iter([known]))).column("slot").to_numpy()] = True
    blocks = (batch for _ in range(3) for batch in _phrases("en", [b"the Red fox saw a red\tfox", b"red. fox"], 5, frequent))
    rows = [(r["phrase"], r["words"], r["n"]) for batch in _summed(blocks) for r in batch.to_pylist()]
    assert sorted(rows) == [(b"", 0, 27), (b"fox", 1, 9), (b"red", 1, 9), (b"red fox", 2, 6)]


@pytest.mark.parametrize("table", ["odd_documents", "clashing_documents", "no_documents"])
def test_odd_tables(request, table):
    docs = request.getfixturevalue(table)
    assert found(docs, at_least=2) == brute_force([(d.text, d.lang) for d in docs.collect()], 2)


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts as a far larger corpus would have them."""
    from paylake.llm import collocations as module

    big = 10**15
    phrases = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, 3 * big), ("en", "b", 1, big + 7)], "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", 700 * big)], "lang string, total long")
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: (phrases, totals))
    assert collocations(phrases).first().score == 1000 * big * 700 * big // (3 * big * (big + 7))
