import re
from collections import Counter, defaultdict

import pytest

from paylake.llm.divergence import source_divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def brute_force(docs, least_docs=3, top_terms=200):
    """The same answer from a full table of terms and sources."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    rows = []
    for lang, having in documents.items():
        terms = [t for t, n in having.items() if n >= least_docs]
        here = {source: c for (known, source), c in counts.items() if known == lang}
        total = Counter()
        for c in here.values():
            total.update(c)

        def shares(c):
            words = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 1) // (words + len(terms)) for t in terms}

        share, of_lang = {s: shares(c) for s, c in here.items()}, shares(total)
        gap = lambda p, q: (p - q) ** 2 // q
        for source, p in share.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in terms), other.encode()) for other, q in share.items() if other != source]
            ahead = [(-gap(p[t], of_lang[t]), t.encode()) for t in terms if here[source][t] and p[t] > of_lang[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(ahead)[:top_terms])):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


def check(docs, block_bytes=8 << 20, **settings):
    found = source_divergence(docs, **settings, block_bytes=block_bytes)
    assert found.columns == COLUMNS
    rows = [(d.text, d.lang, d.source) for d in docs.collect()]
    expected = brute_force(rows, **settings)
    assert sorted(map(tuple, found.collect())) == expected
    return expected


@pytest.mark.parametrize("block_bytes", [20_000, 8 << 20])
def test_against_full_tables(documents, block_bytes):
    assert check(documents, block_bytes) and check(documents, block_bytes, least_docs=1, top_terms=5)


@pytest.mark.parametrize("table", ["odd_documents", "clashing_documents", "no_documents"])
def test_odd_tables(request, table):
    check(request.getfixturevalue(table))
    check(request.getfixturevalue(table), least_docs=1)


def test_sources_without_terms(spark):
    rows = [("a b", "en", "x"), ("a b", "en", "y"), ("a c", "en", "z"), ("1 2 3", "en", "none"), (None, "de", "p"), ("q", "de", None), ("only one", "fr", "s")]
    assert len(check(spark.createDataFrame(rows, "text string, lang string, source string"))) >= 4 * 3 + 2
