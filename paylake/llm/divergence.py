"""How the sources of a language differ in their words, from an index built in one pass.

Each task collects postings, the words of its texts with their documents, until a
block is full, and hands them on as a run sorted by term. Runs are dealt to shards
by the hash of the term; there Spark's sort merges them through a heap, spilling to
disk where they don't fit, and one pass over the merged postings adds up
frequencies. Differences between two sources are first summed as if they had no term
in common, which takes only how many terms have which count, and then
corrected by a stream over the terms that they share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.sorted_groups import starts_of, whole_groups
from paylake.llm.tables import whole_text
from paylake.sources.shared import stored

_UNIT = 1_000_000_000
#: A-Z in lower case; every other ASCII character but a-z becomes a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_RUN = "lang string, term binary, source string, count long, docs long"
_MERGED = "lang string, term binary, source string, count long, in_lang long, first int"
_SHARED = "lang string, source string, item string, high long, low long"


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _run(lang: str, sources: list[str], texts: list[bytes]) -> pa.RecordBatch:
    """Postings of a block of one language, by source: a run sorted by term."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = [np.fromiter(map(numbers.__getitem__, text.translate(_LETTERS).split()), np.int64) for text in texts]
    terms = sorted(numbers)
    place = np.empty(len(terms), np.int64)
    place[np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms))] = np.arange(len(terms))
    names = sorted(set(sources))
    source_of = np.array([names.index(s) for s in sources]) if len(names) < 50 else np.searchsorted(np.array(names, object), np.array(sources, object))
    document = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    # Sorted by term, source and document at once: one number holds all three.
    order = np.argsort(source_of, kind="stable")
    in_order = np.empty(len(order), np.int64)
    in_order[order] = np.arange(len(order))
    postings, counts = np.unique(place[np.concatenate(words)] * len(texts) + in_order[document], return_counts=True)
    term, source = postings // len(texts), source_of[order[postings % len(texts)]]
    starts = np.flatnonzero(np.diff(term * len(names) + source, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(starts)), pa.array(terms, pa.binary()).take(pa.array(term[starts])), pa.array(names, pa.string()).take(pa.array(source[starts])),
         pa.array(_sums(counts, starts)), pa.array(_sums(np.ones(len(counts), np.int64), starts))],
        ["lang", "term", "source", "count", "docs"],
    )


def _runs(block_bytes: int) -> Callable:
    """mapInArrow function: sorted runs of the postings of (lang, source, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: ([], [])), 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                text = text.as_py()
                held[lang][0].append(source)
                held[lang][1].append(text)
                size += len(text)
                if size >= block_bytes:
                    yield from (_run(known, *block) for known, block in held.items())
                    held.clear()
                    size = 0
        yield from (_run(known, *block) for known, block in held.items())

    return run


def _merge(least_docs: int) -> Callable:
    """mapInArrow function: merged runs to the frequencies of terms in at least least_docs documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["lang", "term"]):
            counts, docs = (table.column(c).to_numpy() for c in ("count", "docs"))
            terms, groups = starts_of(table, ["lang", "term"]), starts_of(table, ["lang", "term", "source"])
            term_of = np.searchsorted(terms, groups, "right") - 1
            kept = _sums(docs, terms)[term_of] >= least_docs
            found = table.select(["lang", "term", "source"]).take(pa.array(groups[kept]))
            added = {"count": _sums(counts, groups)[kept], "in_lang": _sums(counts, terms)[term_of][kept], "first": np.isin(groups, terms)[kept].astype(np.int32)}
            for name, values in added.items():
                found = found.append_column(name, pa.array(values))
            yield from found.combine_chunks().to_batches()

    return run


def term_frequencies(docs: DataFrame, least_docs: int = 3, block_bytes: int = 8 << 20) -> DataFrame:
    """lang, term, source and count for terms in at least least_docs documents of a language.

    in_lang is the term's count in the whole language, and first is 1 on one row of each term.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), whole_text().cast("binary").alias("text"))
    runs = texts.mapInArrow(_runs(block_bytes), _RUN)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return merged.mapInArrow(_merge(least_docs), _MERGED).withColumn("term", F.col("term").cast("string"))


def _share(count: str, total: str) -> Column:
    """A term's share of all words in billionths, with one more occurrence of every term; never 0."""
    return F.expr(f"1 + ({_UNIT} * CAST({count} + 1 AS DECIMAL(20, 0))) DIV CAST(greatest({total} + terms, 1) AS DECIMAL(20, 0))")


def _gap(p: str, q: str) -> str:
    """How far share p is from share q, in SQL."""
    return f"((({p}) - ({q})) * (({p}) - ({q})) DIV ({q}))"


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: per two sources, what their shared terms add to the sum over separate ones.

    Sums are returned in two halves of 32 bits, so that they can't overflow.
    """
    gap = lambda p, q: (p - q) ** 2 // q
    for table in whole_groups(batches, ["lang", "term"]):
        p, absent = (table.column(c).to_numpy() for c in ("p", "absent"))
        starts = starts_of(table, ["lang", "term"])
        ends = np.repeat(np.append(starts[1:], len(p)), np.diff(np.append(starts, len(p))))
        keys = table.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([])
        names = {key: i for i, key in enumerate(zip(*(keys.column(c).to_pylist() for c in ("lang", "source"))))}
        group = np.fromiter((names[k] for k in zip(table.column("lang").to_pylist(), table.column("source").to_pylist())), np.int64, len(p))
        pairs, highs, lows = [], [], []
        rows = np.arange(len(p))
        step = 1
        while len(rows := rows[rows + step < ends[rows]]):
            for x, y in ((rows, rows + step), (rows + step, rows)):
                more = gap(p[x], p[y]) - gap(p[x], absent[y]) - gap(absent[x], p[y]) + gap(absent[x], absent[y])
                found, at = np.unique(group[x] * len(names) + group[y], return_inverse=True)
                for half, sums in ((more >> 32, highs), (more & 0xFFFFFFFF, lows)):
                    sums.append(np.zeros(len(found), np.int64))
                    np.add.at(sums[-1], at, half)
                pairs.append(found)
            step += 1
        if pairs:
            pair = np.concatenate(pairs)
            first, second = pa.array(pair // len(names)), pa.array(pair % len(names))
            columns = [keys.column("lang").take(first), keys.column("source").take(first), keys.column("source").take(second)]
            arrays = [c.combine_chunks() for c in columns] + [pa.array(np.concatenate(highs)), pa.array(np.concatenate(lows))]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "item", "high", "low"])


def _pair_sums(frequencies: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value: the summed gaps over all terms, for every two sources of a language."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = groups.join(others, "lang").where("source <> item")
    amount = lambda sql: F.expr(f"CAST({sql} AS DECIMAL(38, 0))").alias("value")
    none = _gap("absent", "other_absent")
    separate = pairs.select("lang", "source", "item", amount(f"CAST(terms AS DECIMAL(19, 0)) * {none}"))

    # Terms with the same share in a source count alike against all others, so they are counted first.
    alike = frequencies.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("n")).join(others, "lang").where("source <> item")
    own = alike.select("lang", "source", "item", amount(f"CAST(n AS DECIMAL(19, 0)) * ({_gap('p', 'other_absent')} - {none})"))
    turned = f"CAST(n AS DECIMAL(19, 0)) * ({_gap('other_absent', 'p')} - {_gap('other_absent', 'absent')})"
    reverse = alike.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), amount(turned))

    sorted_terms = frequencies.select("lang", "term", "source", "p", "absent").repartition("lang", "term").sortWithinPartitions("lang", "term")
    shared = sorted_terms.mapInArrow(_shared_terms, _SHARED)
    shared = shared.select("lang", "source", "item", amount("CAST(high AS DECIMAL(19, 0)) * 4294967296 + low"))
    return separate.union(own).union(reverse).union(shared).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, block_bytes: int = 8 << 20) -> DataFrame:
    """lang, source, part, item, value and rank: how each source of a language differs from the others.

    Terms are runs of letters, A-Z lower-cased, and count where at least least_docs
    documents of the language have them. A term's share p of a source is
    1 + floor(10^9 (count + 1) / (all counts + number of terms)), and the gap between shares p
    and q is floor((p - q)^2 / q). Rows of part "pair" give the sum of gaps between a source and each other
    one of its language; rows of part "term" the top_terms terms that a source uses more than its language does.
    Ranks follow the value, then the item.

    NULL text, lang and source count as empty. Every source that occurs has its pairs,
    also where it has no terms; a language without terms has gaps of 0. Repeated rows are
    documents of their own; other columns are ignored, and an empty table gives no rows.
    block_bytes is the text that a task indexes before it hands on a run.
    """
    frequencies = stored(term_frequencies(docs, least_docs, block_bytes), "term-frequencies")
    in_source = frequencies.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    in_lang = frequencies.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("count").alias("lang_words"))
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = groups.join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left").fillna(0)
    groups = stored(groups.withColumn("absent", _share("0", "words")), "source-words")

    shares = frequencies.join(groups, ["lang", "source"]).withColumns({"p": _share("count", "words"), "q": _share("in_lang", "lang_words")})
    ahead = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    pairs = _pair_sums(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(ahead.select("*", rank).where(F.col("rank") <= top_terms))
