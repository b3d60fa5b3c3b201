"""Secrets in texts: known patterns, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long unbroken string is taken for
a secret when its log-likelihood ratio between them is high enough. All of it is
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import whole_text

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
_SIZE = len(ALPHABET) + 1

#: (kind, pattern, group whose length counts, least length), in the order in which spans at one place are listed.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Unbroken strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_SPANS = "array<struct<start:int, rank:int, end:int, kind:string>>"
MASK = "<secret>"


def _at_least(pattern: str, kind: str, length: int) -> str:
    """A pattern that some text must match to have such a span; it only rules texts out early."""
    return {"access": r"AKIA[A-Z0-9]{%d}" % (length - 4), "hex": "[0-9a-f]{%d}" % length}.get(kind, pattern)


def _matches(text: Column, pattern: str, rank: int, kind: str, keep: Column) -> Column:
    """Spans of all leftmost, non-overlapping matches whose item of keep is true; positions are code points.

    Splitting at a pattern gives the gaps between its matches, so places are
    running sums over the lengths of gaps and matches.
    """
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        keep.alias("keep"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(piece["keep"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def _long_enough(values: Column, least: int) -> Column:
    return F.transform(values, lambda value: F.length(value) >= least)


def pattern_spans(text: Column) -> Column:
    """Spans of the known patterns, as an array of (start, rank, end, kind)."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        spans = _matches(text, pattern, rank, kind, _long_enough(values, least))
        found.append(F.when(text.rlike(_at_least(pattern, kind, least)), spans).otherwise(F.array().cast(_SPANS)))
    return F.concat(*found)


def _pair_index(text: Column, at: Column) -> Column:
    """Place of the two characters from at on in a table over all pairs; other characters share place 0."""
    first, second = (F.instr(F.lit(ALPHABET), F.substring(text, at + i, F.lit(1))) for i in (0, 1))
    return first * _SIZE + second


def _pairs(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda at: _pair_index(text, at))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary.

    samples: text and is_random. Transitions are counted with one added to each,
    and the table has one entry per pair of characters, whatever the sample's size.
    """
    pairs = samples.where(F.length("text") > 1).select("is_random", F.explode(_pairs(F.col("text"))).alias("pair"))
    counts = {(r[0], r[1]): r[2] for r in pairs.groupBy("is_random", "pair").count().collect()}
    ratios = [0.0] * _SIZE**2
    for first in range(_SIZE):
        row = range(first * _SIZE, (first + 1) * _SIZE)
        sums = {kind: sum(counts.get((kind, i), 0) for i in row) + _SIZE for kind in (True, False)}
        for i in row:
            random, ordinary = ((counts.get((kind, i), 0) + 1) / sums[kind] for kind in (True, False))
            ratios[i] = round(math.log(random / ordinary), 4)
    return ratios


def labelled_samples(docs: DataFrame, sample_docs: int = 2000, random_strings: int = 2000) -> DataFrame:
    """Labelled strings (text, is_random) to train on.

    Ordinary ones are the words of letters in about sample_docs documents, chosen by a hash
    of their id; random ones are random_strings digests, written in hexadecimal, in base 64 and in capitals.
    """
    every = max(1, docs.count() // sample_docs)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    words = F.explode(F.regexp_extract_all(whole_text(), F.lit(r"\b[A-Za-z]+(?:[_-][A-Za-z]+)*\b"), F.lit(0)))
    ordinary = some.select(words.alias("text")).distinct().withColumn("is_random", F.lit(False))
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    random = docs.sparkSession.range(random_strings).select(
        F.explode(F.array(digest, base64, F.upper(base64))).alias("text"), F.lit(True).alias("is_random")
    )
    return ordinary.union(random)


def score(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above 0 it looks random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    total = F.aggregate(_pairs(text), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
    return total / (F.length(text) - 1)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def find_secrets(docs: DataFrame, ratios: list[float], least_score: float = 0.1) -> DataFrame:
    """docs with secrets: spans (start, rank, end, kind) sorted by start, then kind; end is exclusive.

    Kinds are those of the known patterns, then random for strings of twenty
    characters or more whose mean ratio is least_score or more and that no known
    pattern covers. Positions count code points. NULL text counts as empty, every
    row is kept, and an input column secrets is replaced.
    """
    text = whole_text()
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    judged = F.transform(candidates, lambda c: score(c, ratios) >= least_score)
    random = F.when(text.rlike(CANDIDATE), _matches(text, CANDIDATE, len(PATTERNS), "random", judged))
    known = docs.withColumn("secrets", F.struct(pattern_spans(text).alias("known"), random.alias("random")))
    added = F.filter("secrets.random", lambda r: ~F.exists("secrets.known", lambda k: _overlap(r, k)))
    both = F.concat("secrets.known", F.coalesce(added, F.array().cast(_SPANS)))
    return known.withColumn("secrets", F.array_sort(both))


def mask_secrets(docs: DataFrame, ratios: list[float], least_score: float = 0.1) -> DataFrame:
    """docs with every secret replaced by a mask; overlapping spans get one. n_chars follows the text where it exists."""
    found = find_secrets(docs.select(F.struct("*").alias("doc"), "text"), ratios, least_score)

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        text = F.when(apart, F.concat(done["text"], gap, F.lit(MASK))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text")))
    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, rest)).otherwise(F.col("text"))
    kept = found.select("doc", masked.alias("text"))
    changed = {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})
    return kept.select(*(changed[c].alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns))
