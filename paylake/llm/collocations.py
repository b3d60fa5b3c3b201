"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts lie in shards that are scanned in a cycle. Counting starts with single
words. As soon as the two phrases that a longer one overlaps with, its words without
the last and without the first, have both reached the threshold, the longer one is
counted too, from the next shard on and for one full cycle, so that every shard adds to it
exactly once. Lengths are thus counted side by side instead of one pass for each,
and what no frequent phrase leads to is never counted.

Nearly all phrases that are counted turn out to be rare. The cycle therefore counts hashes,
and only phrases whose hash reached the threshold are counted once more by their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from paylake.llm.tables import whole_text
from paylake.sources.shared import stored

#: Phrases are looked up by hash in a table of this many slots (16 MB). Phrases that share a slot may start a count
#: that another table would not start; every count that starts covers the whole cycle, so results don't depend on it.
SLOTS = 1 << 24
#: Counts are summed in this many parts, each with a range of the slots.
_PARTS = 1 << 10
_NEVER = 255
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BREAK = b"\xff"
#: A-Z in lower case, tabs as spaces, and the marks that end a piece as a byte that no text holds.
_CHARACTERS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t" + b".,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + _BREAK * 10
)
#: Different words of a language whose hashes a task remembers.
_REMEMBERED = 1 << 19
_COUNTED = "lang string, phrase binary, words int, n long"
_SUMMED = "part int, keys binary, counts binary, risen binary, found binary"


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _SPREAD >> np.uint64(40)).astype(np.int64)


def _tokens(text: bytes) -> list[bytes]:
    return text.translate(_CHARACTERS).replace(_BREAK, b" " + _BREAK + b" ").split()


class _WordHashes(dict):
    """Hashes of one language's words. The end of a piece has 0."""

    def __init__(self, lang: str):
        super().__init__({_BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
            self[_BREAK] = 0
        found = self[word] = xxhash.xxh64_intdigest(word, self.seed) or 1
        return found


@F.arrow_udf(BinaryType())
def _hashed_words(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The hashes of a text's words, eight bytes each, after the end of a piece."""
    known: dict[str, _WordHashes] = {}
    for langs, texts in batches:
        rows = []
        for lang, text in zip(langs.to_pylist(), texts):
            if lang not in known:
                known[lang] = _WordHashes(lang)
            tokens = [_BREAK, *_tokens(text.as_py())]
            rows.append(np.fromiter(map(known[lang].__getitem__, tokens), np.uint64, len(tokens)).tobytes())
        yield pa.array(rows, pa.binary())


def _keys(line: np.ndarray, step: int, shards: int, longest: int, since: np.ndarray) -> np.ndarray:
    """A key for each place of each phrase that is active at this step.

    Its upper bits are the phrase's hash, spread so that the slot comes first. The lower nine
    tell the step at which its count started, and whether longer phrases are counted.
    """

    def key(spread: np.ndarray, start, length: int) -> np.ndarray:
        return spread & np.uint64(2**64 - 512) | start << np.uint64(1) | np.uint64(length < longest)

    spread = line * _SPREAD
    found = [key(spread[line != 0], np.uint64(0), 1)] if step < shards else []
    # For the phrase of the current length that begins at each word: its hash, and the step at which it became frequent.
    known = since[_slot(line)]
    known[line == 0] = _NEVER
    for length in range(2, longest + 1):
        begins = np.maximum(known[:-1], known[1:])
        at = np.flatnonzero(begins < step)
        if not len(at):
            break
        known, since_then = np.full(len(begins), _NEVER, np.uint8), begins[at]
        hashes = spread[at] ^ line[at + length - 1]
        spread = np.zeros(len(begins), np.uint64)
        spread[at] = longer = hashes * _SPREAD
        active = since_then >= max(step - shards, 0)
        found.append(key(longer[active], since_then[active].astype(np.uint64) + np.uint64(1), length))
        # A slot may have been taken earlier by another phrase; this one is known only since its own count could start.
        known[at] = np.maximum(since[_slot(hashes)], since_then)
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _in_parts(keys: np.ndarray) -> pa.RecordBatch:
    """The different keys and how often each occurs, in a row for each part."""
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    counts, keys = np.diff(np.append(first, len(keys))), keys[first]
    edges = np.searchsorted(keys, np.arange(1, _PARTS, dtype=np.uint64) << np.uint64(54))
    ends = pa.py_buffer((np.concatenate([[0], edges, [len(keys)]]) * 8).astype(np.int32))
    columns = [pa.Array.from_buffers(pa.binary(), _PARTS, [None, ends, pa.py_buffer(values)]) for values in (keys, counts)]
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(_PARTS, dtype=np.int32)), *columns], ["part", "keys", "counts"])
    return batch.filter(pc.greater(pc.binary_length(columns[0]), 0))


def _count_shard(step: int, shards: int, longest: int, since, block_bytes: int) -> Callable:
    """mapInArrow function: counts of the active phrases of hashed texts, summed over blocks before they leave the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in batch.column("hashes"):
                held.append(words.as_py())
                size += len(held[-1])
                if size >= block_bytes:
                    yield _in_parts(_keys(np.frombuffer(b"".join(held), np.uint64), step, shards, longest, since.value))
                    held, size = [], 0
        if held:
            yield _in_parts(_keys(np.frombuffer(b"".join(held), np.uint64), step, shards, longest, since.value))

    return run


def _bitmap(slots: np.ndarray) -> bytes:
    flags = np.zeros(SLOTS // _PARTS, bool)
    flags[slots % len(flags)] = True
    return np.packbits(flags).tobytes()


def _sum_part(step: int, shards: int, at_least: int) -> Callable:
    """applyInArrow function: sums of one part's counts.

    Counts whose cycle ends at this step are left out. Two bitmaps tell the slots of phrases that longer ones
    may now follow from, and of frequent phrases whose cycle ends.
    """

    def run(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.int64)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts[order], first)
        frequent, ends = counts >= at_least, (keys >> np.uint64(1) & np.uint64(255)).astype(np.int64) == step - shards + 1
        slots = (keys >> np.uint64(40)).astype(np.int64)
        risen, found = _bitmap(slots[frequent & (keys % 2 == 1)]), _bitmap(slots[frequent & ends])
        row = {"part": rows.column("part")[0].as_py(), "keys": keys[~ends].tobytes(), "counts": counts[~ends].tobytes(), "risen": risen, "found": found}
        types = [("part", pa.int32())] + [(name, pa.binary()) for name in list(row)[1:]]
        return pa.Table.from_pylist([row], schema=pa.schema(types))

    return run


def _slots_of(summed: DataFrame, column: str) -> np.ndarray:
    """The slots marked in a column of bitmaps, which have 2 MB in all."""
    marked = [(r[0], np.flatnonzero(np.unpackbits(np.frombuffer(r[1], np.uint8)))) for r in summed.select("part", column).collect()]
    return np.concatenate([np.zeros(0, np.int64), *(part * (SLOTS // _PARTS) + slots for part, slots in marked)])


def _phrase_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: the slots of (lang, phrase), each once for a batch."""
    for batch in batches:
        slots = []
        for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
            known, hashed = _WordHashes(lang), 0
            for word in phrase.encode().split(b" "):
                hashed = (hashed * int(_SPREAD) & 2**64 - 1) ^ known[word]
            slots.append(hashed)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slot(np.array(slots, np.uint64))))], ["slot"])


def _counted(word: np.ndarray, at: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One place and the number of places of each phrase among those that begin at the given places."""
    order = np.argsort(hashes)
    at, hashes = at[order], hashes[order]
    differs = np.ones(len(at), bool)
    differs[1:] = hashes[1:] != hashes[:-1]
    same = at[:-1][~differs[1:]], at[1:][~differs[1:]]
    if not all(np.array_equal(word[same[0] + i], word[same[1] + i]) for i in range(length)):
        # Two phrases with one hash: number them by their words.
        numbers = np.unique(np.stack([word[at + i] for i in range(length)]), axis=1, return_inverse=True)[1]
        return _counted(word, at, numbers.ravel(), length)
    first = np.flatnonzero(differs)
    return at[first], np.diff(np.append(first, len(at)))


def _phrases(lang: str, texts: list[bytes], longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in frequent slots, and of all words (as a phrase without words), over texts of one language."""
    tokens = _tokens(_BREAK.join(texts))
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    numbers[_BREAK]  # number 0
    word = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    hashes = _WordHashes(lang)
    vocabulary, word_hash = pa.array(numbers, pa.binary()), np.fromiter(map(hashes.__getitem__, numbers), np.uint64, len(numbers))

    def rows(at: np.ndarray, length: int, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(at), 1 << 16):
            part = slice(i, i + (1 << 16))
            parts = [vocabulary.take(pa.array(word[at[part] + j])) for j in range(length)]
            joined = pc.binary_join_element_wise(*parts, b" ")
            columns = [pa.repeat(lang, len(joined)), joined, pa.repeat(pa.scalar(length, pa.int32()), len(joined)), pa.array(n[part])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [b""], "words": pa.array([0], pa.int32()), "n": [np.count_nonzero(word)]})
    known_word = frequent[_slot(word_hash)]
    known_word[0] = False
    # For the phrase of the current length that begins at each word: its hash, and whether its slot is frequent.
    hashed, known = word_hash[word], known_word[word]
    n, first = np.bincount(word, minlength=len(numbers)), np.zeros(len(numbers), np.int64)
    first[word[::-1]] = np.arange(len(word))[::-1]
    yield from rows(first[known_word], 1, n[known_word])
    for length in range(2, longest + 1):
        at = np.flatnonzero(known[:-1] & known[1:])
        longer = (hashed[at] * _SPREAD) ^ word_hash[word[at + length - 1]]
        likely = frequent[_slot(longer)]
        at, longer = at[likely], longer[likely]
        if not len(at):
            return
        places, n = _counted(word, at, longer, length)
        yield from rows(places, length, n)
        known, hashed = np.zeros(len(known) - 1, bool), np.zeros(len(known) - 1, np.uint64)
        known[at], hashed[at] = True, longer


def _summed(batches: Iterator[pa.RecordBatch], most_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Counts of phrases, summed up while they take no more than so many rows."""
    held, size = [], 0

    def total() -> pa.Table:
        found = pa.Table.from_batches(held).group_by(["lang", "phrase", "words"], use_threads=False).aggregate([("n", "sum")])
        return found.rename_columns(["lang", "phrase", "words", "n"])

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > most_rows:
            found = total()
            held, size = found.to_batches(), len(found)
            if size > most_rows // 2:
                yield from held
                held, size = [], 0
    if held:
        yield from total().to_batches(max_chunksize=1 << 16)


def _name_phrases(longest: int, frequent, block_bytes: int) -> Callable:
    """mapInArrow function: counts of (lang, text) by words, for phrases in frequent slots."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                held[lang].append(text)
                size += len(text)
                if size >= block_bytes:
                    for known, texts in held.items():
                        yield from _phrases(known, texts, longest, frequent.value)
                    held, size = defaultdict(list), 0
        for known, texts in held.items():
            yield from _phrases(known, texts, longest, frequent.value)

    return lambda batches: _summed(counts(batches))


def frequent_phrases(docs: DataFrame, at_least: int, longest: int = 5, shards: int = 3, block_bytes: int = 8 << 20) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, n) of up to longest words with n >= at_least, and word totals (lang, total).

    Every n is exact and covers all texts. block_bytes is the size of the hashes that a task sums up before it hands on
    counts. Both results come from one table in the shared folder.
    """
    spark = docs.sparkSession
    dealt = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().cast("binary").alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"),
    )
    dealt = stored(dealt.withColumn("hashes", _hashed_words("lang", "text")), "phrase-shards", "shard")
    since, frequent = np.full(SLOTS, _NEVER, np.uint8), np.zeros(SLOTS, bool)
    open_counts, step, last_step = None, 0, shards - 1
    while step <= last_step:
        known = spark.sparkContext.broadcast(since)
        shard = dealt.where(F.col("shard") == step % shards).select("hashes")
        counts = shard.mapInArrow(_count_shard(step, shards, longest, known, block_bytes), "part int, keys binary, counts binary")
        if open_counts is not None:
            counts = counts.union(open_counts)
        summed = stored(counts.groupBy("part").applyInArrow(_sum_part(step, shards, at_least), _SUMMED), f"phrase-counts-{step}")
        known.destroy()

        slots = _slots_of(summed, "risen")
        risen = slots[since[slots] == _NEVER]
        if len(risen):
            since[risen] = step
            last_step = step + shards
        frequent[_slots_of(summed, "found")] = True
        open_counts = summed.where("octet_length(keys) > 0").select("part", "keys", "counts")
        step += 1
    # Most frequent phrases occur in every task, so few tasks with much text each hand on far fewer counts.
    texts, known = dealt.select("lang", "text").coalesce(spark.sparkContext.defaultParallelism), spark.sparkContext.broadcast(frequent)
    named = texts.mapInArrow(_name_phrases(longest, known, block_bytes // 4), _COUNTED)
    named = named.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    named = stored(named.where((F.col("words") == 0) | (F.col("n") >= at_least)), "frequent-phrases")
    known.destroy()
    return named.where("words > 0"), named.where("words = 0").select("lang", F.col("n").alias("total"))


def collocations(docs: DataFrame, at_least: int = 100, longest: int = 5, top: int = 2000, shards: int = 3, block_bytes: int = 8 << 20) -> DataFrame:
    """The top phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased within A-Z and end a piece at . , ; : ! ? and line breaks;
    words are what blanks and tabs part. A phrase of two or more words with a >= at_least
    occurrences, overlapping ones included, is scored at each cut into two parts by
    floor(1000 a n / (l r)), with l and r the occurrences of the parts and n all words of
    the language. The least score counts, and of equal ones the first cut. Phrases
    that always occur inside one longer phrase are left out.

    NULL texts count as empty and a NULL language as "und". Repeated rows count
    repeatedly. Languages without any such phrase, and empty tables, give no rows.
    """
    phrases, totals = frequent_phrases(docs, at_least, longest, shards, block_bytes)
    several = phrases.where("words > 1")
    part = lambda words: F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)
    shorter = F.explode(F.array(part(F.col("words") - 1), part(1 - F.col("words"))))
    absorbed = several.where("words > 2").select("lang", "n", shorter.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    several = several.join(absorbed, ["lang", "phrase"], "left").where("inside IS NULL OR inside < n").drop("inside")

    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": part(F.col("cut")), "right": part(F.col("cut") - F.col("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"CAST({c} AS DECIMAL(18, 0))" for c in ("n", "total", "l", "r")}
    score = F.expr(f"(1000 * ({exact['n']} * {exact['total']})) DIV ({exact['l']} * {exact['r']})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    least = scored.groupBy("lang", "phrase", "n", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("n"), "phrase")
    ranked = least.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "least.l", "least.r", F.col("total").alias("n"), "least.score"
    )
