"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Fingerprints that differ in few bits agree on some blocks of bits,
so candidates come from a join on blocks, and their distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.components import components
from paylake.sources.shared import stored

BITS = 64
_SEED = 42
_SLICE = 1 << 16


def simhash(text: str, words: int) -> int:
    """Fingerprint as a signed 64-bit number.

    A bit is set when over half the shingle hashes have it. Words are runs of
    anything but ASCII white space, lower-cased within A-Z; a text of fewer words
    than a shingle is one shingle, and a text without words has no bit set.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE].view(np.uint8)
        set_in += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def simhashes(words: int):
    """A column function: the fingerprints of texts as longs, NULL counting as empty."""

    @F.pandas_udf("long")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([simhash(t or "", words) for t in series], dtype="int64")

    return of_texts


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame, max_bits: int = 2, spare_blocks: int = 3, pairs_up_to: int = 8) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at most max_bits apart.

    Bits are dealt into max_bits + spare_blocks blocks. Two close fingerprints
    agree on at least spare_blocks of them, so each fingerprint is listed under
    every choice of that many blocks, and those listed together are compared.

    Where more than pairs_up_to fingerprints are listed together, their pairs are
    not spelled out. Each such fingerprint is instead linked to every number
    within half the distance of it, for two fingerprints are within max_bits
    exactly if they share such a number. Those links use the least fingerprint at
    each number, so they are linear in the fingerprints and connect the same ones.
    This holds for a distance of two, the only one supported.
    """
    if max_bits != 2:
        raise ValueError("fingerprints are linked at a distance of up to two bits")
    blocks = max_bits + spare_blocks
    masks = [sum(1 << bit for bit in range(BITS) if bit * blocks // BITS in chosen) for chosen in combinations(range(blocks), spare_blocks)]
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)]
    listed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("block"))
    shared = listed.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    candidates = stored(listed.join(shared, "block"), "candidates")

    few = candidates.where(F.col("members") <= pairs_up_to)
    left, right = (few.select("block", F.col("fingerprint").alias(c)) for c in "ab")
    compared = left.join(right, "block").where((F.col("a") > F.col("b")) & (_distance("a", "b") <= max_bits))

    many = candidates.where(F.col("members") > pairs_up_to).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << bit)) for bit in range(BITS)))
    between = many.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    meeting = between.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top")).where("b < top")
    through = between.join(meeting, "middle").where("fingerprint > b").select(F.col("fingerprint").alias("a"), "b")
    return compared.select("a", "b").union(through).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> BITS - 1 else bits


def components_of(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """fingerprint, component and component_id for each distinct fingerprint of prints (doc_id, fingerprint)."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return rooted.join(least, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id: the least doc_id reachable over links of at most max_bits.

    Equal fingerprints are linked, those of empty texts too; NULL text counts as
    empty. Rows that repeat are kept. component_id is NULL only where every
    doc_id of the component is. Other columns are not carried along, and an empty
    table gives an empty result.
    """
    prints = stored(docs.select("doc_id", simhashes(words)("text").alias("fingerprint")), "fingerprints")
    return prints.join(components_of(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 2, broadcast_rows: int = 4_000_000) -> DataFrame:
    """docs with one row of each group of near-duplicates: that with the least doc_id, NULL last.

    Documents are not sorted or dealt anew to remove the others: the numbers of the
    removed rows are sent to where the texts lie. Only beyond broadcast_rows of them,
    32 MB, does Spark choose the join by size.
    """
    marked = stored(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            simhashes(words)("text").alias("fingerprint"),
        ),
        "fingerprinted",
    )
    slim = marked.select("doc.doc_id", "row", "fingerprint")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("place")
    grouped = slim.join(components_of(slim, max_bits), "fingerprint").select("component", place)
    several = grouped.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    removed = grouped.join(several, "component").where("place.row <> first.row").select("place.row")
    removed = stored(removed, "near-copies")
    if removed.count() <= broadcast_rows:
        removed = F.broadcast(removed)
    return marked.join(removed, "row", "left_anti").select("doc.*")
