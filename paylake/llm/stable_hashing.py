"""Near-duplicate vectors by p-stable hashing.

A vector of length one is projected on random Gaussian directions, and each
projection is cut into steps of equal width. Several steps together name a
bucket; vectors that are close share one in some of the tables. Vectors that meet
in a bucket and look alike are put into one loose group, and every pair of a loose
group is then compared by its exact cosine, so a pair that no bucket shows is
still found through others.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.sorted_groups import starts_of, whole_groups
from paylake.operators.components import components
from paylake.sources.shared import stored

_SEED = 7
#: Groups up to this size are compared by shifting columns against themselves.
_SMALL = 16


@dataclass(frozen=True)
class Index:
    """How vectors are hashed.

    The defaults suit up to about a hundred million vectors. Pairs at a cosine of
    0.9 share a bucket with a chance of 0.92, those at 0.95 with 0.998; two unrelated
    vectors do so in one of ten thousand cases for each table.
    """

    tables: int = 32
    projections: int = 13
    width: float = 2.0
    #: Two vectors of a bucket look alike if this many or fewer of 128 random half-spaces tell them apart.
    #: At a cosine of 0.9, 18 do on average, with a standard deviation of 4.
    max_bits: int = 36


@cache
def _directions(size: int, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng([_SEED, size])
    steps = index.tables * index.projections
    return random.standard_normal((size, steps)), random.uniform(0, index.width, steps), random.standard_normal((size, 128))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, huge and tiny ones without overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors of one length) for each length in an Arrow list column."""
    offsets = column.offsets.to_numpy()
    sizes, values = np.diff(offsets), column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[offsets[rows][:, None] + np.arange(size)]


def _hashed(index: Index) -> Callable:
    """mapInArrow function: a row (bucket, node, two halves of a sketch) for every vector and table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                nodes = batch.column("node").to_numpy()
                for rows, vectors in _by_size(batch.column("vector")):
                    steps, shift, halves = _directions(vectors.shape[1], index)
                    units = unit_vectors(vectors)
                    sketch = np.packbits(units @ halves > 0, axis=1).view(np.int64)
                    cut = np.floor((units @ steps + shift) / index.width).astype(np.int64).reshape(len(rows), index.tables, -1)
                    bucket = np.full(cut.shape[:2], vectors.shape[1], np.uint64) * np.uint64(1000003) + np.arange(index.tables, dtype=np.uint64)
                    for i in range(index.projections):
                        bucket = (bucket ^ cut[:, :, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                        bucket ^= bucket >> np.uint64(29)
                    repeated = [np.repeat(c, index.tables) for c in (nodes[rows], sketch[:, 0], sketch[:, 1])]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64).ravel()), *map(pa.array, repeated)], ["bucket", "node", "low", "high"])

    return run


def in_cells(members: DataFrame, group: str, rows: int) -> DataFrame:
    """members with columns cell and side, dealt out so that any two of a group meet in exactly one cell.

    A group of more than the given number of rows is cut into blocks, with a cell
    for each block (side 0) and one for each two blocks (sides 1 and 2). Smaller
    groups are one cell. So no task gets a whole large group.
    """
    large = stored(members.groupBy(group).agg(F.count("*").alias("n")).where(F.col("n") > rows), "large-groups")
    blocks = large.select(group, F.ceil(F.col("n") / rows).cast("int").alias("blocks"))
    dealt = members.join(blocks, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return dealt.withColumns({"cell": cell, "side": side}).drop("blocks", "own", "other").repartition(group, "cell").sortWithinPartitions(group, "cell")


def _spanning(start: int, stop: int, close: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect those rows of start..stop that close pairs connect; fewer than there are rows."""
    left = np.arange(start, stop)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = close(at, left)
            found, left = left[hit], left[~hit]
            reached.extend(found)
            yield np.full(len(found), at), found


def _small_pairs(starts: np.ndarray, rows: int, close: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All close pairs within the small groups."""
    sizes = np.diff(np.append(starts, rows))
    ends = np.repeat(np.where(sizes <= _SMALL, starts + sizes, 0), sizes)
    for step in range(1, _SMALL):
        first = np.flatnonzero(np.arange(rows) + step < ends)
        if not len(first):
            return
        first = first[close(first, first + step)]
        yield first, first + step


def _large_groups(starts: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    stops = np.append(starts[1:], rows)
    large = stops - starts > _SMALL
    return zip(starts[large], stops[large])


def _meetings(index: Index) -> Callable:
    """mapInArrow function: links (a, b) between vectors that meet in a bucket and look alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "cell"]):
            node, low, high = (table.column(c).to_numpy() for c in ("node", "low", "high"))
            starts, low, high = starts_of(table, ["bucket", "cell"]), low.view(np.uint64), high.view(np.uint64)

            def close(a, b):
                return np.bitwise_count(low[a] ^ low[b]).astype(int) + np.bitwise_count(high[a] ^ high[b]) <= index.max_bits

            found = list(_small_pairs(starts, len(node), close))
            for start, stop in _large_groups(starts, len(node)):
                found.extend(_spanning(start, stop, close))
            if found:
                a, b = (node[np.concatenate(side)] for side in zip(*found))
                pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def _compared(least_cosine: float) -> Callable:
    """mapInArrow function over loose groups: rows (a, b, links).

    With b, a row is one of the links that connect a group. Without b, links counts
    the vectors of this cell that lie close to a.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["component", "cell"], 1 << 13):
            sides, node, copies = (table.column(c).to_numpy() for c in ("side", "node", "copies"))
            # A loose group holds vectors of one length, a table perhaps several.
            vectors = {}
            for rows, same in _by_size(table.column("vector").combine_chunks()):
                vectors |= dict(zip(rows.tolist(), unit_vectors(same)))
            starts, links = starts_of(table, ["component", "cell"]), np.zeros(len(node), np.int64)
            found = []
            for start, stop in zip(starts, np.append(starts[1:], len(node))):
                units = np.stack([vectors[i] for i in range(start, stop)])
                side, weight = sides[start:stop], copies[start:stop]
                for at in range(0, stop - start, 1024):
                    near = units[at : at + 1024] @ units.T >= least_cosine
                    if side[0]:
                        near &= side[at : at + 1024, None] != side
                    else:
                        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
                    links[start + at : start + at + len(near)] = near @ weight

                def close(a, b):
                    return units[b] @ units[a] >= least_cosine

                found.extend((start + a, start + b) for a, b in _spanning(0, stop - start, close))
            a, b = (node[np.concatenate([np.zeros(0, int), *side])] for side in (zip(*found) if found else ((), ())))
            near = np.flatnonzero(links)
            ends = pa.concat_arrays([pa.array(b, pa.int64()), pa.nulls(len(near), pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a, node[near]])), ends, pa.array(np.concatenate([np.zeros(len(a), np.int64), links[near]]))],
                ["a", "b", "links"],
            )

    return run


def has_direction(vector: str) -> Column:
    """Whether a vector can be compared: not NULL, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.9, index: Index = Index(), vector: str = "embedding", cell_rows: int = 4096
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors.

    Two rows are linked if their cosine is at least least_cosine. n_links counts the
    other rows linked directly; component_id is the least vec_id reachable over links,
    the row's own included; kept marks the rows that carry it, one of each component
    where ids are unique.

    Vectors that are NULL, empty or zero, or hold a NULL or non-finite component, link
    with nothing, and neither do vectors of different length. Repeated ids and rows
    count as rows of their own. NULL ids are passed over when the least is sought, so
    component_id is NULL only where a component has no other id; such rows are kept.
    Other columns are ignored. An empty table gives an empty result.
    """
    digest = [F.xxhash64(F.lit(i), "vector").alias(f"digest_{i}") for i in (1, 2)]
    rows = vectors.select("vec_id", F.col(vector).alias("vector")).withColumn("usable", has_direction("vector"))
    distinct = rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("*", *digest, F.monotonically_increasing_id().alias("node")), "distinct-vectors")

    hashed = distinct.select("node", "vector").mapInArrow(_hashed(index), "bucket long, node long, low long, high long")
    hashed = stored(hashed, "buckets")
    meetings = in_cells(hashed, "bucket", cell_rows).mapInArrow(_meetings(index), "a long, b long")
    loose = stored(components(meetings), "loose-groups")
    loose = loose.union(loose.select("component", "component").distinct())

    members = distinct.select("node", "vector", "copies").join(loose, "node")
    compared = stored(in_cells(members, "component", cell_rows).mapInArrow(_compared(least_cosine), "a long, b long, links long"), "compared-vectors")
    linked = compared.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    roots = components(compared.where("b IS NOT NULL").select("a", "b"))

    known = distinct.drop("vector").join(linked, "node", "left").join(roots, "node", "left")
    known = known.where("copies > 1 OR links > 0").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(least, "component").select(
        "digest_1", "digest_2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    plain = rows.select("vec_id", *(F.when(F.col("usable"), d).alias(f"digest_{i}") for i, d in enumerate(digest, 1)))
    own = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    found = plain.join(known, ["digest_1", "digest_2"], "left").withColumn("component_id", own)
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
