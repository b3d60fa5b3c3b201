"""Balanced shards by histogram sort.

Every document has a sort key: a hash of its text, then its id. Splitters between
shards are found by counting exact bytes below candidate boundaries, looking
closer only where a splitter is still off, and rows move once, when all splitters
are known. Copies of a text are neighbours in key order, so they share a shard
unless one group of copies is itself larger than the tolerance.
"""

from __future__ import annotations

import bisect
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.tables import own_columns, whole_text
from paylake.sources.shared import stored

#: Hex digits that one round of probes looks at: 4,096 candidate boundaries in every open interval.
DIGITS = 3
KEY_DIGITS = 32
_LOWEST = -(2**63)


@dataclass(frozen=True, order=True)
class Splitter:
    """Keys from boundary on lie right of it; rows and size count what lies left."""

    boundary: str
    rows: int
    size: int


def _hex(value: Column) -> Column:
    """A long as 16 hex digits that sort like the number."""
    return F.lpad(F.hex(value.bitwiseXOR(F.lit(_LOWEST))), 16, "0")


def sort_key() -> Column:
    return F.concat(_hex(F.xxhash64(whole_text())), _hex(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))))


def text_size() -> Column:
    """UTF-8 bytes of the text plus one, so that empty documents count too."""
    return F.octet_length(whole_text()).cast("long") + 1


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> list[Splitter]:
    """The parts - 1 boundaries that cut keys (key, size) into parts of equal size.

    Each round groups the rows of the open intervals by their next digits. The
    driver sees at most 4,096 sums for every boundary still open. A boundary is
    settled when the size below it is within tolerance (a share of one part) of
    its goal, or when the key has no digits left.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / parts
    found: list[Splitter] = []
    still_open = {"": (0, 0, [total * i / parts for i in range(1, parts)])} if total else {}
    width = 0
    while still_open:
        rows = keys.where(F.substring("key", 1, width).isin(*still_open)) if width else keys
        width = min(width + DIGITS, KEY_DIGITS)
        sums = rows.groupBy(F.substring("key", 1, width).alias("bin")).agg(F.count("*"), F.sum("size")).collect()
        bins: dict[str, list] = {}
        for name, count, size in sorted(map(tuple, sums)):
            bins.setdefault(next(p for p in _prefixes(name) if p in still_open), []).append((name, count, size))
        closer: dict[str, tuple[int, int, list[float]]] = {}
        for prefix, (rows_before, size_before, goals) in still_open.items():
            edges = [Splitter(bins[prefix][0][0], rows_before, size_before)]
            for name, count, size in bins[prefix]:
                edges[-1] = Splitter(name, edges[-1].rows, edges[-1].size)
                edges.append(Splitter(name + "~", edges[-1].rows + count, edges[-1].size + size))
            below = [e.size for e in edges]
            for goal in goals:
                right = min(max(bisect.bisect_left(below, goal), 1), len(edges) - 1)
                near = min(edges[right - 1], edges[right], key=lambda e: abs(e.size - goal))
                if abs(near.size - goal) <= slack or width == KEY_DIGITS:
                    found.append(near)
                else:
                    left = edges[right - 1]
                    closer.setdefault(left.boundary, (left.rows, left.size, []))[2].append(goal)
        still_open = closer
    return sorted(found)


def _prefixes(name: str):
    return (name[:n] for n in range(len(name), -1, -1))


def part_of(keys: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """keys with the number of splitters at or left of each key, as column part.

    The lookup table has one row for each value of the first digits: 4,096 rows
    at most, so it is broadcast.
    """
    bounds = [s.boundary for s in splitters]
    table = []
    for head in (f"{i:0{DIGITS}X}" for i in range(16**DIGITS)):
        first, last = bisect.bisect_right(bounds, head), bisect.bisect_left(bounds, head + "~")
        table.append((head, first, bounds[first:last]))
    lookup = keys.sparkSession.createDataFrame(table, "head string, base int, inner_bounds array<string>")
    inside = F.size(F.filter("inner_bounds", lambda b: b <= F.col("key")))
    return (
        keys.join(F.broadcast(lookup), F.substring("key", 1, DIGITS) == F.col("head"))
        .withColumn("part", F.col("base") + inside)
        .drop("head", "base", "inner_bounds")
    )


def shard_documents(
    docs: DataFrame, shards: int = 8, tolerance: float = 0.01, part_bytes: int = 32 << 20
) -> DataFrame:
    """docs with size, shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    Shards hold nearly the same number of bytes. A shard is sorted in several
    parts of about part_bytes, so no task holds a whole shard; tolerance is a
    share of such a part. NULL text counts as empty, a NULL id as the lowest;
    repeated rows are kept. An empty table gives an empty result. Input columns
    named size, shard, slot, key or part are replaced.
    """
    docs = own_columns(docs, "size", "shard", "slot", "key", "part")
    keyed = docs.withColumns({"key": sort_key(), "size": text_size()})
    keys = stored(keyed.select("key", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = max(1, math.ceil(total / shards / part_bytes))
    splitters = find_splitters(keys, shards * each, tolerance)
    starts = [0] + [s.rows for s in splitters]
    offsets = [(p, p // each, rows - starts[p // each * each]) for p, rows in enumerate(starts)]
    parts = docs.sparkSession.createDataFrame(offsets, "part int, shard int, rows_before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return (
        part_of(keyed, splitters)
        .withColumn("slot", place - 1)
        .join(parts, "part")
        .withColumn("slot", F.col("slot") + F.col("rows_before"))
        .select(*docs.columns, "size", "shard", "slot")
    )
