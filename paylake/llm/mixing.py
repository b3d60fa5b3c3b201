"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a target share of all words. A document is then taken a whole
number of times plus one more time with the fraction that is left. These
fractions are moved to 0 or 1 by steps that keep the expected documents and words
of the source unchanged, until so few documents are undecided that they can be
rounded directly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import WORD, own_columns, whole_text
from paylake.sources.shared import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def target_sizes(sizes: dict[str | None, int], weights=WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words that each source should give.

    Sources in code point order, NULL last, weigh weights in turn and share the
    sum of all sizes. A target stops at most times its source's size; what is
    above goes to the others by weight, until no target is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        free = [s for s in order if s not in full]
        shares = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: float(most * sizes[s]) for s in free if shares[s] > most * sizes[s]}
        if not above:
            return full | shares
        full |= above


def _flight(chance: np.ndarray, size: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and that of chance * size; at most two stay between."""
    chance, active, ahead = chance.tolist(), [], 0
    size, uniform = size.tolist(), draws.random(len(chance)).tolist()
    for turn in uniform:
        while len(active) < 3 and ahead < len(chance):
            if 0 < chance[ahead] < 1:
                active.append(ahead)
            ahead += 1
        if len(active) < 3:
            break
        a, b, c = active
        step = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(step):
            step = (1, -1, 0)
        up = min((1 - chance[i]) / s if s > 0 else -chance[i] / s for i, s in zip(active, step) if s)
        down = min(chance[i] / s if s > 0 else (chance[i] - 1) / s for i, s in zip(active, step) if s)
        move = up if turn * (up + down) < down else -down
        for i, s in zip(active, step):
            moved = chance[i] + move * s
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [i for i in active if 0 < chance[i] < 1]
    return np.array(chance)


def _landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last chances (two at most) so that the words taken stay closest to what was expected."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    wanted = chance[left] @ size[left]
    choices = [np.array([k >> i & 1 for i in range(len(left))]) for k in range(2 ** len(left))]
    chance[left] = min(choices, key=lambda c: abs(c @ size[left] - wanted)) if len(left) else []
    return chance


def _settle(units: DataFrame, group_rows: int, last: bool, level: int) -> DataFrame:
    """One flight in every group of about group_rows units of a source."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mixed", "unit"], ignore_index=True)
        draws = np.random.default_rng([level, int(group["mixed"].iloc[0]) & 0xFFFFFFFF])
        weight = group["unit_size"].to_numpy(float)
        chance = _flight(group["chance"].to_numpy(float), weight, draws)
        return group.assign(chance=_landing(chance, weight) if last else chance)

    mixed = units.withColumn("mixed", F.xxhash64("unit", F.lit(level)))
    rows = F.greatest(F.lit(1), F.ceil(F.col("source_units") / group_rows))
    cell = F.lit(0) if last else F.pmod("mixed", rows)
    grouped = mixed.withColumn("cell", cell.cast("long")).groupBy("source_rank", "cell")
    return grouped.applyInPandas(settle, mixed.withColumn("cell", cell.cast("long")).schema).drop("mixed", "cell")


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES, group_rows: int = 8192) -> DataFrame:
    """docs with size (words), source_size, target (words its source should give) and copies (0 to most).

    Copies are whole numbers, the same on every run, and size * copies of a source
    adds up to about its target. NULL text has size 0, a NULL source is a source
    of its own, and rows that repeat one id and text are taken equally often.
    An empty table gives an empty result. Input columns named size, source_size,
    target or copies are replaced. The driver holds one row per source.
    """
    docs = own_columns(docs, "size", "source_size", "target", "copies")
    named = F.to_json(F.struct("doc_id", "source"))
    unit = F.md5(F.concat(named, whole_text()))
    words = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    rows = docs.select(unit.alias("unit"), F.col("source"), words.alias("size"))
    units = stored(rows.groupBy("unit", "source", "size").agg(F.count("*").alias("times")), "mix-units")
    sums = units.groupBy("source").agg(F.count("*"), F.sum(F.col("size") * F.col("times"))).collect()
    targets = target_sizes({s: size for s, _, size in sums}, weights, most)
    plan = [
        (rank, s, count, size, float(targets[s]), targets[s] / size if size else 0.0)
        for rank, (s, count, size) in enumerate(sorted(sums, key=lambda r: (r[0] is None, r[0] or "")))
    ]
    sources = docs.sparkSession.createDataFrame(
        plan, "source_rank int, source string, source_units long, source_size long, target double, ratio double"
    )
    whole = F.floor("ratio").cast("int")
    planned = units.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).select(
        "unit", "source_rank", "source_units", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("unit_size"), whole.alias("whole"), (F.col("ratio") - whole).alias("chance"),
    )
    undecided, settled, level = planned, None, 0
    most_units = max((count for _, count, _ in sums), default=0)
    while True:
        last = most_units <= group_rows
        done = stored(_settle(undecided, group_rows, last, level), "mix-settled")
        fixed = done.where("chance in (0, 1)")
        settled = fixed if settled is None else settled.union(fixed)
        if last:
            break
        undecided, level = done.where("chance not in (0, 1)"), level + 1
        # two units at most are left of each group, and a source has this many groups
        most_units = 2 * math.ceil(most_units / group_rows)
        undecided = undecided.withColumn("source_units", 2 * F.ceil(F.col("source_units") / group_rows))
    chosen = settled.select(
        "unit", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )
    return docs.withColumn("unit", unit).join(chosen, "unit").select(*docs.columns, "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """docs as the mix takes them: rows repeated by their copies, rows with none left out."""
    mixed = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text"), **options)
    repeated = mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select("doc.*")
