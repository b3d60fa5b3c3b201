"""Helpers shared by the quarantine and profiling operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true; NULL if none is true.

    A rule whose condition is NULL (unknown) never fires, as in SQL.
    """
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def metrics_long(wide: DataFrame, names: Sequence[str], value_type: str = "bigint") -> DataFrame:
    """Turn a one-row frame of named counts into (metric, value) rows."""
    return wide.select(*[F.col(n).cast(value_type) for n in names]).unpivot(
        ids=[], values=list(names), variableColumnName="metric", valueColumnName="value"
    )


def count_if(cond: Column) -> Column:
    """Rows where cond is true (NULL counts as false); 0 on empty input."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rows_with_repeated_key(raw: DataFrame, key: str) -> DataFrame:
    """One-row frame: rows whose non-NULL key occurs more than once (every such row)."""
    per_key = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dups"))


def repeated_keys(raw: DataFrame, key: str) -> DataFrame:
    """The non-NULL keys that occur more than once."""
    return raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)


def differs(value: Column) -> Column:
    """Aggregate: true when a group has two different non-NULL values."""
    return F.coalesce(F.min(value) != F.max(value), F.lit(False))
