"""Newest version per business key.

Every raw table may hold several versions of a key. The silver layer keeps one
row per key, chosen by recency columns and, among exact ties, by the remaining
columns in table order (greatest first, NULL lowest), so the choice never
depends on input order. All rows with a NULL key form a single group.

The plan is a `row_number()` window filtered to rank 1. Catalyst turns that
into a `WindowGroupLimit` on both sides of the shuffle, so each map task
forwards at most one row per key: a hot key (or the NULL group) is reduced
before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def recency_order(df: DataFrame, key: str, recency: Sequence[str], null_is_newest: bool) -> list[Column]:
    """Sort order that puts the kept version first within a key."""
    order = [F.col(c).desc_nulls_first() if null_is_newest else F.col(c).desc_nulls_last() for c in recency]
    taken = {key, *recency}
    order += [F.col(c).desc_nulls_last() for c in df.columns if c not in taken]
    return order


def latest_per_key(df: DataFrame, key: str, recency: Sequence[str], null_is_newest: bool) -> DataFrame:
    """One row per distinct value of key (NULL counted once): its newest version."""
    w = Window.partitionBy(key).orderBy(*recency_order(df, key, recency, null_is_newest))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_customers(raw: DataFrame) -> DataFrame:
    """Newest customer version; a NULL load time counts as oldest."""
    return latest_per_key(raw, "customer_id", ["load_timestamp"], null_is_newest=False)


def latest_merchants(raw: DataFrame) -> DataFrame:
    """Newest merchant version; a NULL load time counts as oldest."""
    return latest_per_key(raw, "merchant_id", ["load_timestamp"], null_is_newest=False)


def latest_transactions(raw: DataFrame) -> DataFrame:
    """Newest delivered transaction version; a NULL load time counts as newest."""
    return latest_per_key(raw, "transaction_id", ["load_timestamp"], null_is_newest=True)


def latest_log_events(raw_log: DataFrame) -> DataFrame:
    """Latest event per transaction: by event time, then load time, NULL counting as newest."""
    return latest_per_key(raw_log, "transaction_id", ["event_time", "load_timestamp"], null_is_newest=True)
