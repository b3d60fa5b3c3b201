"""Datasets behind the payments dashboard, all over an N-day lookback.

A lookback of N days ending at as_of keeps fact rows dated as_of - N through
as_of, both inclusive (N + 1 dates). The filter is on transaction_date_key,
the partition column of the stored fact, so only those partitions are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import ratio_half_up, to_double



def _st() -> Column:
    return F.col("transaction_status")


def _aud() -> Column:
    return F.col("amount_aud")


def _date(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def lookback(fact: DataFrame, as_of: dt.date | str | None, days: int = 90) -> DataFrame:
    """Fact rows with transaction_date_key from as_of - days to as_of inclusive."""
    end = _date(as_of)
    return fact.where(F.col("transaction_date_key").between(F.date_sub(end, days), end))


def _sum_else_zero(cond: Column) -> Column:
    return F.sum(F.when(cond, _aud()).otherwise(F.lit(0).cast("decimal(18,2)")))


def kpis(fact: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """One row: success rate, approved revenue, failures and fraud incidents (all NULL when empty)."""
    w = lookback(fact, as_of, days)
    g = w.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(_st() == rules.APPROVED, 1).otherwise(0)).alias("approved"),
        _sum_else_zero(_st() == rules.APPROVED).alias("approved_revenue"),
        F.sum(F.when(_st() != rules.APPROVED, 1).otherwise(0)).cast("bigint").alias("failure_count"),
        F.sum(F.when(_st() == rules.FRAUD_DETECTED, 1).otherwise(0)).cast("bigint").alias("fraud_incidents"),
    )
    return g.select(
        ratio_half_up(F.col("approved"), F.col("n"), 2, factor=100).alias("success_rate_pct"),
        to_double("approved_revenue").alias("approved_revenue_aud"),
        "failure_count",
        "fraud_incidents",
    )


def outcome_split(fact: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Approved versus failed counts and AUD amounts; no rows for an empty window."""
    w = lookback(fact, as_of, days)
    approved = _st() == rules.APPROVED
    g = w.groupBy(F.when(approved, F.lit("APPROVED")).otherwise(F.lit("FAILED")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_else_zero(approved).alias("gained"),
        _sum_else_zero(~approved).alias("lost"),
    )
    return g.select(
        "outcome",
        "txn_count",
        to_double("gained").alias("revenue_gained_aud"),
        to_double("lost").alias("revenue_lost_aud"),
    ).orderBy("outcome")


def revenue_gained_lost(split: DataFrame) -> DataFrame:
    """Two (impact, amount) rows for the donut chart; none when the split is empty."""
    g = split.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.max(F.when(F.col("outcome") == "APPROVED", F.col("revenue_gained_aud"))), F.lit(0.0)).alias(
            "Revenue Gained"
        ),
        F.coalesce(F.max("revenue_lost_aud"), F.lit(0.0)).alias("Revenue Lost"),
    ).where(F.col("n") > 0)
    return g.unpivot(
        ids=[], values=["Revenue Gained", "Revenue Lost"], variableColumnName="impact", valueColumnName="amount"
    )


def country_failures(fact: DataFrame, customers: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Failure counts by customer country (upper-cased) and kind; unmatched customers dropped."""
    w = lookback(fact, as_of, days)

    def n_if(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    per_customer = w.groupBy("customer_id").agg(
        n_if(_st() != rules.APPROVED).alias("failures"),
        n_if(_st() == "DECLINED").alias("declined"),
        n_if(_st() == "TIMED_OUT").alias("timed_out"),
        n_if(_st() == rules.FRAUD_DETECTED).alias("fraud_detected"),
        n_if(_st() == "ERROR").alias("error_events"),
    )
    kinds = ["failures", "declined", "timed_out", "fraud_detected", "error_events"]
    return (
        per_customer.join(customers.select("customer_id", F.upper("customer_country").alias("iso2")), "customer_id")
        .where(F.col("iso2").isNotNull())
        .groupBy("iso2")
        .agg(*[F.sum(k).cast("bigint").alias(k) for k in kinds])
    )


def country_failure_ranking(failures: DataFrame, names=rules.COUNTRY_NAMES) -> DataFrame:
    """Country failure counts with readable names, most failures first."""
    code = F.upper(F.trim("iso2"))
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return failures.select(
        code.alias("iso2"),
        F.coalesce(F.try_element_at(lookup, code), code).alias("country_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    ).orderBy(F.col("failures").desc(), "iso2")


def customer_fraud_bands(fact: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Customers with at least one fraud in the window, their fraud share and risk band.

    The band compares integers (fraud x 100 against share x total), so it uses
    the unrounded share exactly.
    """
    w = lookback(fact, as_of, days)
    g = w.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(_st() == rules.FRAUD_DETECTED).alias("fraud_txns"),
        _sum_else_zero(_st() == rules.APPROVED).alias("approved"),
        F.sum(_aud()).alias("s"),
    )
    fraud, total = F.col("fraud_txns"), F.col("total_txns")
    band = (
        F.when((fraud >= 5) | (fraud * 100 >= total * 20), F.lit("HIGH"))
        .when((fraud >= 2) | (fraud * 100 >= total * 10), F.lit("MEDIUM"))
        .when(fraud >= 1, F.lit("LOW"))
        .otherwise(F.lit("NONE"))
    )
    return g.where(fraud >= 1).select(
        "customer_id",
        "total_txns",
        "fraud_txns",
        ratio_half_up(fraud, total, 2, factor=100).alias("fraud_share_pct"),
        to_double("approved").alias("approved_amount_aud"),
        to_double("s").alias("total_amount_aud"),
        ratio_half_up(F.col("s"), total, 2).alias("avg_amount_aud"),
        band.alias("risk_band"),
    )


def top_fraud_customers(bands: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest rounded fraud share, then most frauds and transactions."""
    return bands.orderBy(
        F.col("fraud_share_pct").desc(), F.col("fraud_txns").desc(), F.col("total_txns").desc(), "customer_id"
    ).limit(n)
