"""Times when a bank failed one payment after another.

Runs of failures are found hour by hour, so that a bank with very many payments is
spread over many tasks, and are then joined where one ends its hour and the next
begins its own. As two payments of a run lie at most an hour apart, no hour can
lie between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAILED = ("DECLINED", "TIMED_OUT", "ERROR")
LEAST_ATTEMPTS = 3
_MONEY = "decimal(28,2)"


def failure_runs(fact: DataFrame) -> DataFrame:
    """Longest runs of failed payments within each hour of a bank.

    starts_hour and ends_hour tell whether the run holds the first and the last payment of its hour.
    """
    rows = fact.where("bank_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_status <> 'FRAUD_DETECTED'").select(
        "bank_name", "transaction_date", "transaction_id", F.coalesce("amount_aud", F.lit(0)).alias("amount_aud"),
        F.col("transaction_status").isin(*FAILED).alias("failed"), F.date_trunc("hour", "transaction_date").alias("hour"), F.to_date("transaction_date").alias("day"),
    )
    in_order = Window.partitionBy("bank_name", "hour").orderBy("transaction_date", "transaction_id")
    numbered = rows.withColumns(
        {
            "approvals": F.count(F.when(~F.col("failed"), 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
            "is_first": F.lag("hour").over(in_order).isNull(),
            "is_last": F.lead("hour").over(in_order).isNull(),
        }
    )
    place = F.struct("transaction_date", "transaction_id")
    return numbered.where("failed").groupBy("bank_name", "day", "hour", "approvals").agg(
        F.min(place).alias("first"), F.max("transaction_date").alias("ended_at"), F.count("*").alias("failed_attempts"),
        F.sum("amount_aud").cast(_MONEY).alias("lost_aud"), F.max("is_first").alias("starts_hour"), F.max("is_last").alias("ends_hour"),
    ).select(
        "day", "bank_name", F.col("first.transaction_id").alias("first_transaction_id"), F.col("first.transaction_date").alias("started_at"),
        "ended_at", "failed_attempts", "lost_aud", "starts_hour", "ends_hour",
    )


def bank_outages(runs: DataFrame) -> DataFrame:
    """Runs of at least three failures in a row, joined over the ends of hours; one row per outage."""
    # Only runs at an end of their hour can go on in another one; there are at most two of them in an hour.
    edges = runs.where("starts_hour OR ends_hour")
    in_order = Window.partitionBy("bank_name").orderBy("started_at", "first_transaction_id")
    goes_on = (
        F.col("starts_hour") & F.lag("ends_hour").over(in_order)
        & (F.col("started_at") <= F.lag("ended_at").over(in_order) + F.expr("INTERVAL 60 MINUTES"))
    )
    numbered = edges.withColumn("breaks", F.when(goes_on, 0).otherwise(1)).withColumn("outage", F.sum("breaks").over(in_order))
    joined = numbered.groupBy("bank_name", "outage").agg(
        F.min(F.struct("started_at", "first_transaction_id")).alias("first"), F.max("ended_at").alias("ended_at"),
        F.sum("failed_attempts").alias("failed_attempts"), F.sum("lost_aud").cast(_MONEY).alias("lost_aud"),
    ).select("first.first_transaction_id", "bank_name", "first.started_at", "ended_at", "failed_attempts", "lost_aud")
    inner = runs.where("NOT starts_hour AND NOT ends_hour").select(joined.columns)
    return inner.unionByName(joined).where(F.col("failed_attempts") >= LEAST_ATTEMPTS)
