"""Purchases: runs of payment attempts in which a customer retries at the same merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake import rules

_PAIR = ["customer_id", "merchant_id"]


def purchase_retry_outcomes(fact: DataFrame, retry_hours: int = 24) -> DataFrame:
    """One row per purchase: its first and last attempt, their number, and how it ended.

    An attempt continues the purchase before it if that attempt failed and is at
    most retry_hours older. An attempt without a date is a purchase of its own.
    outcome is APPROVED (at the first attempt), RECOVERED (by a retry) or LOST.

    Runs of attempts are found within each day, so that a shared account that pays at one
    merchant all the time is spread over many tasks. Then only the first and the last
    run of each day meet those of other days.
    """

    def goes_on(before: Column, attempt: Column) -> Column:
        oldest = attempt["transaction_date"] - F.expr(f"INTERVAL {retry_hours} HOURS")
        return F.coalesce(~before["approved"] & (before["transaction_date"] >= oldest), F.lit(False))

    def numbered(rows: DataFrame, group: list[str], first: str, last: str, name: str) -> DataFrame:
        """rows with a number that rises where a row does not go on with the one before it."""
        in_order = Window.partitionBy(*group).orderBy(first)
        starts = F.when(goes_on(F.lag(last).over(in_order), F.col(first)), 0).otherwise(1)
        return rows.withColumn("starts", starts).withColumn(name, F.sum("starts").over(in_order))

    approved = (F.col("transaction_status") == rules.APPROVED).alias("approved")
    attempts = fact.select(
        *_PAIR, F.to_date("transaction_date").alias("day"), F.struct("transaction_date", "transaction_id", approved, "amount_aud").alias("attempt")
    )
    in_day = Window.partitionBy(*_PAIR, "day").orderBy("attempt")
    at_edge = F.col("day").isNotNull() & (F.lag("day").over(in_day).isNull() | F.lead("day").over(in_day).isNull())
    runs = (
        numbered(attempts, [*_PAIR, "day"], "attempt", "attempt", "run")
        .withColumn("at_edge", at_edge)
        .groupBy(*_PAIR, "day", "run")
        .agg(F.min("attempt").alias("first"), F.max("attempt").alias("last"), F.count("*").alias("attempts"), F.max("at_edge").alias("at_edge"))
    )
    # Runs inside a day are whole purchases; each is a group of its own.
    runs = runs.withColumn("inside", F.when(~F.col("at_edge"), F.col("first.transaction_id")))
    purchases = (
        numbered(runs, [*_PAIR, "inside"], "first", "last", "purchase")
        .groupBy(*_PAIR, "inside", "purchase")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("attempts").alias("attempts"))
    )
    outcome = F.when(~F.col("last.approved"), F.lit("LOST")).when(F.col("attempts") == 1, F.lit("APPROVED")).otherwise(F.lit("RECOVERED"))
    return purchases.select(
        F.col("first.transaction_id").alias("first_transaction_id"),
        F.col("last.transaction_id").alias("last_transaction_id"),
        *_PAIR,
        "attempts",
        outcome.alias("outcome"),
        F.col("last.amount_aud").alias("amount_aud"),
    )
