"""What a customer did shortly before each transaction, as input for fraud rules and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake import rules

_SUMS = ["attempts_24h", "failures_24h", "amount_aud_7d", "merchants_7d"]


def transaction_velocity_features(fact: DataFrame) -> DataFrame:
    """One row per fact row: the customer's attempts, failures, spending and merchants in the time before it.

    Only transactions with an earlier date count, over 24 hours or 7 days with the far end included.
    A row without a date gets zeros and counts for none.

    Each transaction adds to the customer's figures from its own moment on and is taken off again when
    it leaves the span, so every figure is a running total; no row looks through the rows before
    it. Totals run within a day and start from the sums of the days before: a customer
    with very many transactions is spread over as many tasks as days.
    """
    at, aud = F.col("transaction_date"), F.coalesce("amount_aud", F.lit(0)).cast("decimal(18,2)")
    failed = (F.col("transaction_status") != rules.APPROVED).cast("long")
    week_later = at + F.expr("INTERVAL 7 DAYS")
    again = F.lead(at).over(Window.partitionBy("customer_id", "merchant_id").orderBy("transaction_date"))

    def event(when, place, attempts=0, failures=0, amount=0, merchants=0, seen=None, transaction=None):
        sums = [F.lit(attempts).cast("long"), F.lit(failures).cast("long"), F.lit(amount).cast("decimal(18,2)"), F.lit(merchants).cast("long")]
        return F.struct(
            when.alias("at"), F.lit(place).alias("place"), *[s.alias(name) for s, name in zip(sums, _SUMS)],
            F.lit(seen).cast("timestamp_ntz").alias("seen"), F.lit(transaction).cast("string").alias("transaction_id"),
        )

    # At the same moment, figures are read (place 0) before they change (place 1).
    events = F.array(
        event(at, 0, transaction=F.col("transaction_id")),
        event(at, 1, 1, failed, aud, 1, seen=at),
        event(at + F.expr("INTERVAL 24 HOURS"), 1, -1, -failed),
        event(week_later, 1, amount=-aud),
        # A merchant counts once: until a week has passed or the next transaction there takes over.
        event(F.when(at.isNotNull(), F.least(week_later, "again")), 1, merchants=-1),
    )
    changes = fact.withColumn("again", again).select("customer_id", F.inline(events)).where("at IS NOT NULL OR place = 0")
    changes = changes.withColumn("day", F.to_date("at"))

    so_far = Window.partitionBy("customer_id", "day").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day = changes.select(
        "customer_id", "day", "place", "transaction_id", *[F.sum(c).over(so_far).alias(c) for c in _SUMS], F.max("seen").over(so_far).alias("seen")
    )
    days = changes.where("day IS NOT NULL").groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("seen").alias("seen"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", *[F.sum(c).over(before).alias(f"{c}_before") for c in _SUMS], F.max("seen").over(before).alias("seen_before"))

    def total(name):
        kind = "decimal(28,2)" if name == "amount_aud_7d" else "long"
        return (F.col(name) + F.coalesce(f"{name}_before", F.lit(0))).cast(kind).alias(name)

    return in_day.where("place = 0").join(days, ["customer_id", "day"], "left").select(
        "transaction_id", "customer_id", *map(total, _SUMS), F.coalesce("seen", "seen_before").alias("previous_transaction_date")
    )
