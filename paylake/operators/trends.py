"""Totals at every level, returning customers and payment sizes over rolling spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MONEY = "decimal(28,2)"
_CUBE = {"customer_country": "all_countries", "payment_type": "all_payment_types", "transaction_status": "all_statuses"}


def revenue_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions and AUD amounts by customer country, payment type and status, with every subtotal.

    The fact is summed per customer before it meets the customers, and the eight levels
    are made from those sums, so it is read once. Flags tell a total from an unknown value.
    """
    per_customer = fact.groupBy("customer_id", "payment_type", "transaction_status").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("amount_aud", F.lit(0))).cast(_MONEY).alias("aud")
    )
    lowest = per_customer.join(customers.select("customer_id", "customer_country"), "customer_id", "left")
    lowest = lowest.groupBy(*_CUBE).agg(F.sum("n").alias("n"), F.sum("aud").cast(_MONEY).alias("aud"))
    flags = [(F.grouping(column) == 1).alias(flag) for column, flag in _CUBE.items()]
    totals = lowest.cube(*_CUBE).agg(*flags, F.sum("n").alias("transaction_count"), F.sum("aud").cast(_MONEY).alias("amount_aud"))
    return totals.where("transaction_count IS NOT NULL")


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many of the customers who first paid in a week pay again in each later week.

    A customer's weeks are gathered as one small set, so only one row for each customer is
    ever shuffled to count them without repeats.
    """
    paid = fact.where("transaction_status = 'APPROVED' AND transaction_date_key IS NOT NULL AND customer_id IS NOT NULL")
    weeks = paid.select("customer_id", F.to_date(F.date_trunc("week", "transaction_date_key")).alias("week"))
    active = weeks.groupBy("customer_id").agg(F.collect_set("week").alias("weeks"))
    counts = active.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("active_week"))
    counts = counts.groupBy("cohort_week", "active_week").agg(F.count("*").alias("active_customers"))
    sizes = counts.where("active_week = cohort_week").select("cohort_week", F.col("active_customers").alias("cohort_size"))
    # Half up in whole numbers: 100 x active / size, rounded to hundredths.
    percent = F.expr("((20000 * active_customers + cohort_size) DIV (2 * cohort_size)) / 100D").alias("retention_pct")
    return counts.join(sizes, "cohort_week").select("cohort_week", "active_week", "cohort_size", "active_customers", percent)


#: Size of the quantile sketches; ranks are within about half a percent.
SKETCH_SIZE = 800


def daily_amount_sketches(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """One quantile sketch of AUD amounts for each day and merchant country."""
    rows = fact.where("transaction_date_key IS NOT NULL AND amount_aud IS NOT NULL").select("merchant_id", "transaction_date_key", "amount_aud")
    joined = rows.join(merchants.select("merchant_id", "merchant_country"), "merchant_id")
    return joined.groupBy("merchant_country", "transaction_date_key").agg(
        F.count("*").alias("transaction_count"), F.kll_sketch_agg_double(F.col("amount_aud").cast("double"), SKETCH_SIZE).alias("amounts")
    )


def rolling_percentiles(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Median, 90th and 95th percentile of amounts over the days that end with each date, from daily sketches alone."""
    ends = sketches.select("merchant_country", F.col("transaction_date_key").alias("end_date"))
    reached = F.explode(F.sequence("transaction_date_key", F.date_add("transaction_date_key", days - 1))).alias("end_date")
    spans = sketches.select("merchant_country", reached, "transaction_count", "amounts")
    # Countries are compared with NULL as a value of its own.
    same = spans["merchant_country"].eqNullSafe(ends["merchant_country"]) & (spans["end_date"] == ends["end_date"])
    merged = spans.join(ends, same, "left_semi").groupBy("merchant_country", "end_date").agg(
        F.sum("transaction_count").alias("transaction_count"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts")
    )
    shares = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    found = [F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select("merchant_country", "end_date", "transaction_count", *found)
