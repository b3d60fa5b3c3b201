"""What was known when: states of customers, merchants and transactions over time.

A delivered version holds from its load time until the next one is loaded. For
customers and merchants, a NULL load time means known from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import amount_in_aud, fx_rate
from paylake.operators import customers, merchants, transactions

FROM, TO = "valid_from", "valid_to"

POINT_IN_TIME_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_status",
    "is_fraud",
    "amount_aud",
    "customer_id",
    "customer_risk_score",
    "customer_account_status",
    "uses_twofactor_auth",
    "merchant_id",
    "merchant_risk_level",
    "merchant_account_status",
    "processing_tier",
]


def versions_in_time(raw: DataFrame, key: str) -> DataFrame:
    """The winning version of each key and load time, with valid_from and valid_to (the next later load time).

    Rows without a key are left out. Among versions loaded at the same instant
    the greatest by the remaining columns wins, as for the newest version. They
    are reduced before the shuffle, so repeated deliveries do not pile up.
    """
    others = [c for c in raw.columns if c not in (key, "load_timestamp")]
    at_once = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key, "load_timestamp")
        .agg(F.max(F.struct(*others)).alias("version"))
        .select(key, "version.*", "load_timestamp")
    )
    by_load = Window.partitionBy(key).orderBy(F.col("load_timestamp").asc_nulls_first())
    return at_once.withColumns({FROM: F.col("load_timestamp"), TO: F.lead("load_timestamp").over(by_load)})


def customer_states(raw: DataFrame) -> DataFrame:
    """Every cleaned customer version with the span in which it was the newest; a bad version leaves a gap."""
    good = versions_in_time(raw, "customer_id").where(customers.customer_reject_reason().isNull())
    return customers.standardise_customers(good, FROM, TO).drop("load_timestamp")


def merchant_states(raw: DataFrame) -> DataFrame:
    """Every cleaned merchant version with the span in which it was the newest; a bad version leaves a gap."""
    good = versions_in_time(raw, "merchant_id").where(merchants.merchant_reject_reason().isNull())
    return merchants.standardise_merchants(good, FROM, TO).drop("load_timestamp")


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per customer and longest unbroken span with the same cleaned state.

    valid_from is NULL for a span without a beginning, valid_to for one without
    an end. Versions that change nothing after cleaning add no row.
    """
    states = customer_states(raw)
    columns = [c for c in states.columns if c not in (FROM, TO)]
    in_order = Window.partitionBy("customer_id").orderBy(F.col(FROM).asc_nulls_first())
    state = F.struct(*columns)
    goes_on = F.lag(state).over(in_order).eqNullSafe(state) & (F.lag(TO).over(in_order) == F.col(FROM))
    spans = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("starts").over(in_order))
    return (
        spans.groupBy("customer_id", "span")
        .agg(
            F.first(state).alias("state"),
            F.min(F.struct(FROM)).alias("begin"),
            F.max(F.struct(F.col(TO).isNull().alias("open"), TO)).alias("end"),
        )
        .select("state.*", f"begin.{FROM}", f"end.{TO}", F.col("end.open").alias("is_current"))
    )


def point_in_time_fact(fact: DataFrame, raw_customers: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """Every fact row with its customer's and merchant's state as known at transaction_date.

    The states are NULL where none was known then, or where the row has no date.
    Spans of one id never overlap, so a fact row meets at most one of each.
    """
    customer = customer_states(raw_customers).select(
        F.col("customer_id").alias("c_id"),
        F.col("risk_score").alias("customer_risk_score"),
        F.col("account_status").alias("customer_account_status"),
        "uses_twofactor_auth",
        F.col(FROM).alias("c_from"),
        F.col(TO).alias("c_to"),
    )
    merchant = merchant_states(raw_merchants).select(
        F.col("merchant_id").alias("m_id"),
        "merchant_risk_level",
        "merchant_account_status",
        "processing_tier",
        F.col(FROM).alias("m_from"),
        F.col(TO).alias("m_to"),
    )
    at = F.col("transaction_date")

    def held(start: str, end: str):
        return at.isNotNull() & (F.col(start).isNull() | (F.col(start) <= at)) & (F.col(end).isNull() | (at < F.col(end)))

    return (
        fact.join(customer, (fact["customer_id"] == F.col("c_id")) & held("c_from", "c_to"), "left")
        .join(merchant, (fact["merchant_id"] == F.col("m_id")) & held("m_from", "m_to"), "left")
        .drop("c_id", "c_from", "c_to", "m_id", "m_from", "m_to")
    )


def daily_revenue_restatement(raw: DataFrame) -> DataFrame:
    """Approved revenue of each day as known when the day ended, against the final figure.

    A version counts in the first figures of its day if it was the newest one
    loaded before the following midnight, and in the final ones if it is the
    newest of all. A NULL load time counts as newest, but was never known before.
    """
    loaded = F.col("load_timestamp")
    timeless = F.max(loaded.isNull()).over(Window.partitionBy("transaction_id"))
    day = F.to_date("transaction_date")
    midnight = F.date_add(day, 1).cast("timestamp_ntz")
    versions = versions_in_time(raw, "transaction_id").select(
        "*",
        day.alias("day"),
        F.coalesce((loaded < midnight) & (F.col(TO).isNull() | (F.col(TO) >= midnight)), F.lit(False)).alias("first"),
        (loaded.isNull() | (F.col(TO).isNull() & ~timeless)).alias("final"),
    )
    counted = transactions.tag_transactions(versions.where("day IS NOT NULL AND (first OR final)")).where(
        (F.col(transactions.OUTCOME) == transactions.CLEAN) & (F.col(transactions.ST) == rules.APPROVED)
    )
    aud = amount_in_aud("amount_usd", fx_rate(transactions.CUR))

    def revenue(when: str):
        return F.coalesce(F.sum(F.when(F.col(when), aud)), F.lit(0)).cast("decimal(28,2)")

    return (
        counted.groupBy(F.col("day").alias("transaction_date"))
        .agg(
            F.count_if("first").alias("first_count"),
            F.count_if("final").alias("final_count"),
            revenue("first").alias("first_revenue_aud"),
            revenue("final").alias("final_revenue_aud"),
        )
        .withColumn("change_aud", (F.col("final_revenue_aud") - F.col("first_revenue_aud")).cast("decimal(28,2)"))
    )
