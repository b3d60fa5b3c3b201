"""Silver customer dimension: profile, clean and quarantine raw customer versions.

The newest version of each key is taken first, so a bad newest version hides a
good older one. Clean rows and rejects come from the same tagged frame, which
makes them disjoint and together equal to the latest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import norm, pick_or
from paylake.operators.latest import latest_customers, recency_order
from paylake.operators.quality import count_if, first_failing, metrics_long, rows_with_repeated_key
from paylake.schemas import SILVER_CUSTOMER_COLUMNS

REASON = "reject_reason"

PROFILE_METRICS = [
    "customer_bronze_total",
    "customer_distinct_ids",
    "customer_duplicates",
    "id_null",
    "age_null",
    "age_under_18",
    "age_over_100",
    "country_null",
    "risk_null",
    "risk_below_100",
    "risk_above_850",
]


def customer_reject_reason(age_range=rules.AGE_RANGE, risk_range=rules.RISK_RANGE) -> Column:
    """First failing customer rule of a latest row, NULL when the row is clean."""
    age, risk = F.col("customer_age"), F.col("risk_score")
    return first_failing(
        [
            ("ID_NULL", F.col("customer_id").isNull()),
            ("COUNTRY_NULL", norm("customer_country").isNull()),
            ("AGE_NOT_NUMERIC", age.isNull()),
            ("AGE_OUT_OF_RANGE", (age < age_range[0]) | (age > age_range[1])),
            ("RISK_NOT_NUMERIC", risk.isNull()),
            ("RISK_OUT_OF_RANGE", (risk < risk_range[0]) | (risk > risk_range[1])),
        ]
    )


def tag_customers(raw: DataFrame) -> DataFrame:
    """Latest customer rows with reject_reason (NULL for clean rows)."""
    return latest_customers(raw).withColumn(REASON, customer_reject_reason())


def standardise_customers(latest: DataFrame, *kept: str) -> DataFrame:
    """Standardised silver columns of clean latest customer rows, then the columns kept as they are."""
    method = norm("primary_payment_method")
    return latest.select(
        "customer_id",
        F.col("customer_age").cast("int").alias("customer_age"),
        norm("customer_country").alias("customer_country"),
        pick_or(norm("account_status"), rules.CUSTOMER_STATUSES, "UNKNOWN").alias("account_status"),
        F.when(method.isin(*rules.PAYMENT_METHODS), method)
        .when(method.isNull() | (method == ""), F.lit(None).cast("string"))
        .otherwise(F.lit("OTHER"))
        .alias("primary_payment_method"),
        F.col("risk_score").cast("int").alias("risk_score"),
        "uses_twofactor_auth",
        "account_created_date",
        norm("customer_bank_name").alias("customer_bank_name"),
        "load_timestamp",
        *kept,
    )


def clean_customers(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Newest version of each customer that passes every rule, standardised."""
    tagged = tag_customers(raw) if tagged is None else tagged
    return standardise_customers(tagged.where(F.col(REASON).isNull()))


def reject_customers(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Latest customer rows that fail a rule: raw values plus the first failing reason."""
    tagged = tag_customers(raw) if tagged is None else tagged
    return tagged.where(F.col(REASON).isNotNull()).select(*SILVER_CUSTOMER_COLUMNS, REASON)


def profile_customers(raw: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Eleven (metric, value) data-quality counts over raw and latest customers."""
    latest = latest_customers(raw) if latest is None else latest
    age, risk = F.col("customer_age"), F.col("risk_score")
    on_latest = latest.agg(
        F.count(F.lit(1)).alias("customer_distinct_ids"),
        count_if(F.col("customer_id").isNull()).alias("id_null"),
        count_if(age.isNull()).alias("age_null"),
        count_if(age < rules.AGE_RANGE[0]).alias("age_under_18"),
        count_if(age > rules.AGE_RANGE[1]).alias("age_over_100"),
        count_if(norm("customer_country").isNull()).alias("country_null"),
        count_if(risk.isNull()).alias("risk_null"),
        count_if(risk < rules.RISK_RANGE[0]).alias("risk_below_100"),
        count_if(risk > rules.RISK_RANGE[1]).alias("risk_above_850"),
    )
    total = raw.agg(F.count(F.lit(1)).alias("customer_bronze_total"))
    dups = rows_with_repeated_key(raw, "customer_id").withColumnRenamed("dups", "customer_duplicates")
    return (
        metrics_long(total, ["customer_bronze_total"])
        .unionByName(metrics_long(dups, ["customer_duplicates"]))
        .unionByName(metrics_long(on_latest, [m for m in PROFILE_METRICS if m not in ("customer_bronze_total", "customer_duplicates")]))
        .orderBy("metric")
    )


def customer_risk_drift(raw: DataFrame, threshold: int = 700) -> DataFrame:
    """Customers whose newest version moved risk_score across the high-risk line.

    Compares the newest version with the one before it (versions ordered as
    for the silver dimension). A customer shows up when exactly one of the two
    scores is above the threshold; direction says which way it moved.
    dense_rank over the full row order gives exact repeats the same rank, so
    they count once without a separate distinct; only ranks 1 and 2 are kept,
    which Spark limits map-side before the shuffle.
    """
    versions = raw.where(F.col("customer_id").isNotNull())
    w = Window.partitionBy("customer_id").orderBy(*recency_order(versions, "customer_id", ["load_timestamp"], False))
    two = versions.withColumn("__rank", F.dense_rank().over(w)).where(F.col("__rank") <= 2)
    pairs = two.groupBy("customer_id").agg(
        F.max(F.when(F.col("__rank") == 1, F.col("risk_score"))).alias("new_risk_score"),
        F.max(F.when(F.col("__rank") == 2, F.col("risk_score"))).alias("previous_risk_score"),
        F.max(F.when(F.col("__rank") == 1, F.col("load_timestamp"))).alias("changed_at"),
        F.count_distinct("__rank").alias("n"),
    )
    new_high, old_high = F.col("new_risk_score") > threshold, F.col("previous_risk_score") > threshold
    return pairs.where((F.col("n") == 2) & (new_high != old_high)).select(
        "customer_id",
        "previous_risk_score",
        "new_risk_score",
        F.when(new_high, F.lit("INTO_HIGH_RISK")).otherwise(F.lit("OUT_OF_HIGH_RISK")).alias("direction"),
        "changed_at",
    )
