"""Silver merchant dimension: profile, clean and quarantine raw merchant versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import collapse_whitespace, norm, pick_or
from paylake.operators.latest import latest_merchants
from paylake.operators.quality import count_if, differs, first_failing, metrics_long, repeated_keys, rows_with_repeated_key
from paylake.schemas import MERCHANT

REASON = "reject_reason"

PROFILE_METRICS = [
    "merchant_bronze_total",
    "merchant_distinct_ids",
    "merchant_duplicates",
    "id_null",
    "country_null",
    "mcc_invalid",
    "status_invalid",
    "risk_invalid",
]


def _mcc_invalid(mcc_range=rules.MCC_RANGE) -> Column:
    mcc = F.col("merchant_category_code")
    return mcc.isNull() | (mcc < mcc_range[0]) | (mcc > mcc_range[1])


def merchant_reject_reason() -> Column:
    """First failing merchant rule of a latest row, NULL when the row is clean."""
    status, risk = norm("merchant_account_status"), norm("merchant_risk_level")
    return first_failing(
        [
            ("ID_NULL", F.col("merchant_id").isNull()),
            ("COUNTRY_NULL", norm("merchant_country").isNull()),
            ("MCC_INVALID", _mcc_invalid()),
            ("STATUS_INVALID", status.isNull() | ~status.isin(*rules.MERCHANT_STATUSES)),
            ("RISK_INVALID", risk.isNull() | ~risk.isin(*rules.MERCHANT_RISK_LEVELS)),
        ]
    )


def tag_merchants(raw: DataFrame) -> DataFrame:
    """Latest merchant rows with reject_reason (NULL for clean rows)."""
    return latest_merchants(raw).withColumn(REASON, merchant_reject_reason())


def standardise_merchants(latest: DataFrame, *kept: str) -> DataFrame:
    """Standardised silver columns of clean latest merchant rows, then the columns kept as they are."""
    return latest.select(
        "merchant_id",
        norm(collapse_whitespace("merchant_name")).alias("merchant_name"),
        norm("merchant_country").alias("merchant_country"),
        F.col("merchant_category_code").cast("int").alias("merchant_category_code"),
        pick_or(norm("processing_tier"), rules.PROCESSING_TIERS, rules.DEFAULT_TIER).alias("processing_tier"),
        norm("merchant_account_status").alias("merchant_account_status"),
        norm("merchant_risk_level").alias("merchant_risk_level"),
        norm("merchant_bank_name").alias("merchant_bank_name"),
        "registration_date",
        "load_timestamp",
        *kept,
    )


def clean_merchants(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Newest version of each merchant that passes every rule, standardised."""
    tagged = tag_merchants(raw) if tagged is None else tagged
    return standardise_merchants(tagged.where(F.col(REASON).isNull()))


def reject_merchants(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Latest merchant rows that fail a rule: raw values plus the first failing reason."""
    tagged = tag_merchants(raw) if tagged is None else tagged
    return tagged.where(F.col(REASON).isNotNull()).select(*MERCHANT.fieldNames(), REASON)


def profile_merchants(raw: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Eight (metric, value) data-quality counts over raw and latest merchants.

    status_invalid and risk_invalid skip NULL values, unlike the reject rules.
    """
    latest = latest_merchants(raw) if latest is None else latest
    status, risk = norm("merchant_account_status"), norm("merchant_risk_level")
    on_latest = latest.agg(
        F.count(F.lit(1)).alias("merchant_distinct_ids"),
        count_if(F.col("merchant_id").isNull()).alias("id_null"),
        count_if(norm("merchant_country").isNull()).alias("country_null"),
        count_if(_mcc_invalid()).alias("mcc_invalid"),
        count_if(~status.isin(*rules.MERCHANT_STATUSES)).alias("status_invalid"),
        count_if(~risk.isin(*rules.MERCHANT_RISK_LEVELS)).alias("risk_invalid"),
    )
    total = raw.agg(F.count(F.lit(1)).alias("merchant_bronze_total"))
    dups = rows_with_repeated_key(raw, "merchant_id").withColumnRenamed("dups", "merchant_duplicates")
    return (
        metrics_long(total, ["merchant_bronze_total"])
        .unionByName(metrics_long(dups, ["merchant_duplicates"]))
        .unionByName(metrics_long(on_latest, [m for m in PROFILE_METRICS if m not in ("merchant_bronze_total", "merchant_duplicates")]))
        .orderBy("metric")
    )


def merchant_version_history(raw: DataFrame) -> DataFrame:
    """Merchant keys delivered more than once: versions, distinct versions, status and risk changes.

    Exact repeats collapse in a first aggregation over whole rows (combined
    map-side), so the per-key aggregation sees one row per distinct version.
    """
    per_row = raw.join(repeated_keys(raw, "merchant_id"), "merchant_id", "left_semi").groupBy(*MERCHANT.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("merchant_id")
        .agg(
            F.sum("n").alias("versions"),
            F.count(F.lit(1)).alias("distinct_versions"),
            differs(norm("merchant_account_status")).alias("status_changed"),
            differs(norm("merchant_risk_level")).alias("risk_changed"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
    )
