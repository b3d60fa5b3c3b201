"""Silver transaction fact: profile, validate, convert to AUD and quarantine.

A transaction's outcome has three values. It is clean when every rule is false,
rejected when some rule is true, and unresolved when no rule is true but the
currency or status rule is unknown because that value is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import amount_in_aud, currency_code, fx_rate, norm, payment_method
from paylake.operators.latest import latest_transactions
from paylake.operators.quality import count_if, differs, first_failing, metrics_long, repeated_keys
from paylake.schemas import SILVER_TRANSACTION_COLUMNS, TRANSACTION

REASON = "reject_reason"
OUTCOME = "__outcome"
CUR, ST = "__currency_code", "__status"
CLEAN, REJECTED, UNRESOLVED = "clean", "rejected", "unresolved"

PROFILE_METRICS = [
    "transaction_bronze_total",
    "transaction_distinct_ids",
    "transaction_duplicates",
    "txn_id_null",
    "merchant_id_null",
    "customer_id_null",
    "amount_null",
    "amount_zero_or_negative",
    "currency_invalid",
    "status_invalid",
    "payment_type_null",
]


def _rules(cur: Column | None = None, st: Column | None = None) -> list[tuple[str, Column]]:
    amount = F.col("amount_usd")
    cur = currency_code("currency") if cur is None else cur
    st = norm("transaction_status") if st is None else st
    return [
        ("TXN_ID_NULL", F.col("transaction_id").isNull()),
        ("MERCHANT_ID_NULL", F.col("merchant_id").isNull()),
        ("CUSTOMER_ID_NULL", F.col("customer_id").isNull()),
        ("AMOUNT_NULL", amount.isNull()),
        ("AMOUNT_INVALID", amount <= 0),
        ("CURRENCY_INVALID", ~cur.isin(*rules.CURRENCIES)),
        ("STATUS_INVALID", ~st.isin(*rules.TRANSACTION_STATUSES)),
    ]


def transaction_reject_reason() -> Column:
    """First failing rule of a raw row judged by itself, NULL when none is true."""
    return first_failing(_rules())


def passes_all_rules(cur: Column | None = None, st: Column | None = None) -> Column:
    """True only when every transaction rule is false (NULL counts as not passing)."""
    cond = None
    for _, fails in _rules(cur, st):
        ok = ~fails
        cond = ok if cond is None else cond & ok
    return F.coalesce(cond, F.lit(False))


def tag_transactions(latest: DataFrame) -> DataFrame:
    """Latest transaction rows with reject_reason and an outcome column.

    The standardised currency and status are computed once per row and kept
    in helper columns for the rules and the silver projection.
    """
    cur, st = F.col(CUR), F.col(ST)
    return (
        latest.withColumn(CUR, currency_code("currency"))
        .withColumn(ST, norm("transaction_status"))
        .withColumn(REASON, first_failing(_rules(cur, st)))
        .withColumn(
            OUTCOME,
            F.when(F.col(REASON).isNotNull(), F.lit(REJECTED))
            .when(passes_all_rules(cur, st), F.lit(CLEAN))
            .otherwise(F.lit(UNRESOLVED)),
        )
    )


def standardise_transactions(rows: DataFrame, rates=rules.FX_RATES_TO_AUD) -> DataFrame:
    """Silver columns of valid transaction rows: AUD amount, fraud flag, failure category."""
    cur = F.col(CUR) if CUR in rows.columns else currency_code("currency")
    st = F.col(ST) if ST in rows.columns else norm("transaction_status")
    category = None
    for status, cat in rules.FAILURE_CATEGORY.items():
        category = F.when(st == status, F.lit(cat)) if category is None else category.when(st == status, F.lit(cat))
    out = rows.select(
        "transaction_id",
        "merchant_id",
        "customer_id",
        "transaction_date",
        "amount_usd",
        cur.alias("currency"),
        fx_rate(cur, rates).alias("fx_rate"),
        payment_method("payment_type").alias("payment_type"),
        st.alias("transaction_status"),
        (st == rules.FRAUD_DETECTED).alias("is_fraud"),
        category.otherwise(F.lit("OTHER")).alias("failure_category"),
        norm("bank_name").alias("bank_name"),
        "load_timestamp",
    ).withColumn("amount_aud", amount_in_aud("amount_usd", "fx_rate"))
    return out.select(*SILVER_TRANSACTION_COLUMNS)


def clean_transactions(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Validated, standardised newest transaction versions converted to AUD."""
    tagged = tag_transactions(latest_transactions(raw)) if tagged is None else tagged
    return standardise_transactions(tagged.where(F.col(OUTCOME) == CLEAN))


def reject_transactions(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Newest transaction versions that break a rule: raw values plus the first failing reason."""
    tagged = tag_transactions(latest_transactions(raw)) if tagged is None else tagged
    return tagged.where(F.col(OUTCOME) == REJECTED).select(*TRANSACTION.fieldNames(), REASON)


def unresolved_transactions(raw: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Newest versions that are neither clean nor rejected: currency or status is NULL."""
    tagged = tag_transactions(latest_transactions(raw)) if tagged is None else tagged
    return tagged.where(F.col(OUTCOME) == UNRESOLVED).select(*TRANSACTION.fieldNames())


def profile_transactions(raw: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Eleven (metric, value) data-quality counts over raw and latest transactions.

    transaction_duplicates is raw rows minus distinct non-NULL ids; the distinct
    count comes from the latest rows (one per id, NULL group included), so no
    second distinct aggregation is needed.
    """
    latest = latest_transactions(raw) if latest is None else latest
    cur = F.col(CUR) if CUR in latest.columns else currency_code("currency")
    st = F.col(ST) if ST in latest.columns else norm("transaction_status")
    on_latest = latest.agg(
        F.count(F.lit(1)).alias("transaction_distinct_ids"),
        count_if(F.col("transaction_id").isNull()).alias("txn_id_null"),
        count_if(F.col("merchant_id").isNull()).alias("merchant_id_null"),
        count_if(F.col("customer_id").isNull()).alias("customer_id_null"),
        count_if(F.col("amount_usd").isNull()).alias("amount_null"),
        count_if(F.col("amount_usd") <= 0).alias("amount_zero_or_negative"),
        count_if(~cur.isin(*rules.CURRENCIES)).alias("currency_invalid"),
        count_if(~st.isin(*rules.TRANSACTION_STATUSES)).alias("status_invalid"),
        count_if(F.col("payment_type").isNull()).alias("payment_type_null"),
    )
    total = raw.agg(F.count(F.lit(1)).alias("transaction_bronze_total"))
    both = total.unionByName(on_latest, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["transaction_bronze_total", *on_latest.columns]]
    )
    both = both.withColumn(
        "transaction_duplicates",
        F.col("transaction_bronze_total") - (F.col("transaction_distinct_ids") - F.col("txn_id_null")),
    )
    return metrics_long(both, PROFILE_METRICS).orderBy("metric")


def transaction_version_history(raw: DataFrame) -> DataFrame:
    """Transaction keys delivered more than once, with version counts and change flags.

    Keys are counted first, so whole rows are read on only for repeated ones.
    Exact repeats then collapse map-side before the per-key aggregation; a hot
    key therefore never ships all its rows.
    """
    cols = TRANSACTION.fieldNames()
    per_row = (
        raw.join(repeated_keys(raw, "transaction_id"), "transaction_id", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_row.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("versions"),
            F.count(F.lit(1)).alias("distinct_versions"),
            differs(norm("transaction_status")).alias("status_changed"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        )
    )
