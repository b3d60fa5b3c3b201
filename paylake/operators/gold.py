"""Gold star schema: dimensions, log rollup, fact and the wide analytics view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.schemas import GOLD_CUSTOMER_COLUMNS, GOLD_FACT_COLUMNS, MERCHANT


def dim_customer(silver_customer: DataFrame) -> DataFrame:
    """Customer dimension: the clean customers without bank name and load time."""
    return silver_customer.select(*GOLD_CUSTOMER_COLUMNS)


def dim_merchant(silver_merchant: DataFrame) -> DataFrame:
    """Merchant dimension: the clean merchants without load time."""
    return silver_merchant.select(*[c for c in MERCHANT.fieldNames() if c != "load_timestamp"])


def log_rollup(silver_log: DataFrame) -> DataFrame:
    """Per-transaction summary of its log events (any number of events per transaction)."""
    code, message = F.col("error_code"), F.col("error_message")
    real_code = code.isNotNull() & (code != rules.NO_VALUE)
    return silver_log.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("total_log_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max(F.when(real_code, 1).otherwise(0)).alias("has_error"),
        F.max(F.when(F.col("event_type") == rules.FRAUD_DETECTION_EVENT, 1).otherwise(0)).alias("has_fraud_detection"),
        F.max(F.when(real_code, code)).alias("last_error_code"),
        F.max(F.when(message != rules.NO_ERROR_MESSAGE, message)).alias("last_error_message"),
        F.max("system_component").alias("last_system_component"),
    )


def fact_transactions(silver_fact: DataFrame) -> DataFrame:
    """Transaction fact: date key added, load time renamed, currency dropped."""
    return silver_fact.withColumn("transaction_date_key", F.to_date("transaction_date")).withColumnRenamed(
        "load_timestamp", "src_load_timestamp"
    ).select(*GOLD_FACT_COLUMNS)


ANALYTICS_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_date_key",
    "customer_id",
    "customer_country",
    "customer_age",
    "customer_risk_score",
    "uses_twofactor_auth",
    "customer_account_status",
    "customer_primary_payment_method",
    "merchant_id",
    "merchant_name",
    "merchant_country",
    "merchant_category_code",
    "merchant_risk_level",
    "processing_tier",
    "merchant_account_status",
    "payment_type",
    "transaction_status",
    "failure_category",
    "is_fraud",
    "amount_usd",
    "amount_aud",
    "fx_rate",
    "bank_name",
    "total_log_events",
    "has_error",
    "has_fraud_detection",
    "last_error_code",
    "last_error_message",
    "last_system_component",
    "is_approved",
    "is_failed",
    "transaction_type",
]


def transactions_analytics(
    fact: DataFrame, customers: DataFrame, merchants: DataFrame, log_agg: DataFrame
) -> DataFrame:
    """Every fact row with its customer, merchant and log summary; never drops a row.

    Customer and merchant ids come from the dimensions, so an orphan shows NULL.
    The joins are left outer joins on each dimension's unique key; Spark picks
    broadcast or sort-merge from the measured sizes, and adaptive execution
    splits a skewed fact-side partition (a shared account, a hot merchant).
    """
    c = customers.select(
        F.col("customer_id").alias("c_customer_id"),
        "customer_country",
        "customer_age",
        F.col("risk_score").alias("customer_risk_score"),
        "uses_twofactor_auth",
        F.col("account_status").alias("customer_account_status"),
        F.col("primary_payment_method").alias("customer_primary_payment_method"),
    )
    m = merchants.select(
        F.col("merchant_id").alias("m_merchant_id"),
        "merchant_name",
        "merchant_country",
        "merchant_category_code",
        "merchant_risk_level",
        "processing_tier",
        "merchant_account_status",
    )
    lg = log_agg.select(
        F.col("transaction_id").alias("l_transaction_id"),
        "total_log_events",
        "has_error",
        "has_fraud_detection",
        "last_error_code",
        "last_error_message",
        "last_system_component",
    )
    # The log summary joins first: fact and rollup are both keyed by
    # transaction_id, so that join can reuse their partitioning.
    joined = (
        fact.join(lg, fact["transaction_id"] == lg["l_transaction_id"], "left")
        .join(c, fact["customer_id"] == c["c_customer_id"], "left")
        .join(m, fact["merchant_id"] == m["m_merchant_id"], "left")
    )
    approved = F.when(F.col("transaction_status") == rules.APPROVED, 1).otherwise(0)
    domestic = F.coalesce(F.col("customer_country") == F.col("merchant_country"), F.lit(False))
    return (
        joined.drop("customer_id", "merchant_id")
        .withColumnRenamed("c_customer_id", "customer_id")
        .withColumnRenamed("m_merchant_id", "merchant_id")
        .withColumn("is_approved", approved)
        .withColumn("is_failed", F.lit(1) - approved)
        .withColumn("transaction_type", F.when(domestic, F.lit("Domestic")).otherwise(F.lit("International")))
        .select(*ANALYTICS_COLUMNS)
    )


def analytics_preview(
    fact: DataFrame, customers: DataFrame, merchants: DataFrame, log_agg: DataFrame, n: int = 10
) -> DataFrame:
    """The n rows of the analytics view with the smallest transaction ids.

    The view keeps every fact row, so the rows are chosen before anything is joined.
    """
    first = fact.orderBy("transaction_id").limit(n)
    return transactions_analytics(first, customers, merchants, log_agg).orderBy("transaction_id")
