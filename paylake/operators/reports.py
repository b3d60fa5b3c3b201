"""Business reports over the silver and gold transaction tables.

Reports that need a dimension aggregate the fact per dimension key first and
join afterwards: the join then moves one row per key instead of every
transaction, and a hot key (a marketplace merchant, a shared account) is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import ratio_half_up, to_double



def _st() -> Column:
    return F.col("transaction_status")


def _aud() -> Column:
    return F.col("amount_aud")


def _n() -> Column:
    return F.count(F.lit(1))


def _n_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum_if(cond: Column) -> Column:
    """Sum of amount_aud over rows where cond holds; 0 (not NULL) when no row does."""
    return F.sum(F.when(cond, _aud()).otherwise(F.lit(0).cast("decimal(18,2)")))


def money(col: Column | str) -> Column:
    """An exact decimal money sum as a double (already exact at 2 places)."""
    return to_double(F.round(F.col(col) if isinstance(col, str) else col, 2))


def fraud_transactions(silver_fact: DataFrame) -> DataFrame:
    """Every clean transaction with status FRAUD_DETECTED."""
    return silver_fact.where(_st() == rules.FRAUD_DETECTED)


def fraud_summary(silver_fact: DataFrame) -> DataFrame:
    """Counts and unrounded AUD totals by fraud flag and failure category."""
    g = silver_fact.groupBy("is_fraud", "failure_category").agg(_n().alias("transaction_count"), F.sum(_aud()).alias("s"))
    return g.select(
        "is_fraud",
        "failure_category",
        "transaction_count",
        to_double("s").alias("total_amount_aud"),
        (to_double("s") / F.col("transaction_count")).alias("avg_amount_aud"),
    ).orderBy(F.col("is_fraud").desc_nulls_last(), F.col("transaction_count").desc(), "failure_category")


def status_revenue_impact(fact: DataFrame) -> DataFrame:
    """Per status: count, share of all rows, AUD total and whether revenue was gained or lost.

    The share uses a window over the grouped result, which holds one row per
    status, so the un-partitioned window is tiny.
    """
    g = fact.groupBy("transaction_status").agg(_n().alias("transaction_count"), F.sum(_aud()).alias("s"))
    total = F.sum("transaction_count").over(Window.partitionBy())
    return g.select(
        "transaction_status",
        "transaction_count",
        ratio_half_up(F.col("transaction_count"), total, 2, factor=100).alias("percentage"),
        money("s").alias("total_amount_aud"),
        F.when(_st() == rules.APPROVED, F.lit("Revenue Gained")).otherwise(F.lit("Revenue Lost")).alias("revenue_impact"),
    ).orderBy(F.col("transaction_count").desc(), "transaction_status")


def failure_breakdown(fact: DataFrame) -> DataFrame:
    """Failure categories with their share of all failures and the AUD revenue lost."""
    g = (
        fact.where(F.col("failure_category") != rules.NO_VALUE)
        .groupBy("failure_category")
        .agg(_n().alias("failure_count"), F.sum(_aud()).alias("s"))
    )
    total = F.sum("failure_count").over(Window.partitionBy())
    return g.select(
        "failure_category",
        "failure_count",
        ratio_half_up(F.col("failure_count"), total, 2, factor=100).alias("percentage_of_total"),
        money("s").alias("lost_revenue_aud"),
        ratio_half_up(F.col("s"), F.col("failure_count"), 2).alias("avg_transaction_aud"),
    ).orderBy(F.col("failure_count").desc(), "failure_category")


def daily_country_volume(fact: DataFrame, customers: DataFrame, limit: int = 100) -> DataFrame:
    """Newest (customer country, day) groups by volume, with rate, revenue, approvals and fraud."""
    day = F.to_date("transaction_date").alias("transaction_date")
    g = (
        fact.join(customers.select("customer_id", "customer_country"), "customer_id")
        .groupBy("customer_country", day)
        .agg(
            _n().alias("daily_transaction_count"),
            F.sum(_aud()).alias("s"),
            _n_if(_st() == rules.APPROVED).alias("approved_count"),
            _n_if(F.col("is_fraud")).alias("fraud_count"),
        )
    )
    return (
        g.select(
            "customer_country",
            "transaction_date",
            "daily_transaction_count",
            ratio_half_up(F.col("daily_transaction_count"), F.lit(86400), 4).alias("avg_tps"),
            money("s").alias("daily_revenue_aud"),
            ratio_half_up(F.col("s"), F.col("daily_transaction_count"), 2).alias("avg_transaction_aud"),
            "approved_count",
            "fraud_count",
        )
        .orderBy(
            F.col("transaction_date").desc(),
            F.col("daily_transaction_count").desc(),
            F.col("customer_country").asc_nulls_first(),
        )
        .limit(limit)
    )


def merchant_country_failures(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Failure and fraud rates and lost AUD revenue by merchant country."""
    failed = _st() != rules.APPROVED
    per_merchant = fact.groupBy("merchant_id").agg(
        _n().alias("n"),
        _n_if(_st() == rules.APPROVED).alias("approved"),
        _n_if(failed).alias("failed"),
        _n_if(F.col("is_fraud")).alias("fraud"),
        F.sum(_aud()).alias("s"),
        _sum_if(failed).alias("lost"),
    )
    g = (
        per_merchant.join(merchants.select("merchant_id", "merchant_country"), "merchant_id")
        .groupBy("merchant_country")
        .agg(
            F.sum("n").alias("total_transactions"),
            F.sum("approved").alias("approved_count"),
            F.sum("failed").alias("failed_count"),
            F.sum("fraud").alias("fraud_count"),
            F.sum("s").alias("s"),
            F.sum("lost").alias("lost"),
        )
    )
    return g.select(
        "merchant_country",
        "total_transactions",
        "approved_count",
        "failed_count",
        ratio_half_up(F.col("failed_count"), F.col("total_transactions"), 2, factor=100).alias("failure_rate_pct"),
        "fraud_count",
        ratio_half_up(F.col("fraud_count"), F.col("total_transactions"), 2, factor=100).alias("fraud_rate_pct"),
        money("s").alias("total_revenue_aud"),
        money("lost").alias("lost_revenue_aud"),
    ).orderBy(F.col("failure_rate_pct").desc(), "merchant_country")


def high_risk_customers(fact: DataFrame, customers: DataFrame, limit: int = 50) -> DataFrame:
    """Risky customers (score above 700 or no two-factor) with any fraud or more than two failures."""
    risky = customers.where((F.col("risk_score") > 700) | (F.col("uses_twofactor_auth") == F.lit(False)))
    per_customer = fact.groupBy("customer_id").agg(
        _n().alias("total_transactions"),
        _n_if(F.col("is_fraud")).alias("fraud_count"),
        _n_if(_st() != rules.APPROVED).alias("failed_count"),
        F.sum(_aud()).alias("attempted"),
        _sum_if(_st() == rules.APPROVED).alias("approved"),
        _sum_if(F.col("is_fraud")).alias("fraud_amount"),
    )
    return (
        risky.select("customer_id", "customer_country", "customer_age", "risk_score", "uses_twofactor_auth")
        .join(per_customer, "customer_id")
        .where((F.col("fraud_count") > 0) | (F.col("failed_count") > 2))
        .select(
            "customer_id",
            "customer_country",
            "customer_age",
            "risk_score",
            "uses_twofactor_auth",
            "total_transactions",
            "fraud_count",
            "failed_count",
            money("attempted").alias("total_attempted_aud"),
            money("approved").alias("total_approved_aud"),
            money("fraud_amount").alias("fraud_amount_aud"),
        )
        .orderBy(F.col("fraud_count").desc(), F.col("failed_count").desc(), "customer_id")
        .limit(limit)
    )


def payment_type_performance(fact: DataFrame) -> DataFrame:
    """Success rate, fraud and AUD revenue per standardised payment type."""
    g = fact.groupBy("payment_type").agg(
        _n().alias("total_transactions"),
        _n_if(_st() == rules.APPROVED).alias("approved_count"),
        _n_if(F.col("is_fraud")).alias("fraud_count"),
        F.sum(_aud()).alias("s"),
    )
    return g.select(
        "payment_type",
        "total_transactions",
        "approved_count",
        ratio_half_up(F.col("approved_count"), F.col("total_transactions"), 2, factor=100).alias("success_rate_pct"),
        "fraud_count",
        money("s").alias("total_revenue_aud"),
        ratio_half_up(F.col("s"), F.col("total_transactions"), 2).alias("avg_transaction_aud"),
    ).orderBy(F.col("total_transactions").desc(), "payment_type")


def component_errors(fact: DataFrame, log_agg: DataFrame) -> DataFrame:
    """Error and fraud-detection rates by the system component that handled each transaction."""
    handled = log_agg.join(fact.select("transaction_id"), "transaction_id", "left_semi")
    g = handled.groupBy(F.col("last_system_component").alias("system_component")).agg(
        _n().alias("transaction_count"),
        F.sum("has_error").cast("bigint").alias("error_count"),
        F.sum("has_fraud_detection").cast("bigint").alias("fraud_detection_count"),
        F.sum("total_log_events").alias("events"),
    )
    return g.select(
        "system_component",
        "transaction_count",
        "error_count",
        "fraud_detection_count",
        ratio_half_up(F.col("error_count"), F.col("transaction_count"), 2, factor=100).alias("error_rate_pct"),
        ratio_half_up(F.col("events"), F.col("transaction_count"), 2).alias("avg_log_events_per_transaction"),
    ).orderBy(F.col("error_count").desc(), F.col("system_component").asc_nulls_first())


def daily_component_errors(fact: DataFrame, log_agg: DataFrame) -> DataFrame:
    """Per day and handling system component: transactions, errors and fraud detections.

    Transactions without a log summary are left out, as in component_errors.
    The rollup is joined to the fact's date only (both keyed by transaction_id).
    """
    handled = log_agg.join(fact.select("transaction_id", "transaction_date_key"), "transaction_id")
    g = handled.groupBy("transaction_date_key", F.col("last_system_component").alias("system_component")).agg(
        _n().alias("transaction_count"),
        F.sum("has_error").cast("bigint").alias("error_count"),
        F.sum("has_fraud_detection").cast("bigint").alias("fraud_detection_count"),
    )
    return g.select(
        "transaction_date_key",
        "system_component",
        "transaction_count",
        "error_count",
        "fraud_detection_count",
        ratio_half_up(F.col("error_count"), F.col("transaction_count"), 2, factor=100).alias("error_rate_pct"),
    ).orderBy("transaction_date_key", F.col("system_component").asc_nulls_first())
