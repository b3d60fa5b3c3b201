"""Runnable jobs, one per report or table, each taking (spark, root).

root is a folder holding the four raw tables (bronze_customer.parquet,
bronze_merchant.parquet, bronze_transaction.parquet and
bronze_transaction_log.parquet). Read-only jobs compute their answer as one
lazy plan from the raw files; build jobs write versioned tables into a new
warehouse in the cluster's shared folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import (
    audit, customers, dashboard, exposure, fraud, gold, history, logs, merchants, purchases, refunds, reports, similar_names, transactions, trends,
    velocity,
)
from paylake.operators import latest as latest_ops
from paylake.plans import dashboard as dashboard_plan
from paylake.plans import gold as gold_plan
from paylake.plans import incremental
from paylake.plans import silver as silver_plan
from paylake.plans.change_feed import change_feed
from paylake.plans.erasure import closed_customers, erase_customers
from paylake.plans.layers import Layers
from paylake.plans.quarantine import replay_quarantine
from paylake.plans.warehouse import build_warehouse, ingest_bronze, source_files
from paylake.sources.shared import stored
from paylake.sources.warehouse import Warehouse

# Reporting date of the dashboard jobs and their default lookback in days.
DASHBOARD_AS_OF = "2026-12-31"
DASHBOARD_DAYS = 90
# Fraud is learned from transactions before this day and scored from it on.
FRAUD_SCORED_SINCE = dt.date(2026, 12, 1)
# The change feed compares the fact before and after the deliveries from this moment on.
FEED_SINCE = dt.datetime(2026, 12, 1)


def _as_of(spark: SparkSession) -> str:
    """Dashboard date: the session setting paylake.dashboard.asOf, else DASHBOARD_AS_OF."""
    return spark.conf.get("paylake.dashboard.asOf", DASHBOARD_AS_OF)


def _days(spark: SparkSession) -> int:
    return int(spark.conf.get("paylake.dashboard.days", str(DASHBOARD_DAYS)))


# ---- silver: customers, merchants, transactions, logs ----------------------


def latest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every customer key in the raw customer table."""
    return latest_ops.latest_customers(Layers(spark, root).bronze("customer"))


def profile_customers(spark: SparkSession, root: str) -> DataFrame:
    """Eleven data-quality counts over raw and newest customer rows."""
    return customers.profile_customers(Layers(spark, root).bronze("customer"))


def customer_risk_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose newest version crossed the high-risk score line, and which way."""
    return customers.customer_risk_drift(Layers(spark, root).bronze("customer"))


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Standardised customer dimension: newest versions that pass every customer rule."""
    return Layers(spark, root).clean_customers


def reject_customers(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined customers: raw newest version plus the first failing rule."""
    return Layers(spark, root).reject_customers


def latest_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every merchant key in the raw merchant table."""
    return latest_ops.latest_merchants(Layers(spark, root).bronze("merchant"))


def profile_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Eight data-quality counts over raw and newest merchant rows."""
    return merchants.profile_merchants(Layers(spark, root).bronze("merchant"))


def merchant_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Merchant keys delivered more than once, with status and risk-level changes."""
    return merchants.merchant_version_history(Layers(spark, root).bronze("merchant"))


def clean_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Standardised merchant dimension: newest versions that pass every merchant rule."""
    return Layers(spark, root).clean_merchants


def reject_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined merchants: raw newest version plus the first failing rule."""
    return Layers(spark, root).reject_merchants


def latest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Newest delivered version of every transaction key."""
    return latest_ops.latest_transactions(Layers(spark, root).bronze("transaction"))


def profile_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Eleven data-quality counts over raw and newest transaction rows."""
    return transactions.profile_transactions(Layers(spark, root).bronze("transaction"))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Validated, standardised transactions in AUD with fraud flag and failure category."""
    return Layers(spark, root).clean_transactions


def reject_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined transactions: raw newest version plus the first failing rule."""
    return Layers(spark, root).reject_transactions


def unresolved_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Newest transactions in neither output because currency or status is NULL."""
    return Layers(spark, root).unresolved_transactions


def transaction_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Transaction keys delivered more than once, with version counts and change flags."""
    return transactions.transaction_version_history(Layers(spark, root).bronze("transaction"))


def profile_logs(spark: SparkSession, root: str) -> DataFrame:
    """Six data-quality counts over raw and deduplicated log events."""
    layers = Layers(spark, root)
    return logs.profile_logs(layers.bronze("transaction_log"), layers.clean_transactions)


def clean_logs(spark: SparkSession, root: str) -> DataFrame:
    """One standardised latest log event per clean transaction."""
    return Layers(spark, root).clean_logs


def log_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows against distinct raw transaction ids."""
    layers = Layers(spark, root)
    return logs.log_count_check(layers.bronze("transaction_log"), layers.bronze("transaction"))


def fraud_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every clean transaction whose status is FRAUD_DETECTED."""
    return reports.fraud_transactions(Layers(spark, root).clean_transactions)


def fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and unrounded AUD amounts by fraud flag and failure category."""
    return reports.fraud_summary(Layers(spark, root).clean_transactions)


# ---- silver audits ---------------------------------------------------------


def _clean(layers: Layers) -> dict[str, DataFrame]:
    return {
        "customer": layers.clean_customers,
        "merchant": layers.clean_merchants,
        "transaction": layers.clean_transactions,
        "transaction_log": layers.clean_logs,
    }


def _rejects(layers: Layers) -> dict[str, DataFrame]:
    return {
        "customer": layers.reject_customers,
        "merchant": layers.reject_merchants,
        "transaction": layers.reject_transactions,
    }


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bronze-to-silver reconciliation: raw, clean, rejected counts and clean share per entity."""
    layers = Layers(spark, root)
    bronze = {e: layers.bronze(e) for e in ("customer", "merchant", "transaction", "transaction_log")}
    tagged = {"customer": layers.customers_tagged, "merchant": layers.merchants_tagged, "transaction": layers.transactions_tagged}
    return audit.data_quality_of_versions(bronze, tagged, layers.clean_logs)


def silver_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each clean silver table."""
    return audit.silver_row_counts(_clean(Layers(spark, root)))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose references have no clean counterpart."""
    layers = Layers(spark, root)
    return audit.referential_integrity(
        layers.clean_transactions, layers.clean_merchants, layers.clean_customers, layers.clean_logs
    )


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per entity and reject reason."""
    return audit.reject_reason_counts(_rejects(Layers(spark, root)))


def reject_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per entity, reason and load day."""
    return audit.reject_trend(_rejects(Layers(spark, root)))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct-key counts of the raw tables (exact when small)."""
    layers = Layers(spark, root)
    return audit.approx_distinct_counts(
        layers.bronze("transaction"), layers.bronze("transaction_log"), layers.bronze("customer")
    )


# ---- gold ------------------------------------------------------------------


def gold_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Gold customer dimension."""
    return Layers(spark, root).dim_customer


def gold_dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Gold merchant dimension."""
    return Layers(spark, root).dim_merchant


def log_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-transaction summary of its clean log events."""
    return Layers(spark, root).log_rollup


def gold_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact, written to a new warehouse partitioned by day and read back."""
    wh = Warehouse.fresh(spark, "gold-fact")
    return wh.replace(
        gold_plan.TABLES["fact_transactions"], Layers(spark, root).fact, partition_by="transaction_date_key"
    )


def orphan_customers_check(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail count of fact rows without a gold customer."""
    layers = Layers(spark, root)
    return audit.orphan_customers_check(layers.fact, layers.dim_customer)


def orphan_merchants_check(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail count of fact rows without a gold merchant."""
    layers = Layers(spark, root)
    return audit.orphan_merchants_check(layers.fact, layers.dim_merchant)


def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four gold tables."""
    layers = Layers(spark, root)
    return audit.gold_row_counts(layers.dim_customer, layers.dim_merchant, layers.log_rollup, layers.fact)


def gold_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the gold fact: totals, fraud, approvals, failures, revenue."""
    return audit.gold_quality_metrics(Layers(spark, root).fact)


def build_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row completion summary of the gold layer."""
    layers = Layers(spark, root)
    return audit.build_summary(layers.dim_customer, layers.dim_merchant, layers.log_rollup, layers.fact)


def transactions_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The wide analytics view, published as a lasting catalog view over stored gold tables."""
    wh = Warehouse.fresh(spark, "analytics")
    ingest_bronze(spark, wh, source_files(root))
    layers = Layers(spark, warehouse=wh)
    silver_plan.build_silver(spark, layers, wh)
    gold_plan.build_gold(spark, wh)
    return spark.table(f"{gold_plan.GOLD_DB}.vw_transactions_analytics")


def analytics_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows of the wide analytics view with the smallest transaction ids."""
    layers = Layers(spark, root)
    return gold.analytics_preview(layers.fact, layers.dim_customer, layers.dim_merchant, layers.log_rollup)


def status_revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per status: count, share, AUD total and revenue gained or lost."""
    return reports.status_revenue_impact(Layers(spark, root).fact)


def flagship_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Raw transactions to the per-status success and revenue report in one plan."""
    return reports.status_revenue_impact(Layers(spark, root).clean_transactions)


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failure categories with their share of failures and the AUD revenue lost."""
    return reports.failure_breakdown(Layers(spark, root).fact)


def daily_country_volume(spark: SparkSession, root: str) -> DataFrame:
    """Newest 100 (customer country, day) groups by volume with rate, revenue, approvals, fraud."""
    layers = Layers(spark, root)
    return reports.daily_country_volume(layers.fact, layers.dim_customer)


def merchant_country_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failure and fraud rates and lost AUD revenue by merchant country."""
    layers = Layers(spark, root)
    return reports.merchant_country_failures(layers.fact, layers.dim_merchant)


def high_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 risky customers (high score or no two-factor) with fraud or repeated failures."""
    layers = Layers(spark, root)
    return reports.high_risk_customers(layers.fact, layers.dim_customer)


def payment_type_performance(spark: SparkSession, root: str) -> DataFrame:
    """Success rate, fraud and AUD revenue per standardised payment type."""
    return reports.payment_type_performance(Layers(spark, root).fact)


def component_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error and fraud-detection rates by the system component that handled each transaction."""
    layers = Layers(spark, root)
    return reports.component_errors(layers.fact, layers.log_rollup)


def daily_component_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors and fraud detections per day and handling system component."""
    layers = Layers(spark, root)
    return reports.daily_component_errors(layers.fact, layers.log_rollup)


# ---- dashboard -------------------------------------------------------------


def lookback_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Gold fact rows inside the dashboard lookback window."""
    return dashboard.lookback(Layers(spark, root).fact, _as_of(spark), _days(spark))


def kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline dashboard figures for the lookback window."""
    return dashboard.kpis(Layers(spark, root).fact, _as_of(spark), _days(spark))


def outcome_split(spark: SparkSession, root: str) -> DataFrame:
    """Approved versus failed counts and AUD amounts in the lookback window."""
    return dashboard.outcome_split(Layers(spark, root).fact, _as_of(spark), _days(spark))


def revenue_gained_lost(spark: SparkSession, root: str) -> DataFrame:
    """Two-row revenue gained and lost dataset for the lookback window."""
    return dashboard.revenue_gained_lost(outcome_split(spark, root))


def country_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts by customer country and failure kind in the lookback window."""
    layers = Layers(spark, root)
    return dashboard.country_failures(layers.fact, layers.dim_customer, _as_of(spark), _days(spark))


def country_failure_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Country failure counts with readable names, most failures first."""
    return dashboard.country_failure_ranking(country_failures(spark, root))


def customer_fraud_bands(spark: SparkSession, root: str) -> DataFrame:
    """Customers with fraud in the lookback window, their fraud share and risk band."""
    return dashboard.customer_fraud_bands(Layers(spark, root).fact, _as_of(spark), _days(spark))


def top_fraud_customers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the highest fraud share in the lookback window."""
    return dashboard.top_fraud_customers(customer_fraud_bands(spark, root))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the four dashboard datasets for the reporting window; return (dataset, rows)."""
    layers = Layers(spark, root)
    wh = Warehouse.fresh(spark, "dashboard")
    return dashboard_plan.refresh_dashboard(wh, layers.fact, layers.dim_customer, _as_of(spark), _days(spark))


# ---- build jobs ------------------------------------------------------------


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the four raw tables into the bronze tables of a new warehouse; return bronze transactions."""
    wh = Warehouse.fresh(spark, "bronze")
    return ingest_bronze(spark, wh, source_files(root))["transaction"]


def silver_customer_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver customer table, rejects and profile; return the stored table."""
    wh = Warehouse.fresh(spark, "silver-customer")
    return silver_plan.build_customers(Layers(spark, root), wh)


def silver_merchant_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver merchant table, rejects and profile; return the stored table."""
    wh = Warehouse.fresh(spark, "silver-merchant")
    return silver_plan.build_merchants(Layers(spark, root), wh)


def silver_transaction_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver fact, rejects and profile; return the stored fact."""
    wh = Warehouse.fresh(spark, "silver-transaction")
    return silver_plan.build_transactions(Layers(spark, root), wh)


def silver_log_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver log table and its profile; return the stored table."""
    wh = Warehouse.fresh(spark, "silver-log")
    return silver_plan.build_logs(Layers(spark, root), wh)


def silver_layer_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole silver layer; return its reconciliation."""
    wh = Warehouse.fresh(spark, "silver")
    return silver_plan.build_silver(spark, Layers(spark, root), wh)


def gold_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Build silver and gold, run the checks, publish the view; return the build summary."""
    wh = Warehouse.fresh(spark, "gold")
    silver_plan.build_silver(spark, Layers(spark, root), wh)
    return gold_plan.build_gold(spark, wh)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Full bronze-to-gold build into a new warehouse; returns the gold fact."""
    return build_warehouse(spark, Warehouse.fresh(spark, "full"), load=True, root=root)


# ---- history, purchases and fraud --------------------------------------------


def customer_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned state of each customer and the span in which it held, written as a table."""
    wh = Warehouse.fresh(spark, "customer-history")
    return wh.replace("silver/dim_customer_history", history.customer_history(Layers(spark, root).bronze("customer")))


def point_in_time_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its customer and merchant as they were known when it happened."""
    layers = Layers(spark, root)
    fact = history.point_in_time_fact(layers.fact, layers.bronze("customer"), layers.bronze("merchant"))
    wh = Warehouse.fresh(spark, "point-in-time")
    return wh.replace("gold/fact_point_in_time", fact.select(*history.POINT_IN_TIME_COLUMNS))


def daily_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each day's approved revenue as known when the day ended, against the final figure."""
    return history.daily_revenue_restatement(Layers(spark, root).bronze("transaction"))


def purchase_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts grouped into purchases: approved at once, recovered by a retry, or lost."""
    return purchases.purchase_retry_outcomes(Layers(spark, root).fact)


def issuer_fraud_check(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rates where a transaction's bank is the customer's own bank and where it is not."""
    layers = Layers(spark, root)
    return fraud.issuer_fraud_check(layers.fact, layers.clean_customers)


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Customers tied together by fraud at the same merchant on the same day."""
    return fraud.fraud_rings(Layers(spark, root).fact)


def fraud_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Chance of fraud of each transaction since FRAUD_SCORED_SINCE, learned from the earlier ones."""
    layers = Layers(spark, root)
    known = history.point_in_time_fact(layers.fact, layers.bronze("customer"), layers.bronze("merchant"))
    return fraud.score_fraud(stored(known, "known-at-the-time"), FRAUD_SCORED_SINCE)


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Closed customers and their transactions erased from a newly built warehouse; returns its gold fact."""
    wh = Warehouse.fresh(spark, "erasure")
    build_warehouse(spark, wh, root=root)
    erase_customers(wh, closed_customers(wh))
    return wh.read(gold_plan.TABLES["fact_transactions"])


def warehouse_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows inserted, deleted and updated by the deliveries since FEED_SINCE.

    The fact is committed from the earlier deliveries first, then refreshed with the
    others, those without a load time among them.
    """
    wh = Warehouse.fresh(spark, "change-feed")
    raw = Layers(spark, root).bronze("transaction")
    earlier = F.coalesce(F.col("load_timestamp") < F.lit(FEED_SINCE), F.lit(False))
    versions = []
    for batch in (raw.where(earlier), raw.where(~earlier)):
        incremental.refresh_fact_partitions(wh, batch)
        versions.append(wh.commits(incremental.FACT_TABLE)[-1].version)
    return change_feed(wh, incremental.FACT_TABLE, "transaction_id", *versions)


def refund_matching(spark: SparkSession, root: str) -> DataFrame:
    """Each approved refund with the purchase it pays back, no purchase being used twice."""
    return refunds.refund_matching(Layers(spark, root).transactions_tagged)


def transaction_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with what its customer did in the 24 hours and 7 days before it."""
    return velocity.transaction_velocity_features(Layers(spark, root).fact)


def status_log_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose log tells another outcome than their status."""
    layers = Layers(spark, root)
    return logs.status_log_conflicts(layers.clean_transactions, layers.clean_logs)


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rejected transactions with a currency in lower case, repaired and back in a newly built warehouse."""
    wh = Warehouse.fresh(spark, "quarantine")
    with wh.atomic():
        clean = silver_plan.build_transactions(Layers(spark, root), wh)
        wh.replace(gold_plan.TABLES["fact_transactions"], gold.fact_transactions(clean), partition_by="transaction_date_key")
    return replay_quarantine(wh)


# ---- trends ------------------------------------------------------------------


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and AUD amounts by customer country, payment type and status, with every subtotal."""
    layers = Layers(spark, root)
    return trends.revenue_cube(layers.fact, layers.clean_customers)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers who first paid in a week that pays again in each later week."""
    return trends.customer_retention(Layers(spark, root).fact)


def amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Usual and large payment sizes per merchant country over rolling 30 days, from stored daily sketches."""
    layers = Layers(spark, root)
    sketches = Warehouse.fresh(spark, "amounts").replace("gold/daily_amounts", trends.daily_amount_sketches(layers.fact, layers.clean_merchants))
    return trends.rolling_percentiles(sketches)


def same_merchant_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of merchants that may be registered twice, by nearly equal names."""
    return similar_names.same_merchant_candidates(Layers(spark, root).clean_merchants)


def fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How closely each customer and merchant is tied to known fraud by payments."""
    return exposure.fraud_exposure(Layers(spark, root).fact)
