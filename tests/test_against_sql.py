"""Every job compared with its DuckDB statement over the same raw tables."""

import os

import pytest

from paylake.plans import jobs
from paylake.plans import answer_sql as sql
from tests.compare import assert_same_rows, duck

CASES = {
    "latest_customers": sql.LATEST_CUSTOMERS,
    "profile_customers": sql.PROFILE_CUSTOMERS,
    "clean_customers": sql.CLEAN_CUSTOMERS,
    "reject_customers": sql.REJECT_CUSTOMERS,
    "latest_merchants": sql.LATEST_MERCHANTS,
    "profile_merchants": sql.PROFILE_MERCHANTS,
    "clean_merchants": sql.CLEAN_MERCHANTS,
    "reject_merchants": sql.REJECT_MERCHANTS,
    "latest_transactions": sql.LATEST_TRANSACTIONS,
    "profile_transactions": sql.PROFILE_TRANSACTIONS,
    "clean_transactions": sql.CLEAN_TRANSACTIONS,
    "reject_transactions": sql.REJECT_TRANSACTIONS,
    "unresolved_transactions": sql.UNRESOLVED_TRANSACTIONS,
    "transaction_version_history": sql.TRANSACTION_VERSION_HISTORY,
    "profile_logs": sql.PROFILE_LOGS,
    "clean_logs": sql.CLEAN_LOGS,
    "log_count_check": sql.LOG_COUNT_CHECK,
    "fraud_transactions": sql.FRAUD_TRANSACTIONS,
    "fraud_summary": sql.FRAUD_SUMMARY,
    "data_quality_summary": sql.DATA_QUALITY_SUMMARY,
    "silver_row_counts": sql.SILVER_ROW_COUNTS,
    "referential_integrity": sql.REFERENTIAL_INTEGRITY,
    "reject_reason_counts": sql.REJECT_REASON_COUNTS,
    "reject_trend": sql.REJECT_TREND,
    "merchant_version_history": sql.MERCHANT_VERSION_HISTORY,
    "customer_risk_drift": sql.CUSTOMER_RISK_DRIFT,
    "daily_component_errors": sql.DAILY_COMPONENT_ERRORS,
    "gold_dim_customer": sql.GOLD_DIM_CUSTOMER,
    "gold_dim_merchant": sql.GOLD_DIM_MERCHANT,
    "log_rollup": sql.LOG_ROLLUP,
    "gold_fact_transactions": sql.GOLD_FACT_TRANSACTIONS,
    "orphan_customers_check": sql.ORPHAN_CUSTOMERS_CHECK,
    "orphan_merchants_check": sql.ORPHAN_MERCHANTS_CHECK,
    "gold_row_counts": sql.GOLD_ROW_COUNTS,
    "gold_quality_metrics": sql.GOLD_QUALITY_METRICS,
    "transactions_analytics": sql.TRANSACTIONS_ANALYTICS,
    "analytics_preview": sql.ANALYTICS_PREVIEW,
    "build_summary": sql.BUILD_SUMMARY,
    "status_revenue_impact": sql.STATUS_REVENUE_IMPACT,
    "flagship_success_rate": sql.FLAGSHIP_SUCCESS_RATE,
    "failure_breakdown": sql.FAILURE_BREAKDOWN,
    "daily_country_volume": sql.DAILY_COUNTRY_VOLUME,
    "merchant_country_failures": sql.MERCHANT_COUNTRY_FAILURES,
    "high_risk_customers": sql.HIGH_RISK_CUSTOMERS,
    "payment_type_performance": sql.PAYMENT_TYPE_PERFORMANCE,
    "component_errors": sql.COMPONENT_ERRORS,
    "lookback_transactions": sql.LOOKBACK_TRANSACTIONS,
    "kpis": sql.KPIS,
    "outcome_split": sql.OUTCOME_SPLIT,
    "revenue_gained_lost": sql.REVENUE_GAINED_LOST,
    "country_failures": sql.COUNTRY_FAILURES,
    "country_failure_ranking": sql.COUNTRY_FAILURE_RANKING,
    "customer_fraud_bands": sql.CUSTOMER_FRAUD_BANDS,
    "top_fraud_customers": sql.TOP_FRAUD_CUSTOMERS,
    "customer_history_build": sql.CUSTOMER_HISTORY,
    "point_in_time_fact_build": sql.POINT_IN_TIME_FACT,
    "daily_revenue_restatement": sql.DAILY_REVENUE_RESTATEMENT,
    "purchase_retry_outcomes": sql.PURCHASE_RETRY_OUTCOMES,
    "issuer_fraud_check": sql.ISSUER_FRAUD_CHECK,
    "fraud_rings": sql.FRAUD_RINGS,
    "bronze_ingest": sql.BRONZE_TRANSACTIONS,
    "silver_customer_build": sql.CLEAN_CUSTOMERS,
    "silver_merchant_build": sql.CLEAN_MERCHANTS,
    "silver_transaction_build": sql.CLEAN_TRANSACTIONS,
    "silver_log_build": sql.CLEAN_LOGS,
    "silver_layer_refresh": sql.DATA_QUALITY_SUMMARY,
    "gold_layer_build": sql.BUILD_SUMMARY,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    root, con = scale
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df.collect(), con.execute(CASES[name]).fetchall())
