"""Gold rollups, checks, reports and dashboard windows on hand-built rows."""

import datetime as dt

from paylake.operators import audit, customers, dashboard, gold, merchants, reports, transactions
from tests.rows import customer, frame, merchant, txn


def fact_of(spark, rows):
    return gold.fact_transactions(transactions.clean_transactions(frame(spark, "transaction", rows)))


def test_log_rollup_on_many_events(spark):
    silver_log = spark.createDataFrame(
        [
            ("L1", "T1", dt.datetime(2026, 1, 1, 0, 0, 1), "PROCESSING", "NONE", "No error message", "GATEWAY", None),
            ("L2", "T1", dt.datetime(2026, 1, 1, 0, 0, 3), "ERROR", "TIMEOUT", "Transaction timeout", "ROUTING", None),
            ("L3", "T1", dt.datetime(2026, 1, 1, 0, 0, 2), "FRAUD_DETECTION", "FRAUD_ALERT", "Suspicious", "GATEWAY", None),
            ("L4", "T2", dt.datetime(2026, 1, 1, 0, 0, 2), "COMPLETION", "NONE", "NONE", "BANK_API", None),
        ],
        "log_id string, transaction_id string, event_time timestamp_ntz, event_type string, error_code string, "
        "error_message string, system_component string, load_timestamp timestamp_ntz",
    )
    out = {r["transaction_id"]: r for r in gold.log_rollup(silver_log).collect()}
    t1, t2 = out["T1"], out["T2"]
    assert t1["total_log_events"] == 3 and t1["has_error"] == 1 and t1["has_fraud_detection"] == 1
    assert t1["last_error_code"] == "TIMEOUT" and t1["last_error_message"] == "Transaction timeout"
    assert t1["first_event_time"] < t1["last_event_time"]
    assert t2["has_error"] == 0 and t2["last_error_code"] is None and t2["last_error_message"] == "NONE"


def test_orphan_check_labels(spark):
    fact = fact_of(spark, [txn("T1", cid=1), txn("T2", cid=2)])
    dims = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    assert audit.orphan_customers_check(fact, dims).first()["status"] == "✓ PASS"
    row = audit.orphan_customers_check(fact, dims.where("customer_id = 1")).first()
    assert (row["orphan_count"], row["status"]) == (1, "✗ FAIL")


def test_analytics_keeps_every_fact_row(spark):
    fact = fact_of(spark, [txn("T1", cid=1, mid="M1"), txn("T2", cid=9, mid="M9")])
    cust = gold.dim_customer(customers.clean_customers(frame(spark, "customer", [customer(1, country="US")])))
    merch = gold.dim_merchant(merchants.clean_merchants(frame(spark, "merchant", [merchant("M1", country="US")])))
    logs_agg = spark.createDataFrame([], "transaction_id string, total_log_events bigint, first_event_time timestamp_ntz, "
                                     "last_event_time timestamp_ntz, has_error int, has_fraud_detection int, last_error_code string, "
                                     "last_error_message string, last_system_component string")
    out = {r["transaction_id"]: r for r in gold.transactions_analytics(fact, cust, merch, logs_agg).collect()}
    assert len(out) == 2
    assert out["T1"]["transaction_type"] == "Domestic" and out["T1"]["customer_id"] == 1
    assert out["T2"]["customer_id"] is None and out["T2"]["merchant_id"] is None
    assert out["T2"]["transaction_type"] == "International"


def test_high_risk_needs_false_not_null_twofactor(spark):
    fact = fact_of(spark, [txn("T1", cid=1, status="FRAUD_DETECTED"), txn("T2", cid=2, status="FRAUD_DETECTED")])
    dims = spark.createDataFrame([(1, "US", 40, 700, None), (2, "US", 40, 500, False)],
                                 "customer_id bigint, customer_country string, customer_age int, risk_score int, uses_twofactor_auth boolean")
    rows = reports.high_risk_customers(fact, dims).collect()
    assert [r["customer_id"] for r in rows] == [2]
    assert rows[0]["total_approved_aud"] == 0.0 and rows[0]["fraud_amount_aud"] == 153.0


def test_status_report_shares_sum_to_all_rows(spark):
    fact = fact_of(spark, [txn("A"), txn("B"), txn("C", status="DECLINED")])
    rows = reports.status_revenue_impact(fact).collect()
    assert [(r["transaction_status"], r["transaction_count"], r["percentage"]) for r in rows] == [
        ("APPROVED", 2, 66.67), ("DECLINED", 1, 33.33)]
    assert rows[1]["revenue_impact"] == "Revenue Lost"


def test_lookback_edges_and_empty_window(spark):
    # transaction dates are T0 (2026-10-01) plus the given seconds
    day = 86400
    fact = fact_of(spark, [txn("A", when=0), txn("B", when=30 * day), txn("C", when=31 * day)])
    got = {r["transaction_id"] for r in dashboard.lookback(fact, "2026-10-31", 30).collect()}
    assert got == {"A", "B"}
    empty = dashboard.kpis(fact, "2020-01-01", 30).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])
    assert dashboard.outcome_split(fact, "2020-01-01", 30).count() == 0
    assert dashboard.revenue_gained_lost(dashboard.outcome_split(fact, "2020-01-01", 30)).count() == 0
    assert dashboard.customer_fraud_bands(fact, "2020-01-01", 30).count() == 0


def test_revenue_gained_lost_with_only_approvals(spark):
    fact = fact_of(spark, [txn("A", amount=10.0)])
    rows = dict(dashboard.revenue_gained_lost(dashboard.outcome_split(fact, "2026-10-02", 30)).collect())
    assert rows == {"Revenue Gained": 15.3, "Revenue Lost": 0.0}


def test_risk_bands(spark):
    rows = []
    for cid, frauds, total in [(1, 1, 5), (2, 1, 10), (3, 1, 11), (4, 2, 100), (5, 5, 100)]:
        rows += [txn(f"F{cid}-{i}", cid=cid, status="FRAUD_DETECTED") for i in range(frauds)]
        rows += [txn(f"A{cid}-{i}", cid=cid) for i in range(total - frauds)]
    bands = {r["customer_id"]: r["risk_band"] for r in dashboard.customer_fraud_bands(fact_of(spark, rows), "2026-10-02", 30).collect()}
    assert bands == {1: "HIGH", 2: "MEDIUM", 3: "LOW", 4: "MEDIUM", 5: "HIGH"}


def test_country_ranking_names_and_order(spark):
    failures = spark.createDataFrame([(" gb", 3), ("UK", 3), ("XX", None), ("US", 7)], "iso2 string, failures bigint")
    rows = [tuple(r) for r in dashboard.country_failure_ranking(failures).collect()]
    assert rows == [("US", "United States", 7), ("GB", "United Kingdom", 3), ("UK", "United Kingdom", 3), ("XX", "XX", 0)]
