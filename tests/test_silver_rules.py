"""Reject rules, standardisation and newest-version choice on hand-built rows."""

from decimal import Decimal

from paylake.operators import customers, logs, merchants, transactions
from paylake.operators.latest import latest_customers, latest_transactions
from tests.rows import customer, frame, log, merchant, txn


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_customer_rules_and_bounds(spark):
    raw = frame(spark, "customer", [
        customer(1, age=18, risk=100), customer(2, age=100, risk=850),
        customer(3, age=17), customer(4, age=101), customer(5, risk=99), customer(6, risk=851),
        customer(7, country=None, age=15), customer(8, age=None), customer(9, risk=None),
        customer(10, country=""), customer(11, country=" us "), customer(None), customer(None, load=5),
    ])
    clean = by_key(customers.clean_customers(raw).collect(), "customer_id")
    rejects = by_key(customers.reject_customers(raw).collect(), "customer_id")
    assert set(clean) == {1, 2, 10, 11}
    assert clean[11]["customer_country"] == "US" and clean[10]["customer_country"] == ""
    assert {k: r["reject_reason"] for k, r in rejects.items()} == {
        3: "AGE_OUT_OF_RANGE", 4: "AGE_OUT_OF_RANGE", 5: "RISK_OUT_OF_RANGE", 6: "RISK_OUT_OF_RANGE",
        7: "COUNTRY_NULL", 8: "AGE_NOT_NUMERIC", 9: "RISK_NOT_NUMERIC", None: "ID_NULL",
    }


def test_customer_standardisation(spark):
    raw = frame(spark, "customer", [
        customer(1, status="suspended ", method=" paypal"), customer(2, status="FROZEN", method="crypto"),
        customer(3, status=None, method="   "), customer(4, method=None, bank=" wells fargo "),
    ])
    out = by_key(customers.clean_customers(raw).collect(), "customer_id")
    assert (out[1]["account_status"], out[1]["primary_payment_method"]) == ("SUSPENDED", "PAYPAL")
    assert (out[2]["account_status"], out[2]["primary_payment_method"]) == ("UNKNOWN", "OTHER")
    assert (out[3]["account_status"], out[3]["primary_payment_method"]) == ("UNKNOWN", None)
    assert out[4]["primary_payment_method"] is None and out[4]["customer_bank_name"] == "WELLS FARGO"


def test_newest_version_wins_even_when_bad(spark):
    raw = frame(spark, "customer", [customer(1, age=30, load=0), customer(1, age=15, load=5)])
    assert customers.clean_customers(raw).count() == 0
    assert customers.reject_customers(raw).first()["reject_reason"] == "AGE_OUT_OF_RANGE"


def test_null_load_time_is_oldest_for_customers_newest_for_transactions(spark):
    cust = frame(spark, "customer", [customer(1, age=30, load=None), customer(1, age=40, load=5)])
    assert latest_customers(cust).first()["customer_age"] == 40
    tx = frame(spark, "transaction", [txn("T1", amount=5.0, load=None), txn("T1", amount=9.0, load=50)])
    assert latest_transactions(tx).first()["amount_usd"] == 5.0


def test_ties_break_on_remaining_columns_null_lowest(spark):
    raw = frame(spark, "customer", [customer(1, age=None, load=3), customer(1, age=20, load=3), customer(1, age=19, load=3)])
    assert latest_customers(raw).first()["customer_age"] == 20
    dup = frame(spark, "customer", [customer(2), customer(2), customer(2)])
    assert latest_customers(dup).count() == 1


def test_profile_counts_every_row_of_repeated_keys(spark):
    raw = frame(spark, "customer", [customer(1), customer(1, load=1), customer(1, load=2), customer(2), customer(None), customer(None)])
    metrics = dict(customers.profile_customers(raw).collect())
    assert metrics["customer_duplicates"] == 3
    assert metrics["customer_bronze_total"] == 6 and metrics["customer_distinct_ids"] == 3 and metrics["id_null"] == 1
    tx = frame(spark, "transaction", [txn("T1"), txn("T1", load=11), txn("T1", load=12), txn(None), txn(None)])
    tmetrics = dict(transactions.profile_transactions(tx).collect())
    assert tmetrics["transaction_duplicates"] == 4


def test_merchant_rules(spark):
    raw = frame(spark, "merchant", [
        merchant("M1", mcc=5000), merchant("M2", mcc=5999), merchant("M3", mcc=4999), merchant("M4", mcc=None),
        merchant("M5", status=None), merchant("M6", status="CLOSED"), merchant("M7", risk="EXTREME"), merchant("M8", risk=None),
        merchant("M9", tier="GOLD", status=" pending", risk="medium", name="Café  \t Bar "), merchant("M10", tier=None),
        merchant("M11", country=None), merchant(None),
    ])
    clean = by_key(merchants.clean_merchants(raw).collect(), "merchant_id")
    rejects = {r["merchant_id"]: r["reject_reason"] for r in merchants.reject_merchants(raw).collect()}
    assert set(clean) == {"M1", "M2", "M9", "M10"}
    assert clean["M9"]["merchant_name"] == "CAFÉ BAR"
    assert (clean["M9"]["processing_tier"], clean["M9"]["merchant_account_status"], clean["M9"]["merchant_risk_level"]) == ("STANDARD", "PENDING", "MEDIUM")
    assert clean["M10"]["processing_tier"] == "STANDARD"
    assert rejects == {"M3": "MCC_INVALID", "M4": "MCC_INVALID", "M5": "STATUS_INVALID", "M6": "STATUS_INVALID",
                       "M7": "RISK_INVALID", "M8": "RISK_INVALID", "M11": "COUNTRY_NULL", None: "ID_NULL"}
    metrics = dict(merchants.profile_merchants(raw).collect())
    assert metrics["status_invalid"] == 1 and metrics["risk_invalid"] == 1 and metrics["mcc_invalid"] == 2


def test_transaction_three_outcomes(spark):
    raw = frame(spark, "transaction", [
        txn("T1"), txn("T2", currency=None), txn("T3", status=None), txn("T4", currency=None, status="PENDING"),
        txn("T5", currency="usd"), txn("T6", currency="US$D"), txn("T7", currency=" EUR$"), txn("T8", amount=0.0),
        txn("T9", amount=-2.5), txn("T10", amount=None), txn("T11", mid=None), txn("T12", cid=None), txn(None),
        txn("T13", status=" fraud_detected "), txn("T14", currency="BTC"),
    ])
    tagged = transactions.tag_transactions(latest_transactions(raw))
    clean = by_key(transactions.clean_transactions(raw, tagged).collect(), "transaction_id")
    rejects = {r["transaction_id"]: r["reject_reason"] for r in transactions.reject_transactions(raw, tagged).collect()}
    unresolved = {r["transaction_id"] for r in transactions.unresolved_transactions(raw, tagged).collect()}
    assert set(clean) == {"T1", "T6", "T7", "T13"}
    assert clean["T6"]["currency"] == "USD" and clean["T7"]["currency"] == "EUR"
    assert clean["T13"]["is_fraud"] and clean["T13"]["failure_category"] == "FRAUD"
    assert unresolved == {"T2", "T3"}
    assert rejects == {"T4": "STATUS_INVALID", "T5": "CURRENCY_INVALID", "T8": "AMOUNT_INVALID", "T9": "AMOUNT_INVALID",
                       "T10": "AMOUNT_NULL", "T11": "MERCHANT_ID_NULL", "T12": "CUSTOMER_ID_NULL", None: "TXN_ID_NULL",
                       "T14": "CURRENCY_INVALID"}


def test_money_is_exact_and_half_up(spark):
    raw = frame(spark, "transaction", [
        txn("T1", amount=100.0, currency="USD"), txn("T2", amount=5.0, currency="JPY"),
        txn("T3", amount=0.3, currency="EUR"), txn("T4", amount=10.05, currency="GBP"),
    ])
    out = {r["transaction_id"]: (r["amount_aud"], r["fx_rate"]) for r in transactions.clean_transactions(raw).collect()}
    assert out["T1"] == (Decimal("153.00"), Decimal("1.530"))
    assert out["T2"] == (Decimal("0.07"), Decimal("0.013"))
    assert out["T3"][0] == Decimal("0.50")
    assert out["T4"][0] == Decimal("19.10")


def test_payment_type_standardisation(spark):
    raw = frame(spark, "transaction", [txn("T1", ptype="CREDIT CARD"), txn("T2", ptype="paypal"), txn("T3", ptype=None),
                                       txn("T4", ptype=" PAYPAL"), txn("T5", ptype="APPLE_PAY")])
    out = {r["transaction_id"]: r["payment_type"] for r in transactions.clean_transactions(raw).collect()}
    assert out == {"T1": "CREDIT_CARD", "T2": "OTHER", "T3": "OTHER", "T4": "OTHER", "T5": "APPLE_PAY"}


def test_logs_filter_before_latest(spark):
    tx = transactions.clean_transactions(frame(spark, "transaction", [txn("T1"), txn("T2", currency="BTC")]))
    raw = frame(spark, "transaction_log", [
        log("L1", "T1", when=1, code=" do_not_honor ", msg="  Card declined  ", etype="error"),
        log(None, "T1", when=5), log("L3", "T2", when=1), log("L4", None, when=1),
        log("L5", "T1", when=1, load=5, etype="retry"),
    ])
    out = logs.clean_logs(raw, tx).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["log_id"], row["event_type"], row["error_code"], row["error_message"]) == ("L1", "ERROR", "DO_NOT_HONOR", "Card declined")
    metrics = dict(logs.profile_logs(raw, tx).collect())
    assert metrics["log_deduped_count"] == 3 and metrics["log_id_null"] == 1 and metrics["log_orphaned"] == 2


def test_customer_risk_drift_uses_two_newest_versions(spark):
    raw = frame(spark, "customer", [
        customer(1, risk=650, load=0), customer(1, risk=720, load=5),
        customer(2, risk=800, load=0), customer(2, risk=600, load=5), customer(2, risk=600, load=5),
        customer(3, risk=710, load=0), customer(3, risk=690, load=5), customer(3, risk=750, load=9),
        customer(4, risk=500, load=0),
    ])
    got = {r["customer_id"]: (r["previous_risk_score"], r["new_risk_score"], r["direction"])
           for r in customers.customer_risk_drift(raw).collect()}
    assert got == {1: (650, 720, "INTO_HIGH_RISK"), 2: (800, 600, "OUT_OF_HIGH_RISK"), 3: (690, 750, "INTO_HIGH_RISK")}
