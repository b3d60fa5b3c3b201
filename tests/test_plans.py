"""Plan shape: built-in expressions only, map-side dedup, pruning on the stored fact."""

import os

from pyspark.sql import functions as F

from paylake.operators import audit
from paylake.plans import jobs
from paylake.sources.bronze import read_bronze


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("flagship_success_rate", "clean_logs", "daily_country_volume", "high_risk_customers", "customer_fraud_bands"):
        plan = plan_of(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_dedup_limits_rows_before_the_shuffle(spark, data_dir):
    df = jobs.latest_transactions(spark, os.path.join(data_dir, "sf0.001"))
    df.explain()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_projection_reaches_the_scan(spark, data_dir):
    df = jobs.log_count_check(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<transaction_id:string>" in plan


def test_approx_distinct_counts_against_exact(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    txn, lg, cust = (read_bronze(spark, root, e) for e in ("transaction", "transaction_log", "customer"))
    got = audit.approx_distinct_counts(txn, lg, cust).first().asDict()
    exact = {
        "txn_ids": txn.agg(F.count_distinct("transaction_id")).first()[0],
        "txn_customers": txn.agg(F.count_distinct("customer_id")).first()[0],
        "log_txn_ids": lg.agg(F.count_distinct("transaction_id")).first()[0],
        "customer_ids": cust.agg(F.count_distinct("customer_id")).first()[0],
    }
    for name, value in exact.items():
        if value < 1000:
            assert got[name] == value, name
        else:
            assert abs(got[name] - value) <= 0.05 * value, name
