"""States over time, fraud scores, deliveries that count once, and erasure from all layers."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylake.operators import fraud, history
from paylake.plans.layers import Layers
from paylake.sources.bronze import FILES
from tests.compare import assert_same_rows
from tests.rows import customer, frame, log, merchant, ts, txn


def test_customer_history_joins_equal_states_and_leaves_gaps(spark):
    rows = [customer(1, load=None), customer(1, status=" active", load=5), customer(1, age=10, load=9), customer(1, load=12),
            customer(1, status="CLOSED", load=20), customer(1, status="CLOSED", load=20), customer(None, load=1), customer(2, age=5)]
    found = history.customer_history(frame(spark, "customer", rows)).collect()
    spans = sorted(((r.account_status, r.valid_from, r.valid_to, r.is_current) for r in found), key=lambda s: str(s[2]))
    assert spans == [("ACTIVE", None, ts(9), False), ("ACTIVE", ts(12), ts(20), False), ("CLOSED", ts(20), None, True)]


def _known(spark, root):
    layers = Layers(spark, root)
    return history.point_in_time_fact(layers.fact, layers.bronze("customer"), layers.bronze("merchant"))


def _chance_of_right_order(rows, column):
    """Share of pairs of a fraud and another row in which the fraud ranks higher; ties count half."""
    ranks = rows[column].rank()
    bad = rows["is_fraud"].astype(bool)
    return (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())


def test_fraud_scores_beat_each_customers_past_share(spark, data_dir):
    known, since = _known(spark, os.path.join(data_dir, "sf0.1")), dt.date(2026, 12, 1)
    past = known.where(F.col("transaction_date_key") < F.lit(since))
    shares = past.groupBy("customer_id").agg(F.avg(F.col("is_fraud").cast("int")).alias("share"))
    rows = fraud.score_fraud(known, since).join(known, "transaction_id").join(shares, "customer_id", "left")
    rows = rows.select("fraud_score", "is_fraud", F.coalesce("share", F.lit(0.0)).alias("share")).toPandas()
    assert _chance_of_right_order(rows, "fraud_score") >= _chance_of_right_order(rows, "share")
    usual = past.agg(F.avg(F.col("is_fraud").cast("int"))).first()[0]
    assert usual / 2 <= rows["fraud_score"].mean() <= 2 * usual


def test_fraud_scores_ignore_the_outcome(spark, data_dir):
    known, since = _known(spark, os.path.join(data_dir, "sf0.01")), dt.date(2026, 12, 1)
    late = F.col("transaction_date_key") >= F.lit(since)
    turned = known.withColumn("is_fraud", F.when(late, ~F.col("is_fraud")).otherwise(F.col("is_fraud")))
    turned = turned.withColumn("transaction_status", F.when(late, "DECLINED").otherwise(F.col("transaction_status")))
    assert_same_rows(fraud.score_fraud(known, since).collect(), fraud.score_fraud(turned, since).collect())


@pytest.fixture()
def shop(spark, tmp_path):
    """Customer 2 has closed the account; an older version of T3 names that customer (all made up)."""
    tables = {
        "customer": [customer(1), customer(2), customer(2, status="closed", load=5)],
        "merchant": [merchant("MER-000001")],
        "transaction": [txn("T1", cid=1), txn("T2", cid=2), txn("T3", cid=2, load=10), txn("T3", cid=1, load=20),
                        txn(None, cid=2, load=30), txn(None, cid=1, load=10), txn("T4", cid=2, currency="BTC")],
        "transaction_log": [log("L1", "T1"), log("L2", "T2"), log("L3", "T3"), log("L4", None)],
    }
    for entity, rows in tables.items():
        frame(spark, entity, rows).write.parquet(f"{tmp_path}/{FILES[entity]}")
    return str(tmp_path)
