"""Tables stored as folders of part files, and tables without rows."""

import os

import pytest

from paylake.plans import jobs
from paylake.schemas import BRONZE
from paylake.sources.bronze import FILES, source_path
from paylake.streaming import jobs as streams
from tests.compare import assert_same_rows

STREAMS = [
    "stream_bronze_transaction_ingest", "stream_silver_transaction_upsert", "stream_daily_status_totals",
    "stream_fraud_alerts", "stream_transaction_event_summary", "stream_reject_alerts",
]
BATCH_JOBS = [n for n, f in vars(jobs).items() if getattr(f, "__module__", "") == jobs.__name__ and n[0] != "_" and callable(f)]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for entity, name in FILES.items():
        spark.read.parquet(source_path(os.path.join(data_dir, "sf0.001"), entity)).repartition(3).write.parquet(f"{root}/{name}")
    return root


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for entity, name in FILES.items():
        spark.createDataFrame([], BRONZE[entity]).write.parquet(f"{root}/{name}")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_like_files(spark, data_dir, folders, name):
    job = getattr(streams, name)
    rows = job(spark, folders).collect()
    assert rows
    if name == "stream_fraud_alerts":  # tied versions may name either customer or merchant
        cut = lambda found: [(r.transaction_id, r.alert_versions, r.first_load_timestamp) for r in found]
        assert_same_rows(cut(rows), cut(job(spark, os.path.join(data_dir, "sf0.001")).collect()))
    else:
        assert_same_rows(rows, job(spark, os.path.join(data_dir, "sf0.001")).collect())


@pytest.mark.parametrize("name", STREAMS)
def test_streams_of_empty_tables(spark, empty, name):
    assert getattr(streams, name)(spark, empty).count() == 0


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_jobs_on_empty_tables(spark, empty, name):
    getattr(jobs, name)(spark, empty).collect()


def test_an_amount_too_large_for_money(spark):
    from paylake.operators.transactions import clean_transactions
    from tests.rows import frame, txn

    rows = [txn("T1"), txn("T2")]
    at = BRONZE["transaction"].fieldNames().index("amount_usd")
    rows[1] = (*rows[1][:at], 1e17, *rows[1][at + 1 :])
    found = {r.transaction_id: r.amount_aud for r in clean_transactions(frame(spark, "transaction", rows)).collect()}
    assert found["T1"] is not None and found.get("T2") is None
