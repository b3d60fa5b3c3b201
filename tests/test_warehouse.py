"""The versioned table store and whole-warehouse reruns."""

import datetime as dt
import os

import pytest

from paylake.plans import jobs, silver
from paylake.plans.layers import Layers
from paylake.sources.bronze import conform, read_raw
from tests.compare import assert_same_rows


def test_conform_by_name_and_stamp_load_time(spark):
    raw = spark.createDataFrame([("TXN-1", 12.5, "USD")], "transaction_id string, amount_usd double, currency string")
    stamp = dt.datetime(2026, 1, 2, 3, 4, 5)
    row = conform(raw, "transaction", stamp).first()
    assert row["load_timestamp"] == stamp and row["amount_usd"] == 12.5 and row["merchant_id"] is None
    assert conform(raw, "transaction", stamp).columns[0] == "transaction_id"


@pytest.mark.parametrize("stamped_first", [True, False])
def test_files_without_a_load_time_are_stamped(spark, tmp_path, stamped_first):
    plain = spark.createDataFrame([("TXN-1", 1.0)], "transaction_id string, amount_usd double")
    timed = spark.sql("select 'TXN-2' transaction_id, timestamp_ntz'2026-01-01 00:00:00' load_timestamp union all select 'TXN-3', null")
    for name, df in zip("ab", (timed, plain) if stamped_first else (plain, timed)):
        df.coalesce(1).write.parquet(f"{tmp_path}/t/{name}")
    stamp = dt.datetime(2026, 5, 6, 7, 8, 9)
    rows = read_raw(spark, f"{tmp_path}/t/*", "transaction", stamp).collect()
    assert {r.transaction_id: r.load_timestamp for r in rows} == {"TXN-1": stamp, "TXN-2": dt.datetime(2026, 1, 1), "TXN-3": None}


def test_published_views_keep_the_rows_of_their_build(spark, data_dir):
    first = jobs.transactions_analytics(spark, os.path.join(data_dir, "sf0.001"))
    wanted = first.count()
    second = jobs.transactions_analytics(spark, os.path.join(data_dir, "odd"))
    assert second.count() != wanted and first.count() == wanted
    layers = Layers(spark, os.path.join(data_dir, "odd"))
    for view, rows in {
        "v_dim_customer": layers.clean_customers, "v_dim_merchant": layers.clean_merchants,
        "v_fact_transaction": layers.clean_transactions, "v_dim_transaction_log": layers.clean_logs,
    }.items():
        assert_same_rows(spark.table(f"{silver.SILVER_DB}.{view}").collect(), rows.collect())
