"""Monitors, trends and the change feed against SQL, brute force and their own laws."""

import os

import pytest
from paylake.plans import jobs
from paylake.plans import trend_sql as sql
from paylake.plans.layers import Layers
from paylake.streaming import monitors
from tests.compare import assert_same_rows, duck

CASES = {
    monitors.stream_unlogged_transactions: sql.UNLOGGED_TRANSACTIONS,
    monitors.stream_bank_outages: sql.BANK_OUTAGES,
    jobs.warehouse_change_feed: sql.CHANGE_FEED,
    jobs.revenue_cube: sql.REVENUE_CUBE,
    jobs.customer_retention: sql.CUSTOMER_RETENTION,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, scale, job):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root).collect(), duck(root).execute(CASES[job]).fetchall())


def _arrivals(df, folder, seed):
    """Write df as four files in a random order; returns a stream over them, one file a batch."""
    for i, part in enumerate(df.randomSplit([1.0] * 4, seed=seed)):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return df.sparkSession.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/part*")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_within_one_percent_of_their_rank(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    layers = Layers(spark, root)
    rows = layers.fact.join(layers.clean_merchants.select("merchant_id", "merchant_country"), "merchant_id")
    rows = rows.where("transaction_date_key IS NOT NULL AND amount_aud IS NOT NULL").selectExpr("merchant_country", "transaction_date_key", "double(amount_aud) amount")
    amounts = rows.toPandas()
    found = jobs.amount_percentiles(spark, root).toPandas()
    assert len(found) == len(amounts.drop_duplicates(["merchant_country", "transaction_date_key"]))
    by_country = dict(list(amounts.groupby("merchant_country")))
    for r in found.itertuples():
        own = by_country[r.merchant_country]
        age = own["transaction_date_key"].map(lambda d: (r.end_date - d).days)
        span = own["amount"][(age >= 0) & (age < 30)]
        assert len(span) == r.transaction_count
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            assert (span < value).sum() <= (share + 0.01) * len(span) + 1e-9 and (span <= value).sum() >= (share - 0.01) * len(span) - 1e-9
