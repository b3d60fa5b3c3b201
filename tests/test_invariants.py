"""Laws that must hold on any input: coverage, disjointness, row preservation, order independence."""

import os

import pytest
from pyspark.sql import functions as F

from paylake.operators import customers, merchants, reports, transactions
from paylake.operators.latest import latest_customers, latest_merchants, latest_transactions
from paylake.plans.layers import Layers
from paylake.sources.bronze import read_bronze
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _keys(df, key):
    return [r[0] for r in df.select(key).collect()]


@pytest.mark.parametrize(
    "entity,key,latest,tag,clean,rejects",
    [
        ("customer", "customer_id", latest_customers, customers.tag_customers, customers.clean_customers, customers.reject_customers),
        ("merchant", "merchant_id", latest_merchants, merchants.tag_merchants, merchants.clean_merchants, merchants.reject_merchants),
    ],
)
def test_dimension_keys_split_exactly(spark, root, entity, key, latest, tag, clean, rejects):
    raw = read_bronze(spark, root, entity)
    tagged = tag(raw)
    ok, bad = _keys(clean(raw, tagged), key), _keys(rejects(raw, tagged), key)
    assert len(ok) == len(set(ok)) and len(bad) == len(set(bad))
    assert not set(ok) & set(bad)
    assert sorted(ok + bad, key=str) == sorted(_keys(latest(raw), key), key=str)
    assert latest(raw).count() == raw.select(key).distinct().count()


def test_transactions_split_into_three_outcomes(spark, root):
    raw = read_bronze(spark, root, "transaction")
    tagged = transactions.tag_transactions(latest_transactions(raw))
    parts = [transactions.clean_transactions(raw, tagged), transactions.reject_transactions(raw, tagged),
             transactions.unresolved_transactions(raw, tagged)]
    keys = [set(_keys(p, "transaction_id")) for p in parts]
    assert not (keys[0] & keys[1]) and not (keys[0] & keys[2]) and not (keys[1] & keys[2])
    assert sum(p.count() for p in parts) == latest_transactions(raw).count()


def test_analytics_keeps_fact_rows_and_status_counts_sum(spark, root):
    layers = Layers(spark, root)
    n = layers.fact.count()
    assert layers.analytics.count() == n
    total = reports.status_revenue_impact(layers.fact).agg(F.sum("transaction_count")).first()[0]
    assert (total or 0) == n


def test_results_do_not_depend_on_input_order(spark, root):
    raw = read_bronze(spark, root, "transaction")
    shuffled = raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    assert_same_rows(transactions.clean_transactions(shuffled).collect(), transactions.clean_transactions(raw).collect())
    cust = read_bronze(spark, root, "customer")
    assert_same_rows(latest_customers(cust.repartition(5, F.rand(5))).collect(), latest_customers(cust).collect())
