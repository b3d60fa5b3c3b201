import os

import numpy as np
import pytest

from paylake.operators.exposure import fraud_exposure
from paylake.operators.similar_names import same_merchant_candidates
from paylake.plans import jobs
from paylake.plans import trend_sql as sql
from paylake.plans.layers import Layers
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_merchants_match_all_pairs(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(jobs.same_merchant_candidates(spark, root).collect(), duck(root).execute(sql.SAME_MERCHANT_CANDIDATES).fetchall())


def test_names_at_the_limit(spark):
    """Made-up names: four of five triples shared is enough, equal names have similarity 1, short ones are left out."""
    names = {"M1": "ABCDEF", "M2": "ABCDEFG", "M3": "ABCDEF", "M4": "ABCDXX", "M5": "AB", "M6": "AB", "M7": None}
    found = same_merchant_candidates(spark.createDataFrame(list(names.items()), "merchant_id string, merchant_name string"))
    assert {(r.merchant_id, r.other_merchant_id): r.similarity for r in found.collect()} == {("M1", "M3"): 1.0, ("M1", "M2"): 0.8, ("M2", "M3"): 0.8}


def exact_exposure(rows):
    """The same exposures as the solution of one set of linear equations."""
    nodes = sorted({("customer", str(c)) for c, _, _ in rows} | {("merchant", m) for _, m, _ in rows})
    at = {node: i for i, node in enumerate(nodes)}
    links, source = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for c, m, is_fraud in rows:
        i, j = at["customer", str(c)], at["merchant", m]
        links[i, j] += 1
        links[j, i] += 1
        source[[i, j]] += is_fraud
    passed = (links / links.sum(1, keepdims=True)).T
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, 0.15 * source / max(source.sum(), 1))))


def check(fact):
    found = {(r.node_type, r.node_id): r.exposure for r in fraud_exposure(fact).collect()}
    exact = exact_exposure([tuple(r) for r in fact.select("customer_id", "merchant_id", "is_fraud").collect()])
    assert found.keys() == exact.keys()
    assert all(abs(found[n] - x) <= 0.001 * x + 1e-15 for n, x in exact.items())
    return found


def test_exposure_matches_linear_equations(spark, data_dir):
    found = check(Layers(spark, os.path.join(data_dir, "sf0.001")).fact)
    assert abs(sum(found.values()) - 1) < 0.001


def test_exposure_of_nodes_apart_from_fraud(spark):
    schema = "customer_id long, merchant_id string, is_fraud boolean"
    chain = [(i, f"M{i + d}", False) for i in range(12) for d in (0, 1)] + [(0, "M0", True), (99, "M99", False)]
    found = check(spark.createDataFrame(chain, schema))
    assert found["customer", "99"] == found["merchant", "M99"] == 0 and min(found["customer", "11"], found["merchant", "M12"]) > 0
    assert set(check(spark.createDataFrame([(1, "M1", False), (2, "M1", False)], schema)).values()) == {0}
    assert fraud_exposure(spark.createDataFrame([], schema)).isEmpty()
