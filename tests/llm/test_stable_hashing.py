import os

import numpy as np
import pytest

from paylake.llm.stable_hashing import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, least=0.9):
    """(vec_id, n_links, component_id, kept) from all pairs."""
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    unit = [np.array(v, np.float32).astype(float) if ok else None for (_, v), ok in zip(rows, usable)]
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and len(unit[i]) == len(unit[j]):
                if unit[i] @ unit[j] / np.linalg.norm(unit[i]) / np.linalg.norm(unit[j]) >= least:
                    links[i], links[j] = links[i] + 1, links[j] + 1
                    label = [label[j] if x == label[i] else x for x in label]
    ids = {}
    for (i, _), own in zip(rows, label):
        if i is not None:
            ids[own] = min(i, ids.get(own, i))
    return [(i, n, ids.get(own), i == ids.get(own)) for (i, _), n, own in zip(rows, links, label)]


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.fixture(scope="module")
def made_up_rows():
    """Made-up vectors: groups around a centre, a chain of ever further ones, copies, other lengths and unusable ones."""
    random = np.random.default_rng(5)
    rows = []
    for size, spread in ((40, 0.03), (25, 0.035), (3, 0.02), (2, 0.001)):
        centre = random.standard_normal(64) / 8
        rows += [(centre + spread * random.standard_normal(64)).tolist() for _ in range(size)]
    rows += [[float(np.cos(0.3 * i)), float(np.sin(0.3 * i))] + [0.0] * 62 for i in range(8)]
    rows += random.standard_normal((60, 64)).tolist()
    rows += [rows[0]] * 5 + [[3 * x for x in rows[0]]] + [[1.0, 2.0], [2.0, 4.0], [1.0], [-1.0]]
    rows += [None, [], [0.0] * 64, [None] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [1.0, None]]
    ids = [None if i % 41 == 3 else i % 150 for i in random.permutation(len(rows)).tolist()]
    return list(zip(ids, rows))


@pytest.mark.parametrize("cell_rows", [7, 4096])
def test_against_all_pairs(spark, made_up_rows, cell_rows):
    vectors = spark.createDataFrame([(i, v, None) for i, v in made_up_rows], SCHEMA).withColumnsRenamed({"label": "node"})
    found = near_duplicate_vectors(vectors, cell_rows=cell_rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert in_order(found.collect()) == in_order(brute_force(made_up_rows))


def test_recall_just_above_the_limit(spark):
    """Lone pairs at a cosine of 0.9 to 0.92, the hardest to find, have no others to help them."""
    random = np.random.default_rng(8)
    rows = []
    for i in range(1000):
        a, b = np.linalg.qr(random.standard_normal((64, 2)))[0].T
        cosine = random.uniform(0.9001, 0.92)
        rows += [(2 * i, a.tolist(), 0), (2 * i + 1, (cosine * a + np.sqrt(1 - cosine**2) * b).tolist(), 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert found.where("n_links = 1").count() >= 0.9 * len(rows)
    assert found.where("n_links > 1 OR component_id NOT IN (vec_id, vec_id - vec_id % 2)").isEmpty()


def test_no_vectors_and_doubles(spark, data_dir):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
    doubles = spark.createDataFrame([(1, [1e200, 1e200]), (2, [1e-200, 1e-200]), (3, [1e200, -1e200])], "vec_id long, embedding array<double>")
    assert in_order(near_duplicate_vectors(doubles).collect()) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "embeddings.parquet"))
    assert near_duplicate_vectors(table).count() == table.count()
