import re
from collections import Counter

import pytest

from paylake.llm.mixing import mix_sources, mixed_documents, target_sizes


def test_targets_share_by_weight_and_stop_at_three_times():
    assert target_sizes({"a": 100, "b": 100, "c": 100}) == {"a": 187.5, "b": 75.0, "c": 37.5}
    found = target_sizes({"a": 10, "b": 100, "c": 100, None: 100})
    assert found["a"] == 30 and sum(found.values()) == pytest.approx(310)
    assert found[None] == pytest.approx(280 * 5 / 8)
    assert target_sizes({}) == {} and target_sizes({"a": 0}) == {"a": 0}


def check(docs, rows):
    sizes = Counter()
    for d in docs:
        sizes[d.source] += len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
    targets, taken, largest = target_sizes(sizes), Counter(), Counter()
    assert len(rows) == len(docs)
    for r in rows:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    return targets, taken, largest


def test_sources_come_near_their_targets(documents):
    rows = mix_sources(documents).collect()
    targets, taken, largest = check(documents.collect(), rows)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source]
    copies = lambda found: sorted((r.doc_id, r.copies) for r in found)
    assert copies(rows) == copies(mix_sources(documents.repartition(7)).collect())
    assert mixed_documents(documents).count() == sum(r.copies for r in rows)


def test_many_groups_of_a_source(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('w ', int(1 + id % 40)) text", "if(id % 3 = 0, 'x', 'y') source")
    targets, taken, _ = check(docs.collect(), mix_sources(docs, group_rows=100).collect())
    assert all(abs(taken[s] - t) <= 80 for s, t in targets.items())


@pytest.mark.parametrize("table", ["odd_documents", "clashing_documents", "no_documents"])
def test_odd_tables(request, table):
    docs = request.getfixturevalue(table)
    check(docs.collect(), mix_sources(docs).collect())
    assert mixed_documents(docs).columns == docs.columns
