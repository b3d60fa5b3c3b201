from collections import Counter, defaultdict

import pytest

from paylake.llm.sharding import find_splitters, shard_documents


def check(rows, docs, shards):
    assert len(rows) == len(docs)
    slots = defaultdict(list)
    sizes = Counter()
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    return [sizes[i] for i in range(shards)]


def test_shards_have_equal_bytes_and_gapless_slots(documents):
    rows = shard_documents(documents, shards=4, part_bytes=30_000).collect()
    sizes = check(rows, documents.collect(), 4)
    longest = max(r.size for r in rows)
    assert max(sizes) - min(sizes) <= 2 * longest
    shards = defaultdict(set)
    for r in rows:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_a_group_of_copies_larger_than_a_shard_is_split(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "if(id < 600, 'the same text', concat('text ', id)) text")
    sizes = check(shard_documents(docs, shards=5, part_bytes=2000).collect(), docs.collect(), 5)
    assert max(sizes) - min(sizes) <= 60


def test_splitters_meet_their_tolerance(spark):
    keys = spark.range(5000).selectExpr("lpad(hex(id * id * id), 32, '0') key", "1L size")
    found = find_splitters(keys, 7, 0.001)
    assert [round(s.size * 7 / 5000) for s in found] == [1, 2, 3, 4, 5, 6]
    assert all(abs(s.size - 5000 * i / 7) <= 1 for i, s in enumerate(found, 1))


@pytest.mark.parametrize("table", ["odd_documents", "clashing_documents", "no_documents"])
def test_odd_tables(request, table):
    docs = request.getfixturevalue(table)
    check(shard_documents(docs, shards=3).collect(), docs.collect(), 3)
