from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from paylake.operators.components import components
from paylake.llm.simhash import close_pairs, near_duplicates, one_of_each


def fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ")
    words = [w for w in words.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def classes(links, nodes):
    """Least reachable node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


@pytest.mark.parametrize("table", ["documents", "odd_documents", "clashing_documents", "no_documents"])
def test_against_all_pairs(request, table):
    docs = request.getfixturevalue(table)
    prints = [(d.doc_id, fingerprint(d.text)) for d in docs.collect()]
    distinct = sorted({p for _, p in prints})
    label = classes([(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 2], distinct)
    least = {}
    for i, p in prints:
        if i is not None:
            least[label[p]] = min(i, least.get(label[p], i))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=key) == sorted(((i, p, least.get(label[p])) for i, p in prints), key=key)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({label[p] for p in distinct})


@pytest.mark.parametrize("pairs_up_to", [1, 8, 10**6])
def test_large_blocks_lose_no_link(spark, pairs_up_to):
    prints = spark.range(400).selectExpr("(id * 2654435761 % 97) ^ (id % 7 << 40) ^ shiftleft(id % 3, 60) fingerprint").distinct()
    nodes = [r[0] for r in prints.collect()]
    wanted = classes([(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 2], nodes)
    found = dict(components(close_pairs(prints, pairs_up_to=pairs_up_to)).collect())
    assert {n: found.get(n, n) for n in nodes} == wanted


def test_components_of_a_chain_and_a_star(spark):
    chain = spark.range(60).selectExpr("id a", "id + 1 b")
    star = spark.range(101, 300).selectExpr("100L a", "id b")
    found = components(chain.union(star).union(star).orderBy(F.rand(1)))
    assert dict(found.collect()) == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 300)}
