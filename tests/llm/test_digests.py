import pytest

from paylake.llm.digests import digest, digest_documents, with_following


def following(rows):
    """Each row with its successor by id, found by sorting."""
    order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    return [(a.doc_id, a.text or "", b.text or "") for a, b in zip(order, order[1:] + order[:1])]


def edited(text, after):
    tail = len(text) // 4
    return text[: len(text) - tail] + after[:tail]


@pytest.mark.parametrize("table", ["documents", "odd_documents", "clashing_documents", "no_documents"])
def test_edited_texts_take_the_next_document(request, table):
    docs = request.getfixturevalue(table)
    rows = digest_documents(docs).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    found = sorted(((r.doc_id, r.text, r.edited_text) for r in rows), key=key)
    assert found == sorted(((i, t, edited(t, n)) for i, t, n in following(docs.collect())), key=key)
    for r in rows:
        assert r.fingerprint == digest(r.text.encode()) and r.edited_fingerprint == digest(r.edited_text.encode())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1


def test_successors_over_many_ranges(spark):
    docs = spark.range(0, 3000, 3).selectExpr("id doc_id", "string(id) text")
    rows = with_following(docs, ["text"], part_rows=70).collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: str((i + 3) % 3000) for i in range(0, 3000, 3)}


def test_edited_texts_are_nearer_than_other_documents(documents):
    rows = [r for r in digest_documents(documents).collect() if len(r.text) > 300]
    assert sum(r.near_edited > r.near_next for r in rows) >= 0.95 * len(rows)
    assert sum(r.near_edited for r in rows) / len(rows) > 0.6
