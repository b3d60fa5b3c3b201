"""Refund matching, velocity features, log conflicts and repaired rejects against SQL or brute force."""

import os
import random

import pytest

from paylake.operators import refunds, transactions, velocity
from paylake.operators.gold import fact_transactions
from paylake.plans import jobs
from paylake.plans import trend_sql as sql
from paylake.plans.layers import Layers
from tests.compare import assert_same_rows, duck
from tests.rows import frame, txn

CASES = {
    jobs.transaction_velocity_features: sql.TRANSACTION_VELOCITY,
    jobs.status_log_conflicts: sql.STATUS_LOG_CONFLICTS,
    jobs.quarantine_replay: sql.RECOVERED_TRANSACTIONS,
}
HOUR = 3600


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, scale, job):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root).collect(), duck(root).execute(CASES[job]).fetchall())


def served_in_order(clean, raw_types):
    """(refund, purchase) by serving one refund after the other."""
    rows = [r for r in clean if r.transaction_status == "APPROVED" and r.transaction_date]
    kind = {r.transaction_id: (raw_types[r.transaction_id] or "").strip(" ").upper() for r in rows}
    free, pairs = {}, set()
    for r in rows:
        if kind[r.transaction_id] == "PURCHASE":
            free.setdefault((r.customer_id, r.currency), []).append(r)
    for r in sorted((r for r in rows if kind[r.transaction_id] == "REFUND"), key=lambda r: (r.transaction_date, r.transaction_id)):
        account = free.get((r.customer_id, r.currency), [])
        fits = [p for p in account if p.transaction_date < r.transaction_date and p.amount_usd >= r.amount_usd]
        best = max(fits, key=lambda p: (p.transaction_date, p.transaction_id), default=None)
        if best:
            account.remove(best)
        pairs.add((r.transaction_id, best and best.transaction_id, r.customer_id, r.amount_aud, best and best.amount_aud))
    return pairs


def check_refunds(raw):
    tagged = transactions.tag_transactions(jobs.latest_ops.latest_transactions(raw)).cache()
    found = [tuple(r) for r in refunds.refund_matching(tagged).collect()]
    expected = served_in_order(transactions.clean_transactions(None, tagged).collect(), {r.transaction_id: r.payment_type for r in tagged.collect()})
    assert len(found) == len(expected) and set(found) == expected
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refunds_are_served_in_order(spark, data_dir, scale):
    check_refunds(Layers(spark, os.path.join(data_dir, scale)).bronze("transaction"))


def test_refunds_of_busy_accounts(spark):
    """Few accounts with many payments over months, some at the same moment and of the same amount."""
    rng = random.Random(5)
    rows = [
        txn(f"T{i:04}", cid=rng.choice([1, 1, 1, 2]), when=rng.randrange(100) * 23 * HOUR, amount=float(rng.randrange(1, 30)),
            currency=rng.choice(["USD", "EUR"]), ptype=rng.choice([" refund", "PURCHASE ", "Purchase"]))
        for i in range(1500)
    ]
    found = check_refunds(frame(spark, "transaction", rows))
    used = [purchase for _, purchase, *_ in found if purchase]
    assert len(used) == len(set(used)) > 300


def test_velocity_counts_only_earlier_rows(spark):
    """Spans include their far end, rows of the same moment don't count, and a merchant counts once."""
    rows = [
        txn("A", when=0, amount=10.0, currency="AUD", status="DECLINED"), txn("B", when=24 * HOUR, amount=5.0, currency="AUD"),
        txn("C", when=24 * HOUR, mid="MER-2", amount=1.0, currency="AUD"), txn("D", when=7 * 24 * HOUR, amount=1.0, currency="AUD"),
        txn("E", when=7 * 24 * HOUR + 1, amount=1.0, currency="AUD"), txn("F", when=90 * 24 * HOUR, amount=1.0, currency="AUD"),
    ]
    undated = txn("G")[:3] + (None,) + txn("G")[4:]
    fact = fact_transactions(transactions.clean_transactions(frame(spark, "transaction", [*rows, undated])))
    found = {r[0]: (r[2], r[3], float(r[4]), r[5], r[6] and (r[6] - rows[0][3]).total_seconds() / HOUR) for r in velocity.transaction_velocity_features(fact).collect()}
    assert found == {
        "A": (0, 0, 0.0, 0, None), "B": (1, 1, 10.0, 1, 0.0), "C": (1, 1, 10.0, 1, 0.0), "D": (0, 0, 16.0, 2, 24.0),
        "E": (1, 0, 7.0, 2, 168.0), "F": (0, 0, 0.0, 0, 168 + 1 / HOUR), "G": (0, 0, 0.0, 0, None),
    }
