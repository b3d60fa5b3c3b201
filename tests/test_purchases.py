"""Purchases of busy accounts, whose retries go on over the ends of days."""

import random

from paylake.operators.gold import fact_transactions
from paylake.operators.purchases import purchase_retry_outcomes
from paylake.operators.transactions import clean_transactions
from tests.rows import frame, txn

HOUR = 3600


def one_by_one(rows):
    """(first id, last id, attempts) of each purchase, from a walk over the attempts of each customer."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.transaction_date, r.transaction_id)):
        runs = found.setdefault(r.customer_id, [])
        before = runs[-1][-1] if runs else None
        retry = before and before.transaction_status != "APPROVED" and (r.transaction_date - before.transaction_date).total_seconds() <= 24 * HOUR
        runs[-1].append(r) if retry else runs.append([r])
    return sorted((run[0].transaction_id, run[-1].transaction_id, len(run)) for runs in found.values() for run in runs)


def test_retries_over_several_days(spark):
    rng = random.Random(3)
    rows = [
        txn(f"T{i:04}", cid=cid, when=rng.randrange(4000) * HOUR // step, status=rng.choice(["DECLINED", "ERROR", "DECLINED", "APPROVED"]))
        for cid, step in ((1, 1), (2, 8), (3, 40)) for i in range(cid * 1000, cid * 1000 + 300)
    ]
    fact = fact_transactions(clean_transactions(frame(spark, "transaction", rows))).cache()
    found = sorted((r.first_transaction_id, r.last_transaction_id, r.attempts) for r in purchase_retry_outcomes(fact).collect())
    assert found == one_by_one(fact.collect())
