"""Small hand-built bronze rows for rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from paylake.schemas import CUSTOMER, MERCHANT, TRANSACTION, TRANSACTION_LOG

T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def ts(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def customer(cid, age=30, country="US", method="CREDIT_CARD", status="ACTIVE", risk=500, twofa=True,
             created=dt.date(2024, 1, 1), bank="Chase", load=0):
    return (cid, age, country, method, status, risk, twofa, created, bank, None if load is None else ts(load))


def merchant(mid, name="Shop", country="US", mcc=5411, tier="BASIC", status="ACTIVE", risk="LOW", bank="Citi",
             reg=dt.date(2023, 1, 1), load=0):
    return (mid, name, country, mcc, tier, status, risk, bank, reg, None if load is None else ts(load))


def txn(tid, mid="MER-000001", cid=1000001, when=0, amount=100.0, currency="USD", ptype="CREDIT_CARD",
        status="APPROVED", bank="Chase", load=10):
    return (tid, mid, cid, ts(when), amount, currency, ptype, status, bank, None if load is None else ts(load))


def log(lid, tid, when=0, etype="COMPLETION", code=None, msg=None, comp="GATEWAY", load=10):
    return (lid, tid, ts(when), etype, code, msg, comp, None if load is None else ts(load))


def frame(spark, entity, rows):
    schema = {"customer": CUSTOMER, "merchant": MERCHANT, "transaction": TRANSACTION, "transaction_log": TRANSACTION_LOG}[entity]
    return spark.createDataFrame(rows, schema)
