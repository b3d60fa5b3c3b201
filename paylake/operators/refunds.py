"""Refunds and the purchases that they pay back."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake import rules
from paylake.functions import amount_in_aud, fx_rate, norm
from paylake.operators.transactions import CLEAN, CUR, OUTCOME, ST
from paylake.sources.shared import stored

_ACCOUNT = ["customer_id", "currency"]
_ROW = ["transaction_date", "is_purchase", "transaction_id", "amount", "amount_aud"]
#: Refunds look for their purchase within a day, then within 30 days, then at any time.
SPANS_IN_DAYS = (1, 30, 100_000)


def latest_fitting(is_purchase, amount) -> list[int]:
    """For each row in order of time, the place of the latest unused purchase before it that is no smaller; -1 if none.

    A tree keeps the greatest unused amount below each node, so a refund finds its purchase
    without passing over the ones too small for it.
    """
    size = 1 << len(amount).bit_length()
    greatest = [-math.inf] * (2 * size)
    found = [-1] * len(amount)
    for place, wanted in enumerate(amount):
        if is_purchase[place]:
            node, left = size + place, wanted
        elif greatest[1] >= wanted:
            node, left = 1, -math.inf
            while node < size:
                node = 2 * node + (greatest[2 * node + 1] >= wanted)
            found[place] = node - size
        else:
            continue
        greatest[node] = left
        while node > 1:
            node //= 2
            greatest[node] = max(greatest[2 * node], greatest[2 * node + 1])
    return found


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _purchase_places(is_purchase: pd.Series, amount: pd.Series) -> pd.Series:
    return pd.Series([latest_fitting(p, a) for p, a in zip(is_purchase, amount)], dtype=object)


def _still_useful(rows: DataFrame) -> DataFrame:
    """All refunds, and the purchases that one of their account's refunds could take."""
    wanted = rows.where("NOT is_purchase").groupBy(*_ACCOUNT).agg(F.max("transaction_date").alias("last"), F.min("amount").alias("least"))
    return rows.join(wanted, _ACCOUNT).where("NOT is_purchase OR (transaction_date < last AND amount >= least)").drop("last", "least")


def refund_matching(tagged: DataFrame) -> DataFrame:
    """Each approved refund with the purchase it pays back, if there is one; no purchase is used twice.

    tagged holds the newest transaction versions with their outcome. Refunds are served in order of
    time. Each takes the latest purchase that is still free, older than itself, no smaller, and of
    the same customer and currency.

    An account's rows are cut into spans of time. Later purchases are preferred, and a span's
    refunds are served before those of later spans, so what happens inside a span does not depend
    on the rest. Longer spans then get only the refunds left over and the purchases that
    could still serve them. So a busy account is spread over many tasks.
    """
    kind = norm("payment_type")
    payments = tagged.where((F.col(OUTCOME) == CLEAN) & (F.col(ST) == rules.APPROVED) & kind.isin("REFUND", "PURCHASE"))
    left = stored(
        payments.where("transaction_date IS NOT NULL").select(
            "customer_id",
            F.col(CUR).alias("currency"),
            "transaction_date",
            (kind == "PURCHASE").alias("is_purchase"),
            "transaction_id",
            F.nanvl("amount_usd", F.lit(math.inf)).alias("amount"),
            amount_in_aud("amount_usd", fx_rate(CUR)).alias("amount_aud"),
        ),
        "refunds-and-purchases",
    )
    pairs = []
    for days in SPANS_IN_DAYS:
        span = F.floor(F.datediff("transaction_date", F.lit("1970-01-01")) / days).alias("span")
        # Refunds come before purchases of the same moment, which are not older.
        groups = _still_useful(left).groupBy(*_ACCOUNT, span).agg(F.array_sort(F.collect_list(F.struct(*_ROW))).alias("rows"))
        groups = groups.withColumn("places", _purchase_places("rows.is_purchase", "rows.amount"))
        used = F.expr("transform(rows, (r, i) -> named_struct('r', r, 'purchase', get(rows, places[i]), 'used', array_contains(places, i)))")
        found = stored(groups.select(*_ACCOUNT, F.inline(used)), "refund-pairs")
        pairs.append(found.where("purchase IS NOT NULL"))
        left = found.where("purchase IS NULL AND NOT used").select(*_ACCOUNT, "r.*")
    unmatched = found.where("purchase IS NULL AND NOT r.is_purchase")
    rows = unmatched
    for part in pairs:
        rows = rows.unionByName(part)
    return rows.select(
        F.col("r.transaction_id").alias("refund_id"),
        F.col("purchase.transaction_id").alias("purchase_id"),
        "customer_id",
        F.col("r.amount_aud").alias("refund_aud"),
        F.col("purchase.amount_aud").alias("purchase_aud"),
    )
