"""How close customers and merchants are to known fraud.

Fraud spreads over the graph of who paid whom: a node passes 85 % of its exposure on to
its partners, by their share of its payments, and the rest comes from its own fraud.
Exposure is what this settles at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources.shared import stored

PASSED_ON = 0.85
#: Rounds between two looks at how much still changes.
_ROUNDS = 4


def fraud_exposure(fact: DataFrame, error: float = 0.0005) -> DataFrame:
    """node_type, node_id and exposure of every customer and merchant; exposures sum to 1, or are all 0 without fraud.

    A round takes exposure from customers to merchants and back. It stops when no node's
    exposure can still change by more than the given part of itself. What is passed between rounds is one
    number for each customer.
    """
    paid = fact.groupBy("customer_id", "merchant_id").agg(F.count("*").alias("n"), F.sum(F.col("is_fraud").cast("int")).alias("frauds"))
    paid = stored(paid, "payments-between")
    all_frauds = paid.agg(F.sum("frauds")).first()[0] or 0

    def nodes(key: str) -> DataFrame:
        source = (1 - PASSED_ON) * F.sum("frauds") / (2.0 * max(all_frauds, 1))
        return stored(paid.groupBy(key).agg(F.sum("n").alias("all_n"), source.alias("source")), f"{key}-totals")

    customers, merchants = nodes("customer_id"), nodes("merchant_id")

    def spread(exposed: DataFrame, start: str, end: str, reached: DataFrame) -> DataFrame:
        """Exposure of the nodes at the other end of the payments."""
        passed = paid.join(exposed, start).groupBy(end).agg(F.sum(F.col("exposure") * F.col("n") / F.col("all_n")).alias("passed"))
        return reached.join(passed, end).select(end, "all_n", (F.col("source") + PASSED_ON * F.col("passed")).alias("exposure"))

    exposed = customers.select("customer_id", "all_n", (F.col("source") / (1 - PASSED_ON)).alias("exposure"))
    while all_frauds:
        for _ in range(_ROUNDS):
            last = exposed
            exposed = spread(spread(exposed, "customer_id", "merchant_id", merchants), "merchant_id", "customer_id", customers)
        change = exposed.join(last.select("customer_id", F.col("exposure").alias("last")), "customer_id")
        exposed = stored(change.withColumn("change", F.try_divide(F.abs(F.col("exposure") - F.col("last")), "exposure")), "exposure")
        most = exposed.agg(F.max("change")).first()[0]
        exposed = exposed.drop("last", "change")
        # Later rounds change ever less, each by at most 0.85 x 0.85 of the one before.
        if most * PASSED_ON**2 / (1 - PASSED_ON**2) <= error:
            break
    reached = spread(exposed, "customer_id", "merchant_id", merchants)
    sides = [(exposed, "customer"), (reached, "merchant")]
    rows = [side.select(F.lit(kind).alias("node_type"), F.col(f"{kind}_id").cast("string").alias("node_id"), "exposure") for side, kind in sides]
    return rows[0].union(rows[1])
