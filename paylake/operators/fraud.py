"""Fraud analysis over the gold fact: rings of customers, the issuer's view, and a score for new transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import collapse_whitespace, ratio_half_up
from paylake.operators.components import components
from paylake.sources.shared import stored


def fraud_rings(fact: DataFrame) -> DataFrame:
    """Customers tied together, directly or through others, by fraud at the same merchant on the same day.

    Every customer of a merchant and day is linked to the least one among them,
    so a day with very many frauds at one merchant adds one link per customer.
    """
    place = ["merchant_id", "transaction_date_key"]
    frauds = fact.where(F.col("is_fraud") & F.col("transaction_date_key").isNotNull())
    per_place = stored(
        frauds.groupBy("customer_id", *place).agg(F.count(F.lit(1)).alias("frauds"), F.sum("amount_aud").alias("aud")), "frauds"
    )
    least = per_place.groupBy(*place).agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).where("b < last")
    links = per_place.join(least, place).select(F.col("customer_id").alias("a"), "b")
    totals = per_place.groupBy("customer_id").agg(F.sum("frauds").alias("fraud_count"), F.sum("aud").alias("aud"))
    members = _with_least(components(links)).join(totals, "customer_id")
    rings = members.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_size"), F.coalesce(F.sum("aud"), F.lit(0)).cast("decimal(28,2)").alias("ring_fraud_aud")
    )
    return members.join(rings, "ring_id").select("customer_id", "ring_id", "ring_size", "fraud_count", "ring_fraud_aud")


def _with_least(stars: DataFrame) -> DataFrame:
    """Members of each component under its least customer, that customer included."""
    found = stars.select(F.col("node").alias("customer_id"), F.col("component").alias("ring_id"))
    return found.union(found.select("ring_id", "ring_id")).distinct()


def issuer_fraud_check(fact: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Fraud rates per customer's bank, where a transaction's bank is that bank and where it is not."""

    def bank(name: str) -> Column:
        return F.trim(collapse_whitespace(name))

    per_customer = fact.groupBy("customer_id", bank("bank_name").alias("bank")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_fraud").alias("frauds"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount_aud"))).alias("aud"),
    )
    issuers = clean_customers.select("customer_id", bank("customer_bank_name").alias("issuer"))
    return (
        per_customer.join(issuers, "customer_id")
        .groupBy("issuer", (F.col("bank") == F.col("issuer")).alias("same_bank"))
        .agg(
            F.sum("n").alias("transaction_count"),
            F.sum("frauds").alias("fraud_count"),
            ratio_half_up(F.sum("frauds"), F.sum("n"), 2, 100).alias("fraud_rate_pct"),
            F.coalesce(F.sum("aud"), F.lit(0)).cast("decimal(28,2)").alias("fraud_amount_aud"),
        )
    )


def _fraud_log_odds(rows: DataFrame, past: DataFrame, key: str, share: float, weight: float = 10.0) -> DataFrame:
    """rows with <key>_odds: log odds of fraud in past rows with the same key, drawn towards share where there are few."""
    seen = past.groupBy(key).agg(F.count_if("is_fraud").alias("bad"), F.count(F.lit(1)).alias("n"))
    bad = F.coalesce("bad", F.lit(0)) + weight * share
    good = F.coalesce(F.col("n") - F.col("bad"), F.lit(0)) + weight * (1 - share)
    return rows.join(seen, key, "left").withColumn(f"{key}_odds", F.ln(bad / good)).drop("bad", "n")


def score_fraud(known: DataFrame, since: dt.date, label_days: int = 30) -> DataFrame:
    """transaction_id and fraud_score (0 to 1) for rows dated from since on, learned from the rows before.

    known holds fact rows with their customer's and merchant's state at the time
    (see history.point_in_time_fact). A logistic regression learns the outcomes
    of the last label_days before since; how often a customer or merchant met
    fraud is counted over the days before those, as it is over all earlier rows
    when new ones are scored. The status of a scored row is never read. Without
    any row to learn from, every score is 0.
    """
    day = F.col("transaction_date_key")
    labelled_from = since - dt.timedelta(days=label_days)
    learning = known.where(day < F.lit(since))
    share = learning.agg(F.avg(F.col("is_fraud").cast("int"))).first()[0] or 0.0
    fresh = known.where(day >= F.lit(since))
    recent = learning.where(day >= F.lit(labelled_from))
    if not 0 < share < 1 or recent.isEmpty():
        return fresh.select("transaction_id", F.lit(share).alias("fraud_score"))

    numbers = {
        "risk": F.coalesce(F.col("customer_risk_score") / 100.0, F.lit(5.0)),
        "unknown_customer": F.col("customer_risk_score").isNull().cast("double"),
        "no_twofactor": F.coalesce((~F.col("uses_twofactor_auth")).cast("double"), F.lit(0.5)),
        "suspended": F.coalesce((F.col("customer_account_status") == "SUSPENDED").cast("double"), F.lit(0.0)),
        "risky_merchant": F.coalesce((F.col("merchant_risk_level") == "HIGH").cast("double"), F.lit(0.0)),
        "log_amount": F.coalesce(F.ln(F.col("amount_aud").cast("double") + 1), F.lit(0.0)),
        **{method.lower(): (F.col("payment_type") == method).cast("double") for method in rules.PAYMENT_METHODS},
    }
    keys = ["customer_id", "merchant_id"]

    def described(rows: DataFrame, past: DataFrame) -> DataFrame:
        for key in keys:
            rows = _fraud_log_odds(rows, past, key, share)
        return rows.select("transaction_id", F.col("is_fraud").cast("double").alias("label"), *(f"{k}_odds" for k in keys), *(c.alias(n) for n, c in numbers.items()))

    features = VectorAssembler(inputCols=[*(f"{k}_odds" for k in keys), *numbers], outputCol="features")
    model = Pipeline(stages=[features, LogisticRegression(regParam=1e-4, maxIter=50)]).fit(
        stored(described(recent, learning.where(day < F.lit(labelled_from))), "fraud-lessons")
    )
    scored = model.transform(described(fresh, learning).drop("label"))
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("fraud_score"))
