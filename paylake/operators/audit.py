"""Reconciliation, integrity checks and build summaries of the silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import ratio_half_up, to_double
from paylake.operators.quality import count_if
from paylake.operators.transactions import CLEAN, OUTCOME


def merge_rows(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row (no cross join)."""
    cols = [c for df in frames for c in df.columns]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in cols])


def _one_row(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named frame."""
    return merge_rows([df.agg(F.count(F.lit(1)).alias(name)) for name, df in frames.items()])


_LABELS = {"customer": "CUSTOMERS", "merchant": "MERCHANTS", "transaction": "TRANSACTIONS", "transaction_log": "TRANSACTION_LOGS"}


def data_quality_summary(
    bronze: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], rejects: Mapping[str, DataFrame]
) -> DataFrame:
    """Sixteen (table_name, metric, value) rows reconciling bronze and silver counts.

    bronze / clean keys: customer, merchant, transaction, transaction_log;
    rejects keys: customer, merchant, transaction. Clean % divides by raw rows,
    repeats included; Orphaned (removed) is raw minus clean log rows.
    """
    frames = {f"{entity}_{kind}": df for kind, of in (("bronze", bronze), ("clean", clean), ("rejects", rejects)) for entity, df in of.items()}
    return _reconciled(_one_row(frames))


def data_quality_of_versions(bronze: Mapping[str, DataFrame], tagged: Mapping[str, DataFrame], clean_logs: DataFrame) -> DataFrame:
    """The same rows as data_quality_summary, from newest versions tagged with what became of them.

    Clean and rejected rows of an entity are counted in one pass, so its newest versions are found once.
    """
    counts = [_one_row({f"{entity}_bronze": df for entity, df in bronze.items()} | {"transaction_log_clean": clean_logs})]
    for entity, versions in tagged.items():
        rejected = F.col("reject_reason").isNotNull()
        ok = F.col(OUTCOME) == CLEAN if OUTCOME in versions.columns else ~rejected
        counts.append(versions.agg(count_if(ok).alias(f"{entity}_clean"), count_if(rejected).alias(f"{entity}_rejects")))
    return _reconciled(merge_rows(counts))


def _reconciled(wide: DataFrame) -> DataFrame:
    """One row of counts as rows for each table and metric."""
    rows = []
    for entity, label in _LABELS.items():
        raw, ok = F.col(f"{entity}_bronze"), F.col(f"{entity}_clean")
        third = (
            ("Silver Rejects", F.col(f"{entity}_rejects"))
            if f"{entity}_rejects" in wide.columns
            else ("Orphaned (removed)", raw - ok)
        )
        for metric, value in (
            ("Bronze Total", raw),
            ("Silver Clean", ok),
            third,
            ("Clean %", ratio_half_up(ok, raw, 2, factor=100)),
        ):
            rows.append(F.struct(F.lit(label).alias("table_name"), F.lit(metric).alias("metric"), to_double(value).alias("value")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").orderBy("table_name", "metric")


def silver_row_counts(clean: Mapping[str, DataFrame]) -> DataFrame:
    """(entity, count) for the four clean silver tables."""
    labels = {"customer": "CUSTOMERS", "merchant": "MERCHANTS", "transaction": "TRANSACTIONS", "transaction_log": "LOGS"}
    out = None
    for entity, label in labels.items():
        part = clean[entity].agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("entity"), "count")
        out = part if out is None else out.unionByName(part)
    return out


def _orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One-row frame: child rows whose key has no parent row (NULL keys count as orphans).

    The child is counted per key first, so the anti-join moves one row per key
    and a hot key is combined map-side before any shuffle.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = per_key.join(parent.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("count"))


def referential_integrity(
    clean_txn: DataFrame, clean_merchant: DataFrame, clean_customer: DataFrame, clean_log: DataFrame
) -> DataFrame:
    """(check_type, count) of clean rows whose reference has no clean counterpart."""
    checks = [
        ("Transactions with invalid merchant_id", _orphan_rows(clean_txn, clean_merchant, "merchant_id")),
        ("Transactions with invalid customer_id", _orphan_rows(clean_txn, clean_customer, "customer_id")),
        ("Logs without matching transaction", _orphan_rows(clean_log, clean_txn, "transaction_id")),
    ]
    out = None
    for label, counted in checks:
        part = counted.select(F.lit(label).alias("check_type"), "count")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_check(fact: DataFrame, dim: DataFrame, key: str, label: str) -> DataFrame:
    """One row: label, fact rows whose key is missing from the dimension, pass/fail."""
    n = _orphan_rows(fact, dim, key).withColumnRenamed("count", "orphan_count")
    return n.select(
        F.lit(label).alias("validation_check"),
        "orphan_count",
        F.when(F.col("orphan_count") == 0, F.lit(rules.PASS_LABEL)).otherwise(F.lit(rules.FAIL_LABEL)).alias("status"),
    )


def orphan_customers_check(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_check(fact, customers, "customer_id", "Orphaned Customers in Fact Table")


def orphan_merchants_check(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    return orphan_check(fact, merchants, "merchant_id", "Orphaned Merchants in Fact Table")


def gold_row_counts(customers: DataFrame, merchants: DataFrame, log_agg: DataFrame, fact: DataFrame) -> DataFrame:
    """(table_name, row_count, table_type) of the four gold tables."""
    tables = [
        ("dim_customer", customers, "Dimension"),
        ("dim_merchant", merchants, "Dimension"),
        ("dim_transaction_log_agg", log_agg, "Dimension"),
        ("fact_transactions", fact, "Fact"),
    ]
    out = None
    for name, df, kind in tables:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(kind).alias("table_type")
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_type", "table_name")


def gold_quality_metrics(fact: DataFrame) -> DataFrame:
    """One-row summary of the fact: totals, fraud, approvals, failures and AUD revenue."""
    return fact.agg(
        F.lit("Data Quality Summary").alias("check_name"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud_count"),
        F.count_if(F.col("transaction_status") == rules.APPROVED).alias("approved_count"),
        F.count_if(F.col("failure_category") != rules.NO_VALUE).alias("failed_count"),
        to_double(F.sum("amount_aud")).alias("total_revenue_aud"),
    )


def build_summary(customers: DataFrame, merchants: DataFrame, log_agg: DataFrame, fact: DataFrame) -> DataFrame:
    """One-row completion summary of the gold build."""
    frames = {"customers": customers, "merchants": merchants, "log_aggregations": log_agg, "transactions": fact}
    revenue = fact.agg(to_double(F.sum("amount_aud")).alias("total_revenue_aud"))
    both = merge_rows([_one_row(frames), revenue])
    return both.select(
        F.lit("=== GOLD LAYER BUILD COMPLETE ===").alias("status"),
        *[F.col(n).cast("bigint").alias(n) for n in frames],
        "total_revenue_aud",
    )


def reject_reason_counts(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows per entity and reject reason (reasons with no rows are absent)."""
    labels = {"customer": "CUSTOMERS", "merchant": "MERCHANTS", "transaction": "TRANSACTIONS"}
    out = None
    for entity, label in labels.items():
        part = rejects[entity].groupBy("reject_reason").agg(F.count(F.lit(1)).alias("reject_count"))
        part = part.select(F.lit(label).alias("entity"), "reject_reason", "reject_count")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("entity", "reject_reason")


def reject_trend(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows per entity, reject reason and load day, to watch data quality over time.

    The load day is the calendar date of the rejected version's load_timestamp
    (NULL when the load time is missing).
    """
    labels = {"customer": "CUSTOMERS", "merchant": "MERCHANTS", "transaction": "TRANSACTIONS"}
    out = None
    for entity, label in labels.items():
        part = (
            rejects[entity]
            .groupBy(F.to_date("load_timestamp").alias("load_date"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("reject_count"))
            .select(F.lit(label).alias("entity"), "load_date", "reject_reason", "reject_count")
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("entity", F.col("load_date").asc_nulls_first(), "reject_reason")


def approx_distinct_counts(raw_txn: DataFrame, raw_log: DataFrame, raw_customer: DataFrame) -> DataFrame:
    """Approximate distinct-key counts for profiling raw tables at scale.

    One pass per table fills a theta sketch of 65,536 entries for each key: exact
    below that many keys, within about one per cent above. NULLs and repeats
    never add to a count. Keys are hashed first, because a sketch skips empty text.
    """

    def distinct(column: str):
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, 16)).cast("bigint")

    return merge_rows([
        raw_txn.agg(distinct("transaction_id").alias("txn_ids"), distinct("customer_id").alias("txn_customers")),
        raw_log.agg(distinct("transaction_id").alias("log_txn_ids")),
        raw_customer.agg(distinct("customer_id").alias("customer_ids")),
    ])
