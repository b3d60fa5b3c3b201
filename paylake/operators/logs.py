"""Silver transaction log: one standardised latest event per clean transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import norm, pick_or
from paylake.operators.latest import latest_log_events
from paylake.operators.quality import count_if, metrics_long

PROFILE_METRICS = [
    "log_bronze_total",
    "log_distinct_txn_ids",
    "log_deduped_count",
    "log_id_null",
    "log_txn_id_null",
    "log_orphaned",
]


def _blank(col):
    return col.isNull() | (F.trim(col) == "")


def standardise_logs(latest: DataFrame) -> DataFrame:
    code, message = F.col("error_code"), F.col("error_message")
    return latest.select(
        "log_id",
        "transaction_id",
        "event_time",
        pick_or(norm("event_type"), rules.LOG_EVENT_TYPES, "OTHER").alias("event_type"),
        F.when(_blank(code), F.lit(rules.NO_VALUE)).otherwise(norm(code)).alias("error_code"),
        F.when(_blank(message), F.lit(rules.NO_VALUE)).otherwise(F.trim(message)).alias("error_message"),
        norm("system_component").alias("system_component"),
        "load_timestamp",
    )


def clean_logs(raw_log: DataFrame, clean_txn: DataFrame) -> DataFrame:
    """Keep events with both ids whose transaction is clean, then the latest per transaction.

    The row filters (both ids present) run before the latest event is chosen.
    Membership in the clean transactions is a property of the whole key, so
    that filter commutes with the per-key choice and is applied after it: the
    newest-event window then gets its map-side limit (a hot transaction is cut
    to one row per task before the shuffle), and the semi-join moves one row
    per transaction instead of every event.
    """
    valid = raw_log.where(F.col("log_id").isNotNull() & F.col("transaction_id").isNotNull())
    latest = latest_log_events(valid).join(clean_txn.select("transaction_id"), "transaction_id", "left_semi")
    return standardise_logs(latest.select(*raw_log.columns))


def profile_logs(raw_log: DataFrame, clean_txn: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Six (metric, value) counts over raw and deduplicated log events.

    Distinct non-NULL transaction ids equal deduplicated rows minus the NULL
    group, so one window pass yields both. It takes only the columns that
    tell which event is the latest and whether that one has an id.
    """
    if latest is None:
        latest = latest_log_events(raw_log.select("log_id", "transaction_id", "event_time", "load_timestamp"))
    orphans = latest.join(clean_txn.select("transaction_id"), "transaction_id", "left_anti")
    on_latest = latest.agg(
        F.count(F.lit(1)).alias("log_deduped_count"),
        count_if(F.col("log_id").isNull()).alias("log_id_null"),
        count_if(F.col("transaction_id").isNull()).alias("log_txn_id_null"),
    )
    total = raw_log.agg(F.count(F.lit(1)).alias("log_bronze_total"))
    orphaned = orphans.agg(F.count(F.lit(1)).alias("log_orphaned"))
    wide = (
        total.unionByName(on_latest, allowMissingColumns=True)
        .unionByName(orphaned, allowMissingColumns=True)
        .agg(*[F.max(c).alias(c) for c in ["log_bronze_total", *on_latest.columns, "log_orphaned"]])
        .withColumn("log_distinct_txn_ids", F.col("log_deduped_count") - F.col("log_txn_id_null"))
    )
    return metrics_long(wide, PROFILE_METRICS).orderBy("metric")


def log_count_check(raw_log: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """One row: raw log rows and distinct non-NULL raw transaction ids."""
    logs = raw_log.agg(F.count(F.lit(1)).alias("log_rows"), F.lit(None).cast("bigint").alias("txn_rows"))
    txns = raw_txn.agg(F.lit(None).cast("bigint").alias("log_rows"), F.count_distinct("transaction_id").alias("txn_rows"))
    return logs.unionByName(txns).agg(F.max("log_rows").alias("log_rows"), F.max("txn_rows").alias("txn_rows"))


#: Outcome that a log event tells, by its type and, for errors, by its code.
LOGGED_STATUS = {"COMPLETION": "APPROVED", "FRAUD_DETECTION": "FRAUD_DETECTED"}
LOGGED_ERROR_STATUS = {"DO_NOT_HONOR": "DECLINED", "TIMEOUT": "TIMED_OUT", "SYSTEM_ERROR": "ERROR"}


def status_log_conflicts(clean_txn: DataFrame, clean_log: DataFrame) -> DataFrame:
    """Transactions whose latest log event tells another outcome than their status.

    Transactions without an event, or with one that tells no outcome, are left out.
    """
    event, code = F.col("event_type"), F.col("error_code")
    told = F.lit(None).cast("string")
    for known, status in LOGGED_STATUS.items():
        told = F.when(event == known, F.lit(status)).otherwise(told)
    for known, status in LOGGED_ERROR_STATUS.items():
        told = F.when((event == "ERROR") & (code == known), F.lit(status)).otherwise(told)
    events = clean_log.select("transaction_id", told.alias("logged_status"), "event_time", "system_component").where("logged_status IS NOT NULL")
    statuses = clean_txn.select("transaction_id", "transaction_status", "amount_aud")
    return (
        statuses.join(events, "transaction_id")
        .where("logged_status <> transaction_status")
        .select("transaction_id", "transaction_status", "logged_status", "event_time", "system_component", "amount_aud")
    )
