"""Streaming ingestion, upserts, running totals, fraud alerts and event summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import rules
from paylake.functions import norm
from paylake.operators.transactions import passes_all_rules, transaction_reject_reason
from paylake.plans import incremental
from paylake.schemas import BRONZE
from paylake.sources.bronze import source_path
from paylake.sources.change_log import ChangeLog
from paylake.sources.warehouse import Warehouse, partition_in


def read_raw_stream(
    spark: SparkSession, path: str, entity: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving parquet files of an entity under a path or glob, read with its declared schema."""
    reader = spark.readStream.schema(BRONZE[entity])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append every arriving row, unchanged, to a bronze parquet table.

    The file sink commits each micro-batch in its own log and the checkpoint
    records source progress, so restarts neither lose nor double rows.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(table_path)
    if available_now:
        _run(query)
    return query


def _exactly_once(wh: Warehouse, stream_name: str, apply):
    """foreachBatch handler that applies a batch once, even when Spark replays it."""
    marker = f"_streams/{stream_name}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if wh.has_mark(marker, str(batch_id)):
            return
        with wh.atomic():
            apply(batch)
            wh.mark(marker, str(batch_id))

    return handle


def merge_stream(
    stream: DataFrame, wh: Warehouse, name: str, apply, checkpoint: str, available_now: bool = True, output_mode: str = "append"
):
    """Run apply(batch) on every micro-batch exactly once, with progress in checkpoint."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(_exactly_once(wh, name, apply)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query


def upsert_transactions_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Keep the silver fact and rejects current as raw versions arrive (newest version wins).

    Late or out-of-order versions are merged like any other: the result never
    depends on arrival order and nothing is dropped for lateness.
    """
    return merge_stream(
        stream, wh, "silver_transaction_upsert", lambda b: incremental.merge_batch(wh, incremental.TRANSACTIONS, b),
        checkpoint, available_now,
    )


DAILY_TOTALS = "gold/daily_status_totals"


def _refresh_daily_totals(wh: Warehouse, batch: DataFrame) -> None:
    days = incremental.refresh_fact_partitions(wh, batch)
    if not days and wh.exists(DAILY_TOTALS):
        return
    fact = wh.read(incremental.FACT_TABLE).where(partition_in(incremental.DATE_KEY, days))
    totals = fact.groupBy(F.col(incremental.DATE_KEY).alias("transaction_date"), "transaction_status").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_aud").cast("double").alias("total_amount_aud")
    )
    wh.replace_partitions(DAILY_TOTALS, totals, "transaction_date", days)


def daily_status_totals_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Running per-day, per-status counts and AUD totals of clean transactions.

    Each batch refreshes the days it touches from the stored fact, so a late
    row counts in its own day and a superseded version counts only as its
    newest version does.
    """
    return merge_stream(stream, wh, "daily_status_totals", lambda b: _refresh_daily_totals(wh, b), checkpoint, available_now)


ALERTS = "gold/fraud_alerts"


def fraud_alerts_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """One alert per transaction the first time a valid delivered version reports fraud.

    A row qualifies on its own (no dedup): it passes every transaction rule
    and its standardised status is FRAUD_DETECTED. The running aggregate per
    transaction lives in Spark's state store; each update replaces that
    transaction's alert row, so alerts are never withdrawn.
    """
    qualifying = stream.where(passes_all_rules() & (norm("transaction_status") == rules.FRAUD_DETECTED))
    order = F.struct(F.col("load_timestamp").isNull().alias("missing"), F.col("load_timestamp").alias("ts"))
    running = qualifying.groupBy("transaction_id").agg(
        F.min_by(F.struct("customer_id", "merchant_id"), order).alias("first"),
        F.count(F.lit(1)).alias("alert_versions"),
        F.min("load_timestamp").alias("first_load_timestamp"),
    ).select(
        "transaction_id",
        F.col("first.customer_id").alias("customer_id"),
        F.col("first.merchant_id").alias("merchant_id"),
        "alert_versions",
        "first_load_timestamp",
    )
    return _upsert_by_key_stream(running, wh, ALERTS, checkpoint, available_now)


REJECT_ALERTS = "silver/reject_alerts"


def reject_alerts_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Running count of arriving rows that break a transaction rule, per first failing rule.

    Each row is judged by itself, whatever other versions of it exist, so a
    count never falls. The state is one number per rule.
    """
    reasons = stream.select(transaction_reject_reason().alias("reject_reason")).where("reject_reason IS NOT NULL")
    running = reasons.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("reject_count"))
    return _upsert_by_key_stream(running, wh, REJECT_ALERTS, checkpoint, available_now)


def row_digest(rows: DataFrame) -> Column:
    """A digest that only exact repeats of a whole row share.

    JSON leaves NULL fields out, so NULL and empty text differ; it would cut times to
    milliseconds, so they go in as numbers.
    """
    times = [name for name, kind in rows.dtypes if kind.startswith("timestamp")]
    values = (F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in times else c for c in rows.columns)
    return F.sha2(F.to_json(F.struct(*values)), 256)


EVENT_SUMMARY = "gold/transaction_event_summary"


def event_summary_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Running per-transaction summary of all raw log events (exact repeats counted once).

    The state that recognises repeats holds a digest of each row, not the row
    with its messages.
    """
    code = F.trim(F.col("error_code"))
    distinct_rows = (
        stream.where(F.col("transaction_id").isNotNull())
        .select("transaction_id", "event_time", "error_code", "event_type", row_digest(stream).alias("row_digest"))
        .dropDuplicates(["row_digest"])
    )
    running = distinct_rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max(F.when((code != "") & (F.upper(code) != rules.NO_VALUE), 1).otherwise(0)).alias("has_error"),
        F.max(F.when(norm("event_type") == rules.FRAUD_DETECTION_EVENT, 1).otherwise(0)).alias("has_fraud_detection"),
    )
    return _upsert_by_key_stream(running, wh, EVENT_SUMMARY, checkpoint, available_now)


#: Tables that hold the newest state of a running aggregate, and their keys.
_RUNNING = {ALERTS: "transaction_id", REJECT_ALERTS: "reject_reason", EVENT_SUMMARY: "transaction_id"}


def running_table(wh: Warehouse, table: str) -> ChangeLog:
    """The change log behind a running aggregate: read() gives its current rows, fold() gathers its changes."""
    return ChangeLog(wh, table, _RUNNING[table])


def _upsert_by_key_stream(running: DataFrame, wh: Warehouse, table: str, checkpoint: str, available_now: bool):
    """Write a running aggregate in update mode: each batch appends the rows of updated keys.

    A key's last appended row counts, so a batch costs what it changes, however large the table is.
    """
    log = running_table(wh, table)
    if not wh.exists(table):
        log.append(wh.spark.createDataFrame([], running.schema))
    return merge_stream(running, wh, table.replace("/", "_"), log.append, checkpoint, available_now, "update")


# ---- runnable jobs over a folder of raw tables (one pass until caught up) ----

def stream_of(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The raw table of an entity in folder root, as a stream."""
    # A glob, so that a table may be one file or a folder of part files.
    return read_raw_stream(spark, f"{source_path(root, entity)[:-1]}[t]", entity)


def _no_transactions(spark: SparkSession) -> DataFrame:
    """An empty batch: merging it first makes the target tables exist even if nothing ever arrives."""
    return spark.createDataFrame([], BRONZE["transaction"])


def stream_bronze_transaction_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw transaction files of root into a bronze table; return the table."""
    wh = Warehouse.fresh(spark, "stream-ingest")
    table = f"{wh.root}/bronze/transaction"
    ingest_stream(stream_of(spark, root, "transaction"), table, f"{wh.root}/_checkpoints/bronze_transaction")
    return spark.read.schema(BRONZE["transaction"]).parquet(table)


def stream_silver_transaction_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw transactions into the silver fact and rejects; return the final fact."""
    wh = Warehouse.fresh(spark, "stream-upsert")
    incremental.merge_batch(wh, incremental.TRANSACTIONS, _no_transactions(spark))
    upsert_transactions_stream(stream_of(spark, root, "transaction"), wh, f"{wh.root}/_checkpoints/upsert")
    return incremental.TRANSACTIONS.clean_rows(wh)


def stream_daily_status_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw transactions into running per-day, per-status totals; return the totals."""
    wh = Warehouse.fresh(spark, "stream-totals")
    _refresh_daily_totals(wh, _no_transactions(spark))
    daily_status_totals_stream(stream_of(spark, root, "transaction"), wh, f"{wh.root}/_checkpoints/totals")
    return wh.read(DAILY_TOTALS).select("transaction_date", "transaction_status", "transaction_count", "total_amount_aud")


def stream_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw transactions into one fraud alert per transaction; return the alerts."""
    wh = Warehouse.fresh(spark, "stream-alerts")
    fraud_alerts_stream(stream_of(spark, root, "transaction"), wh, f"{wh.root}/_checkpoints/alerts")
    return running_table(wh, ALERTS).read()


def stream_reject_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw transactions into running reject counts per reason; return the counts."""
    wh = Warehouse.fresh(spark, "stream-rejects")
    reject_alerts_stream(stream_of(spark, root, "transaction"), wh, f"{wh.root}/_checkpoints/rejects")
    return running_table(wh, REJECT_ALERTS).read()


def stream_transaction_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw log events into a running per-transaction summary; return the summary."""
    wh = Warehouse.fresh(spark, "stream-events")
    event_summary_stream(stream_of(spark, root, "transaction_log"), wh, f"{wh.root}/_checkpoints/events")
    return running_table(wh, EVENT_SUMMARY).read()
