"""Monitors over the payment streams: transactions that nobody logged, and banks that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import outages
from paylake.plans import incremental
from paylake.schemas import BRONZE
from paylake.sources.change_log import ChangeLog
from paylake.sources.warehouse import Warehouse, partition_in
from paylake.streaming.jobs import merge_stream, row_digest, stream_of

LOG_TIMES = "gold/transaction_log_times"
LOG_DELAY = "INTERVAL 5 MINUTES"


def log_times_stream(transactions: DataFrame, events: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Keep current, for every transaction id, whether it was logged in time.

    Both streams run as one query. Its state holds the dates of an id and the times and
    digests of its log events, a handful of values for each transaction. Nothing is
    dropped for lateness, so an event that arrives days later still counts.
    """
    dated = transactions.where("transaction_id IS NOT NULL AND transaction_date IS NOT NULL")
    none = F.lit(None).cast("struct<at: timestamp_ntz, row: string>").alias("event")
    dated = dated.select("transaction_id", "transaction_date", none)
    event = F.struct(F.col("event_time").alias("at"), row_digest(events).alias("row")).alias("event")
    logged = events.where("transaction_id IS NOT NULL").select("transaction_id", F.lit(None).cast("timestamp_ntz").alias("transaction_date"), event)
    seen = dated.unionByName(logged).groupBy("transaction_id").agg(
        F.collect_set("transaction_date").alias("dates"), F.collect_set("event").alias("events")
    )
    in_time = F.expr(f"exists(dates, d -> exists(events, e -> e.at >= d AND e.at <= d + {LOG_DELAY}))")
    current = seen.select(
        "transaction_id", F.array_min("dates").alias("first_transaction_date"), F.size("events").cast("long").alias("event_count"), in_time.alias("is_logged")
    )
    log = ChangeLog(wh, LOG_TIMES, "transaction_id")
    if not wh.exists(LOG_TIMES):
        log.append(wh.spark.createDataFrame([], current.schema))
    return merge_stream(current, wh, "transaction_log_times", log.append, checkpoint, available_now, "update")


def unlogged_transactions(wh: Warehouse) -> DataFrame:
    """Transactions without a log event within five minutes, as of the last batch."""
    found = ChangeLog(wh, LOG_TIMES, "transaction_id").read()
    return found.where("first_transaction_date IS NOT NULL AND NOT coalesce(is_logged, false)").drop("is_logged")


FAILURE_RUNS = "gold/bank_failure_runs"


def _refresh_failure_runs(wh: Warehouse, batch: DataFrame) -> None:
    days = incremental.refresh_fact_partitions(wh, batch)
    if not days and wh.exists(FAILURE_RUNS):
        return
    fact = wh.read(incremental.FACT_TABLE).where(partition_in(incremental.DATE_KEY, days))
    wh.replace_partitions(FAILURE_RUNS, outages.failure_runs(fact), "day", days)


def bank_outages_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Keep the runs of failed payments of every bank current.

    A batch derives anew only the days that it touches, from the stored fact. A late failure can so join two
    runs, a late approval part one, and a superseded version count only as its newest does.
    """
    return merge_stream(stream, wh, "bank_failure_runs", lambda b: _refresh_failure_runs(wh, b), checkpoint, available_now)


def stream_unlogged_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw transactions and log events; return the transactions that no component logged in time."""
    wh = Warehouse.fresh(spark, "stream-unlogged")
    log_times_stream(stream_of(spark, root, "transaction"), stream_of(spark, root, "transaction_log"), wh, f"{wh.root}/_checkpoints/log_times")
    return unlogged_transactions(wh)


def stream_bank_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw transactions; return the times when a bank failed three or more payments in a row."""
    wh = Warehouse.fresh(spark, "stream-outages")
    _refresh_failure_runs(wh, spark.createDataFrame([], BRONZE["transaction"]))
    bank_outages_stream(stream_of(spark, root, "transaction"), wh, f"{wh.root}/_checkpoints/outages")
    return outages.bank_outages(wh.read(FAILURE_RUNS))
