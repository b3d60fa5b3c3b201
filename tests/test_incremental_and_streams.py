"""Incremental merges and streams end equal to the one-shot batch build."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paylake.operators.latest import latest_transactions
from paylake.sources.bronze import read_bronze
from paylake.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.rows import frame


def batches(df, n):
    """Cut a frame into n batches by row position (arrival order)."""
    if n == 1:
        return [df]
    numbered = df.withColumn("__n", F.monotonically_increasing_id())
    cuts = numbered.select(F.percentile_approx("__n", [i / n for i in range(1, n)])).first()[0]
    edges = [-1, *cuts, float("inf")]
    return [numbered.where((F.col("__n") > lo) & (F.col("__n") <= hi)).drop("__n") for lo, hi in zip(edges, edges[1:])]


def _files(spark, df, n):
    """Write df as n parquet files in arrival order; returns the folder."""
    folder = tempfile.mkdtemp(prefix="paylake-arrivals-")
    for i, b in enumerate(batches(df, n)):
        b.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def test_stream_ingest_resumes_without_loss_or_doubles(spark, data_dir):
    raw = read_bronze(spark, os.path.join(data_dir, "sf0.001"), "transaction")
    parts = batches(raw, 4)
    folder = tempfile.mkdtemp(prefix="paylake-landing-")
    out = tempfile.mkdtemp(prefix="paylake-bronze-")
    checkpoint = os.path.join(out, "_checkpoint")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i}"))
        if i in (1, 3):  # two runs: the second resumes from the first one's checkpoint
            stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1").parquet(os.path.join(folder, "arrival-*"))
            streams.ingest_stream(stream, os.path.join(out, "table"), checkpoint)
    assert_same_rows(spark.read.parquet(os.path.join(out, "table")).collect(), raw.collect())
