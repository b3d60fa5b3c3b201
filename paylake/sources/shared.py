"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import shared_dir


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write df into the cluster's shared folder and return the written table.

    With partition_by, rows lie in one folder for each value of that column, so
    that reading one value leaves the others alone. Later steps then start from files that every executor can read, so neither
    a second use nor a lost executor repeats the work behind df.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Keys of a stored table for a join: up to the given number they are sent to where the other rows lie.

    Beyond it Spark picks the join, which may shuffle both sides.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys
