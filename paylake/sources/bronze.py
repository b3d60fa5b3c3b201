"""Bronze sources: raw files read with the declared schema, columns matched by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.schemas import BRONZE

# File name of each entity's raw table inside a source folder.
FILES = {
    "customer": "bronze_customer.parquet",
    "merchant": "bronze_merchant.parquet",
    "transaction": "bronze_transaction.parquet",
    "transaction_log": "bronze_transaction_log.parquet",
}


def source_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{FILES[entity]}"


def ntz(value: dt.datetime | Column | None) -> Column:
    """A zone-less timestamp column: the value's wall-clock time, unaffected by session zones.

    None means the current local time of the session.
    """
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def conform(df: DataFrame, entity: str, load_ts: dt.datetime | Column | None = None) -> DataFrame:
    """Rows conformed to the entity's bronze schema, by column name in any order.

    Every declared column is cast to its declared type. A missing
    load_timestamp is stamped with load_ts (the current local time when not
    given). Nothing else is changed: repeats, NULL keys and bad values stay.
    """
    schema = BRONZE[entity]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "load_timestamp":
            cols.append(ntz(load_ts).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str | list[str], entity: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Raw files of one entity under one or more paths, conformed to its bronze schema; their columns may differ.

    Rows of a file without load_timestamp get load_ts, while NULL load times of
    other files stay: the stamp is set as the column's default for files that lack it.
    """
    paths = [path] if isinstance(path, str) else path
    found = spark.read.option("mergeSchema", "true").parquet(*paths).schema
    if "load_timestamp" in found.fieldNames():
        stamp = load_ts or spark.range(1).select(F.localtimestamp()).first()[0]
        field = found["load_timestamp"]
        default = f"CAST('{stamp.isoformat(sep=' ')}' AS {field.dataType.simpleString()})"
        field.metadata = {**field.metadata, "CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default}
    return conform(spark.read.schema(found).parquet(*paths), entity, load_ts)


def read_bronze(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The bronze table of an entity stored in a folder of raw tables."""
    return spark.read.schema(BRONZE[entity]).parquet(source_path(root, entity))
