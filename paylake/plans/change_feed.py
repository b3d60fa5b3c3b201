"""What changed in a table between two of its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources.warehouse import Warehouse, partition_in


def change_feed(wh: Warehouse, table: str, key: str, older: str, newer: str) -> DataFrame:
    """One row per change between two versions: change_type and the columns of the table.

    INSERT and DELETE are rows whose key only the newer or only the older version has;
    a row that differs gives UPDATE_BEFORE and UPDATE_AFTER. The key must be unique and
    not NULL. Partitions that no commit in between rewrote are not read.
    """
    before, after = wh.read(table, older), wh.read(table, newer)
    touched = wh.rewritten_partitions(table, older, newer)
    if touched is not None:
        column = wh.partition_column(table)
        before, after = (side.where(partition_in(column, touched)) for side in (before, after))
    columns = before.columns
    old, new = (side.select(F.col(key).alias("__key"), F.struct(*columns).alias(name)) for side, name in ((before, "old"), (after, "new")))
    pairs = old.join(new, "__key", "full_outer").where("NOT (old <=> new)")
    change = lambda kind, row: F.struct(F.lit(kind).alias("change_type"), F.col(row).alias("row"))
    changes = (
        F.when(F.col("old").isNull(), F.array(change("INSERT", "new")))
        .when(F.col("new").isNull(), F.array(change("DELETE", "old")))
        .otherwise(F.array(change("UPDATE_BEFORE", "old"), change("UPDATE_AFTER", "new")))
    )
    return pairs.select(F.explode(changes).alias("change")).select("change.change_type", *(F.col(f"change.row.{c}").alias(c) for c in columns))
