"""Catalog publishing: committed table versions become lasting catalog views.

SQL users and BI tools query `db.table`. A view names the folder of one version,
which never changes, so a query that has begun keeps its rows while a later build
replaces the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(spark: SparkSession, db: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace the lasting catalog view db.name and return it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {select_sql}")
    return spark.table(f"{db}.{name}")


def publish_table(spark: SparkSession, db: str, name: str, stored: DataFrame, location: str) -> DataFrame:
    """Publish a stored parquet folder as db.name and return it.

    A partitioned table without rows has no files to take columns from, so its
    view spells them out.
    """
    if not stored.isEmpty():
        return publish_view(spark, db, name, f"SELECT * FROM parquet.`{location}`")
    columns = ", ".join(f"CAST(NULL AS {kind}) AS `{column}`" for column, kind in stored.dtypes)
    return publish_view(spark, db, name, f"SELECT {columns} WHERE false")
