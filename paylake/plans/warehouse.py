"""The whole bronze-to-gold warehouse build."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paylake.plans.gold import TABLES as GOLD
from paylake.plans.gold import build_gold
from paylake.plans.layers import Layers
from paylake.plans.silver import TABLES as SILVER
from paylake.plans.silver import build_silver
from paylake.sources.bronze import FILES, read_raw
from paylake.sources.warehouse import Warehouse


def bronze_table(entity: str) -> str:
    return f"bronze/{entity}"


def ingest_bronze(
    spark: SparkSession, wh: Warehouse, sources: Mapping[str, str], load_ts: dt.datetime | None = None
) -> dict[str, DataFrame]:
    """Append raw files of each entity to its bronze table, keeping every row unchanged.

    sources maps an entity (customer, merchant, transaction, transaction_log)
    to a path of raw parquet files. Files are read by column name and cast to
    the declared schema; a missing load_timestamp takes load_ts. All entities
    are committed together, so a load that was stopped can be run again.
    """
    with wh.atomic():
        return {e: wh.append(bronze_table(e), read_raw(spark, path, e, load_ts)) for e, path in sources.items()}


def write_layer(
    wh: Warehouse, layer: str, tables: Mapping[str, DataFrame], partition_by: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Replace every table of a layer in one atomic commit; return the stored tables.

    Rerunning with the same input yields the same tables; readers see either
    the old layer or the new one, never a mix.
    """
    partition_by = partition_by or {}
    with wh.atomic():
        return {name: wh.replace(f"{layer}/{name}", df, partition_by.get(name)) for name, df in tables.items()}


def source_files(root: str) -> dict[str, str]:
    """Raw file paths of the four entities in a source folder."""
    return {entity: f"{root.rstrip('/')}/{name}" for entity, name in FILES.items()}


def build_warehouse(spark: SparkSession, wh: Warehouse, load: bool = True, root: str | None = None) -> DataFrame:
    """Silver and gold rebuilt whole from the warehouse's bronze tables; returns the gold fact.

    With load=True the raw files under root are first appended to bronze. A
    rerun after an interrupted build writes fresh versions of every silver and
    gold table; folders of the interrupted run were never committed, so no
    partial, doubled or stale row survives.
    """
    if load:
        ingest_bronze(spark, wh, source_files(root))
    layers = Layers(spark, warehouse=wh)
    build_silver(spark, layers, wh)
    build_gold(spark, wh)
    return wh.read(GOLD["fact_transactions"])


class StoredLayers:
    """The committed silver and gold tables of a warehouse under the names Layers uses.

    Reports and dashboard datasets take these frames the same way they take the
    lazy layers, but read stored tables: no dedup is recomputed, and date
    windows prune the fact's day partitions.
    """

    def __init__(self, wh: Warehouse):
        self.warehouse = wh

    def _table(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    @property
    def clean_customers(self) -> DataFrame:
        return self._table(SILVER["customer"])

    @property
    def clean_merchants(self) -> DataFrame:
        return self._table(SILVER["merchant"])

    @property
    def clean_transactions(self) -> DataFrame:
        return self._table(SILVER["transaction"])

    @property
    def clean_logs(self) -> DataFrame:
        return self._table(SILVER["transaction_log"])

    @property
    def dim_customer(self) -> DataFrame:
        return self._table(GOLD["dim_customer"])

    @property
    def dim_merchant(self) -> DataFrame:
        return self._table(GOLD["dim_merchant"])

    @property
    def log_rollup(self) -> DataFrame:
        return self._table(GOLD["dim_transaction_log_agg"])

    @property
    def fact(self) -> DataFrame:
        return self._table(GOLD["fact_transactions"])
