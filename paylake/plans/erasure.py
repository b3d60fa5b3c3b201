"""Erasure of customers from every layer of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.plans.gold import publish_gold
from paylake.plans.silver import TABLES as SILVER
from paylake.plans.silver import publish_silver
from paylake.sources.warehouse import Warehouse


def closed_customers(wh: Warehouse) -> DataFrame:
    """customer_id of the clean customers whose account is closed."""
    return wh.read(SILVER["customer"]).where("account_status = 'CLOSED'").select("customer_id")


def erase_customers(wh: Warehouse, listed: DataFrame) -> list[str]:
    """Erase the listed customers, their transactions and those transactions' log events from all tables.

    A transaction is theirs if any delivered version of it names one of them.
    Every table with customer or transaction ids is written anew without these
    rows, all in one commit; stored totals and profiles stay as they are. Then
    the folders that held the erased rows are removed. Returned are folders of
    earlier runs that are still to be removed with the tools of the storage.
    """
    ids = wh.replace("_erasure/customers", listed.distinct())
    theirs = wh.read("bronze/transaction").join(ids, "customer_id", "left_semi").where(F.col("transaction_id").isNotNull())
    transactions = wh.replace("_erasure/transactions", theirs.select("transaction_id").distinct())
    with wh.atomic():
        for table in wh.tables():
            rows = wh.read(table)
            gone = [erased for erased in (ids, transactions) if erased.columns[0] in rows.columns]
            if not gone:
                continue
            partition_by = wh.partition_column(table)
            for erased in gone:
                rows = rows.join(erased, erased.columns[0], "left_anti")
            wh.replace(table, rows.select(wh.read(table).columns), partition_by)
    publish_silver(wh.spark, wh)
    publish_gold(wh.spark, wh)
    return wh.remove_superseded()
