"""Incremental merges: apply new raw versions to silver and gold without a full rebuild.

For each entity a change log keeps the newest raw version of every key. A batch
appends its own rows to it and rewrites nothing; readers take the newest version
of each key and derive the clean and rejected rows from it, which needs no further
shuffle. fold() gathers the appended changes in a job of its own.

Re-applying a batch changes nothing: the newest-version choice is a total
order over whole rows, so adding rows that are already present picks the same
row.

The gold fact is kept by date partition: a batch rewrites only the days that
hold a new or changed transaction, under its old date or its new one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators import customers, gold, merchants, transactions
from paylake.operators import latest as latest_ops
from paylake.schemas import CUSTOMER, MERCHANT, TRANSACTION
from paylake.sources.change_log import ChangeLog
from paylake.sources.shared import sent_if_few, stored
from paylake.sources.warehouse import Warehouse, partition_in, partition_values

@dataclass(frozen=True)
class Entity:
    """How one raw entity becomes its silver tables."""

    name: str
    key: str
    columns: list[str]
    latest: Callable[[DataFrame], DataFrame]
    tag: Callable[[DataFrame], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]

    def versions(self, wh: Warehouse) -> ChangeLog:
        """The newest raw version of every key."""
        return ChangeLog(wh, f"silver/{self.name}_versions", self.key, self.latest)

    def clean_rows(self, wh: Warehouse) -> DataFrame:
        """The silver table as of all batches so far."""
        return self.clean(self.tag(self.versions(wh).read()))

    def reject_rows(self, wh: Warehouse) -> DataFrame:
        """The rejected rows as of all batches so far."""
        return self.rejects(self.tag(self.versions(wh).read()))


CUSTOMERS = Entity(
    "customer",
    "customer_id",
    CUSTOMER.fieldNames(),
    latest_ops.latest_customers,
    lambda latest: latest.withColumn(customers.REASON, customers.customer_reject_reason()),
    lambda tagged: customers.clean_customers(None, tagged),
    lambda tagged: customers.reject_customers(None, tagged),
)

MERCHANTS = Entity(
    "merchant",
    "merchant_id",
    MERCHANT.fieldNames(),
    latest_ops.latest_merchants,
    lambda latest: latest.withColumn(merchants.REASON, merchants.merchant_reject_reason()),
    lambda tagged: merchants.clean_merchants(None, tagged),
    lambda tagged: merchants.reject_merchants(None, tagged),
)

TRANSACTIONS = Entity(
    "transaction",
    "transaction_id",
    TRANSACTION.fieldNames(),
    latest_ops.latest_transactions,
    transactions.tag_transactions,
    lambda tagged: transactions.clean_transactions(None, tagged),
    lambda tagged: transactions.reject_transactions(None, tagged),
)


def merge_batch(wh: Warehouse, entity: Entity, batch: DataFrame) -> DataFrame:
    """Merge raw versions into an entity; writes and returns the newest row of each key in the batch."""
    return entity.versions(wh).append(batch.select(*entity.columns))


def upsert_customers(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Apply raw customer versions; returns the silver customer table after the batch."""
    merge_batch(wh, CUSTOMERS, batch)
    return CUSTOMERS.clean_rows(wh)


def upsert_merchants(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Apply raw merchant versions; returns the silver merchant table after the batch."""
    merge_batch(wh, MERCHANTS, batch)
    return MERCHANTS.clean_rows(wh)


def upsert_transactions(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Apply raw transaction versions; returns the silver fact after the batch."""
    merge_batch(wh, TRANSACTIONS, batch)
    return TRANSACTIONS.clean_rows(wh)


FACT_TABLE = "gold/fact_transactions_incremental"
DATE_KEY = "transaction_date_key"


def _fact_rows(versions: DataFrame) -> DataFrame:
    """Gold fact rows that newest raw versions lead to."""
    return gold.fact_transactions(transactions.clean_transactions(None, transactions.tag_transactions(versions)))


def refresh_fact_partitions(wh: Warehouse, batch: DataFrame) -> list[str]:
    """Merge raw transaction versions and rewrite only the gold fact days they touch.

    A day is touched when a transaction of the batch had a fact row there
    before, or has one there now; rows without a date form their own (NULL)
    partition. Returns the rewritten days (None for the NULL partition).

    Only transactions that an earlier batch held too are compared with what is
    stored; new ones go straight to their day.
    """
    with wh.atomic():
        log = TRANSACTIONS.versions(wh)
        keys = batch.select("transaction_id").where(F.col("transaction_id").isNotNull())
        known = log.rows_of(keys) if wh.exists(log.table) else None
        newest = merge_batch(wh, TRANSACTIONS, batch)
        if known is not None:
            repeated = sent_if_few(known.select("transaction_id"))
            both = newest.join(repeated, "transaction_id", "left_semi").unionByName(known)
            merged = stored(TRANSACTIONS.latest(both), "merged-versions")
            newest = newest.join(repeated, "transaction_id", "left_anti").unionByName(merged)
        new_rows = _fact_rows(newest)
        if not wh.exists(FACT_TABLE):
            return partition_values(wh.replace(FACT_TABLE, new_rows, DATE_KEY), DATE_KEY)
        dates = new_rows.select(DATE_KEY)
        days = partition_values(dates if known is None else dates.unionByName(_fact_rows(known).select(DATE_KEY)), DATE_KEY)
        if not days:
            return []
        kept = wh.read(FACT_TABLE).where(partition_in(DATE_KEY, days))
        if known is not None:
            kept = kept.join(repeated, "transaction_id", "left_anti")
        wh.replace_partitions(FACT_TABLE, kept.unionByName(new_rows), DATE_KEY, days)
    return days


def compact(wh: Warehouse, table: str, partition_by: str | None = None) -> DataFrame:
    """Rewrite a table's current content as one whole version (fewer folders to scan)."""
    return wh.replace(table, wh.read(table), partition_by=partition_by)
