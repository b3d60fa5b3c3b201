"""Lazy silver and gold layers computed straight from a folder of bronze tables.

Nothing here writes; the build jobs in silver.py and gold.py store these
frames. Reports and dashboard datasets can run on either the lazy layers (one
plan from bronze to answer) or the stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paylake.sources.warehouse import Warehouse

from paylake.operators import customers, gold, logs, merchants, transactions
from paylake.operators.latest import latest_transactions
from paylake.sources.bronze import read_bronze


@dataclass
class Layers:
    """Bronze, silver and gold frames of one source folder, built on first use."""

    spark: SparkSession
    root: str | None = None
    warehouse: Warehouse | None = None

    def bronze(self, entity: str) -> DataFrame:
        """Raw rows of an entity: the warehouse's bronze table when one is given, else the source folder."""
        if self.warehouse is not None:
            return self.warehouse.read(f"bronze/{entity}")
        return read_bronze(self.spark, self.root, entity)

    @cached_property
    def customers_tagged(self) -> DataFrame:
        return customers.tag_customers(self.bronze("customer"))

    @cached_property
    def merchants_tagged(self) -> DataFrame:
        return merchants.tag_merchants(self.bronze("merchant"))

    @cached_property
    def transactions_tagged(self) -> DataFrame:
        return transactions.tag_transactions(latest_transactions(self.bronze("transaction")))

    @property
    def clean_customers(self) -> DataFrame:
        return customers.clean_customers(None, self.customers_tagged)

    @property
    def reject_customers(self) -> DataFrame:
        return customers.reject_customers(None, self.customers_tagged)

    @property
    def clean_merchants(self) -> DataFrame:
        return merchants.clean_merchants(None, self.merchants_tagged)

    @property
    def reject_merchants(self) -> DataFrame:
        return merchants.reject_merchants(None, self.merchants_tagged)

    @property
    def clean_transactions(self) -> DataFrame:
        return transactions.clean_transactions(None, self.transactions_tagged)

    @property
    def reject_transactions(self) -> DataFrame:
        return transactions.reject_transactions(None, self.transactions_tagged)

    @property
    def unresolved_transactions(self) -> DataFrame:
        return transactions.unresolved_transactions(None, self.transactions_tagged)

    @property
    def clean_logs(self) -> DataFrame:
        return logs.clean_logs(self.bronze("transaction_log"), self.clean_transactions)

    @property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.clean_customers)

    @property
    def dim_merchant(self) -> DataFrame:
        return gold.dim_merchant(self.clean_merchants)

    @property
    def log_rollup(self) -> DataFrame:
        return gold.log_rollup(self.clean_logs)

    @property
    def fact(self) -> DataFrame:
        return gold.fact_transactions(self.clean_transactions)

    @property
    def analytics(self) -> DataFrame:
        return gold.transactions_analytics(self.fact, self.dim_customer, self.dim_merchant, self.log_rollup)
