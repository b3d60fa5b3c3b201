"""Silver build jobs: deduplicate, standardise, quarantine and profile bronze tables.

Each entity is tagged once (latest version plus first failing rule) and that
frame is written as a staging table; the clean table, reject table and
profile are all read from it. The dedup shuffle therefore runs once per
entity, and the lineage is cut at a stored table, so a lost executor never
forces the dedup to run again. Every table is replaced whole by a new
committed version, so a rerun on the same input yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import audit, customers, logs, merchants, transactions
from paylake.plans.layers import Layers
from paylake.plans.publish import publish_table
from paylake.sources.warehouse import Warehouse

SILVER_DB = "paylake_silver"

TABLES = {
    "customer": "silver/dim_customer",
    "merchant": "silver/dim_merchant",
    "transaction": "silver/fact_transaction",
    "transaction_log": "silver/dim_transaction_log",
}
REJECTS = {
    "customer": "silver/dim_customer_rejects",
    "merchant": "silver/dim_merchant_rejects",
    "transaction": "silver/fact_transaction_rejects",
}
PROFILES = {
    "customer": "silver/customer_profile",
    "merchant": "silver/merchant_profile",
    "transaction": "silver/transaction_profile",
    "transaction_log": "silver/log_profile",
}
# Newest versions tagged with their first failing rule, shared by clean, rejects and profile.
STAGING = {
    "customer": "silver/_staging/customer_tagged",
    "merchant": "silver/_staging/merchant_tagged",
    "transaction": "silver/_staging/transaction_tagged",
}
VIEWS = {
    "customer": "v_dim_customer",
    "merchant": "v_dim_merchant",
    "transaction": "v_fact_transaction",
    "transaction_log": "v_dim_transaction_log",
}


def build_customers(layers: Layers, wh: Warehouse) -> DataFrame:
    """Write the silver customer table, its rejects and its profile; return the stored clean table."""
    tagged = wh.replace(STAGING["customer"], layers.customers_tagged)
    clean = wh.replace(TABLES["customer"], customers.clean_customers(None, tagged))
    wh.replace(REJECTS["customer"], customers.reject_customers(None, tagged))
    wh.replace(PROFILES["customer"], customers.profile_customers(layers.bronze("customer"), tagged))
    return clean


def build_merchants(layers: Layers, wh: Warehouse) -> DataFrame:
    """Write the silver merchant table, its rejects and its profile; return the stored clean table."""
    tagged = wh.replace(STAGING["merchant"], layers.merchants_tagged)
    clean = wh.replace(TABLES["merchant"], merchants.clean_merchants(None, tagged))
    wh.replace(REJECTS["merchant"], merchants.reject_merchants(None, tagged))
    wh.replace(PROFILES["merchant"], merchants.profile_merchants(layers.bronze("merchant"), tagged))
    return clean


def build_transactions(layers: Layers, wh: Warehouse) -> DataFrame:
    """Write the silver fact in AUD, its rejects and its profile; return the stored fact.

    Unresolved rows (NULL currency or status, no other fault) go to neither table.
    """
    tagged = wh.replace(STAGING["transaction"], layers.transactions_tagged)
    clean = wh.replace(TABLES["transaction"], transactions.clean_transactions(None, tagged))
    wh.replace(REJECTS["transaction"], transactions.reject_transactions(None, tagged))
    wh.replace(PROFILES["transaction"], transactions.profile_transactions(layers.bronze("transaction"), tagged))
    return clean


def build_logs(layers: Layers, wh: Warehouse, clean_txn: DataFrame | None = None) -> DataFrame:
    """Write the silver log (latest event per clean transaction) and its profile.

    Needs the clean transactions first; the stored silver fact is used when
    present, which also cuts the lineage back to bronze.
    """
    if clean_txn is None:
        clean_txn = wh.read(TABLES["transaction"]) if wh.exists(TABLES["transaction"]) else build_transactions(layers, wh)
    raw_log = layers.bronze("transaction_log")
    clean = wh.replace(TABLES["transaction_log"], logs.clean_logs(raw_log, clean_txn))
    wh.replace(PROFILES["transaction_log"], logs.profile_logs(raw_log, clean_txn))
    return clean


def publish_silver(spark: SparkSession, wh: Warehouse, db: str = SILVER_DB) -> dict[str, DataFrame]:
    """Publish each clean table in the catalog, under its own name and as a v_* view."""
    views = {}
    for entity, table in TABLES.items():
        name = table.split("/", 1)[1]
        publish_table(spark, db, name, wh.read(table), wh.location(table))
        views[entity] = publish_table(spark, db, VIEWS[entity], wh.read(table), wh.location(table))
    return views


def build_silver(spark: SparkSession, layers: Layers, wh: Warehouse) -> DataFrame:
    """Rebuild the whole silver layer and return its bronze-to-silver reconciliation.

    All silver tables are committed together, so readers switch from the old
    layer to the new one at once. Afterwards the views are published and the
    row counts and referential integrity counts stored; integrity failures are
    reported, never fatal.
    """
    with wh.atomic():
        clean = {
            "customer": build_customers(layers, wh),
            "merchant": build_merchants(layers, wh),
            "transaction": build_transactions(layers, wh),
        }
        clean["transaction_log"] = build_logs(layers, wh, clean["transaction"])
    publish_silver(spark, wh)
    rejects = {e: wh.read(t) for e, t in REJECTS.items()}
    bronze = {e: layers.bronze(e) for e in TABLES}
    with wh.atomic():
        wh.replace("silver/row_counts", audit.silver_row_counts(clean))
        wh.replace(
            "silver/referential_integrity",
            audit.referential_integrity(clean["transaction"], clean["merchant"], clean["customer"], clean["transaction_log"]),
        )
        summary = wh.replace("silver/data_quality_summary", audit.data_quality_summary(bronze, clean, rejects))
    return summary.orderBy("table_name", "metric")


def silver_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored clean silver tables."""
    return {e: wh.read(t) for e, t in TABLES.items()}
