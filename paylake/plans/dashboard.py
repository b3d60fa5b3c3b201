"""Dashboard refresh: the four datasets behind the payments dashboard for one window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators import dashboard
from paylake.sources.warehouse import Warehouse


def refresh_dashboard(
    wh: Warehouse, fact: DataFrame, customers: DataFrame, as_of, days: int = 90
) -> DataFrame:
    """Store the KPI, outcome, country and fraud-band datasets; return (dataset, rows).

    The window's fact rows are computed once (partition-pruned on the date key
    when the fact is stored) and written as a staging table that all four
    datasets read, which also cuts their lineage.
    """
    window = wh.replace("dashboard/_staging/window", dashboard.lookback(fact, as_of, days))
    datasets = {
        "kpis": dashboard.kpis(window, as_of, days),
        "outcome_split": dashboard.outcome_split(window, as_of, days),
        "country_failure_ranking": dashboard.country_failure_ranking(
            dashboard.country_failures(window, customers, as_of, days)
        ),
        "customer_fraud_bands": dashboard.customer_fraud_bands(window, as_of, days),
    }
    with wh.atomic():
        stored = {name: wh.replace(f"dashboard/{name}", df) for name, df in datasets.items()}
    out = None
    for name, df in stored.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
