"""Repair of quarantined transactions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import currency_code, norm
from paylake.operators import gold, transactions
from paylake.plans.gold import TABLES as GOLD
from paylake.plans.silver import REJECTS
from paylake.plans.silver import TABLES as SILVER
from paylake.sources.warehouse import Warehouse, partition_in, partition_values

RECOVERED = "silver/fact_transaction_recovered"
DATE_KEY = "transaction_date_key"


def replay_quarantine(wh: Warehouse) -> DataFrame:
    """Bring back the rejected transactions whose only fault is a currency in lower case.

    They are cleaned like any other row, added to the silver and gold facts and taken out of the
    reject table, all in one commit; the other rejects keep their raw values. Of the gold fact, only
    the days that gain a row are written anew. Returned are all rows recovered in this warehouse so
    far: a second run finds nothing to repair and changes nothing. The catalog's lasting views
    show recovered rows once the tables are published again.
    """
    rejects = wh.read(REJECTS["transaction"])
    capitals = F.translate("currency", string.ascii_lowercase, string.ascii_uppercase)
    repairable = (F.col(transactions.REASON) == "CURRENCY_INVALID") & transactions.passes_all_rules(currency_code(capitals), norm("transaction_status"))
    found = transactions.standardise_transactions(rejects.where(repairable).withColumn("currency", capitals))
    if wh.exists(RECOVERED) and found.isEmpty():
        return wh.read(RECOVERED)
    with wh.atomic():
        recovered = wh.replace("silver/_staging/transaction_recovered", found)
        wh.append(RECOVERED, recovered)
        wh.append(SILVER["transaction"], recovered)
        fact, new = GOLD["fact_transactions"], gold.fact_transactions(recovered)
        days = partition_values(new, DATE_KEY)
        if days:
            stored = wh.read(fact)
            kept = stored.where(partition_in(DATE_KEY, days))
            wh.replace_partitions(fact, kept.unionByName(new.select(stored.columns)), DATE_KEY, days)
        wh.replace(REJECTS["transaction"], rejects.where(~F.coalesce(repairable, F.lit(False))))
    return wh.read(RECOVERED)
