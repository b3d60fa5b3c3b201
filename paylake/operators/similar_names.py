"""Merchants with nearly equal names, by a set-similarity join.

Names are compared as sets of letter triples. Two sets that share most of their
triples also share one of the few rarest of each, so only those are joined on; very
common triples stay out of the join unless a name has nothing else. Equal names are
compared once, whatever the number of merchants that bear them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.sources.shared import stored

#: Least similarity, in tenths.
LEAST_TENTHS = 8


def _triples(name: str):
    return F.array_distinct(F.expr(f"transform(sequence(1, length({name}) - 2), i -> substring({name}, i, 3))"))


def similar_name_pairs(names: DataFrame, least_tenths: int = LEAST_TENTHS) -> DataFrame:
    """name, other_name and similarity for distinct names (column name) of three or more characters; name < other_name."""
    sets = stored(names.where(F.length("name") >= 3).distinct().select("name", _triples("name").alias("triples")), "name-triples")
    single = sets.select("name", F.size("triples").alias("size"), F.explode("triples").alias("triple"))
    common = single.groupBy("triple").agg(F.count("*").alias("names"))
    rarest_first = F.row_number().over(Window.partitionBy("name").orderBy("names", "triple"))
    # A set of n triples must share at least ceil(0.8 n); so one of the first n - ceil(0.8 n) + 1 is shared, in any fixed order.
    reach = F.col("size") - F.ceil(F.col("size") * least_tenths / 10) + 1
    keys = single.join(common, "triple").withColumn("place", rarest_first).where(F.col("place") <= reach).select("name", "size", "triple")

    other = keys.select(F.col("name").alias("other_name"), F.col("size").alias("other_size"), "triple")
    alike = (F.least("size", "other_size") * 10 >= F.greatest("size", "other_size") * least_tenths) & (F.col("name") < F.col("other_name"))
    pairs = keys.join(other, "triple").where(alike).select("name", "other_name").distinct()
    compared = pairs.join(sets, "name").join(sets.select(F.col("name").alias("other_name"), F.col("triples").alias("other_triples")), "other_name")
    shared = F.size(F.array_intersect("triples", "other_triples"))
    compared = compared.select("name", "other_name", shared.alias("shared"), (F.size("triples") + F.size("other_triples") - shared).alias("either"))
    return compared.where(F.col("shared") * 10 >= F.col("either") * least_tenths).select("name", "other_name", (F.col("shared") / F.col("either")).alias("similarity"))


def same_merchant_candidates(merchants: DataFrame) -> DataFrame:
    """Pairs of different merchants whose names share at least 80 % of their letter triples."""
    named = merchants.where(F.length("merchant_name") >= 3).select("merchant_id", "merchant_name")
    near = similar_name_pairs(named.select(F.col("merchant_name").alias("name")))
    shared = named.groupBy(F.col("merchant_name").alias("name")).agg(F.count("*").alias("n")).where("n > 1")
    pairs = near.union(shared.select("name", F.col("name").alias("other_name"), F.lit(1.0).alias("similarity")))

    one = named.select(F.struct("merchant_id", "merchant_name").alias("one"), F.col("merchant_name").alias("name"))
    two = named.select(F.struct("merchant_id", "merchant_name").alias("two"), F.col("merchant_name").alias("other_name"))
    found = pairs.join(one, "name").join(two, "other_name").where("name <> other_name OR one.merchant_id < two.merchant_id")
    first, second = F.least("one", "two"), F.greatest("one", "two")
    return found.select(
        first["merchant_id"].alias("merchant_id"), second["merchant_id"].alias("other_merchant_id"),
        first["merchant_name"].alias("merchant_name"), second["merchant_name"].alias("other_merchant_name"), "similarity",
    )
