"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def own_columns(docs: DataFrame, *added: str) -> DataFrame:
    """docs without columns that an operator is about to add under the same name."""
    return docs.drop(*[c for c in docs.columns if c.lower() in {a.lower() for a in added}])


def batches_by_size(spark: SparkSession, megabytes: int = 2) -> None:
    """Hand texts to Python in batches of bounded size, not only of a number of rows.

    Texts differ in length by orders of magnitude, and a worker holds several copies of a batch.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))
