"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns documents with
the same columns, except for the last, which returns the packed sequences. run()
writes every stage's result and reads it again for the next one.

NULL texts have no words and go with the first stage; NULLs in other columns,
repeated ids and repeated rows are allowed, and an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.llm import line_rules, mixing, packing, secret_models, simhash
from paylake.llm.jobs import tokenizer
from paylake.llm.tables import batches_by_size, read_table
from paylake.sources.shared import stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove menus, boilerplate and noise line by line; reject documents that are mostly that."""
    batches_by_size(spark)
    return line_rules.clean_documents(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    batches_by_size(spark)
    return simhash.one_of_each(docs, words=3, max_bits=2)


def secret_scan(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask passwords, keys and strings that look like them."""
    return secret_models.mask_secrets(docs, secret_models.train(secret_models.labelled_samples(docs)))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    batches_by_size(spark)
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_deduplication),
    ("secret scan", secret_scan),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table of root."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
