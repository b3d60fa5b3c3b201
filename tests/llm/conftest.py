import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: NULLs in every column, empty and very long texts, ties, repeated rows and ids."""
    long_text = "A long line of many plain words, one after the other.\n" * 5000
    texts = [
        (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (5, "One two three"), (6, long_text), (7, "same text here"), (8, "same text here"),
        (9, "same text here"), (9, "same text here"), (9, "another text under the same id"), (None, "text without an id"), (None, None),
        (12, "ünï cödé \U0001f600 words, and more. " * 8), (13, "x" * 30000), (14, "\x00\x0b\x0c control \x1f marks"),
    ]
    rows = [(i, t, None if k % 5 == 0 else "en", [None, "a", "b", "ä"][k % 4], len(t) if t else None) for k, (i, t) in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def clashing_documents(spark, odd_rows):
    """The odd rows with extra columns under names that the operators use themselves."""
    from pyspark.sql import functions as F

    names = (
        "size shard slot key part unit copies target source_size verdict secrets tree n_tokens edits fingerprint component_id row doc"
        " range order_id is_copy next_text classes words host page block count word"
    )
    return spark.createDataFrame(odd_rows, COLUMNS).withColumns({name: F.lit("mine") for name in names.split()})
