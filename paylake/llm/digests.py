"""Fixed-length text digests that stay close when a text is edited.

Every run of three bytes is hashed to one of 256 buckets. A digest keeps, for each
bucket, the quartile of its count among all buckets (two bits) and a logarithmic
code of the text's length. Two digests differ by a score over buckets and length
that is bounded, so likeness runs from 1 (same digest) to 0 (as far apart as
digests of unrelated random texts, or further).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.tables import whole_text

BUCKETS = 256
_BODY = BUCKETS // 4
#: Score of two quartile codes; opposite ends weigh double.
_STEP = np.array([0, 1, 2, 6])
#: Mean score over independent random digests: 26/16 a bucket.
_BOUND = 26 / 16 * BUCKETS
_SLICE = 1 << 20


def digest(text: bytes) -> str:
    """Hex digest of one text: four digits of length, then two bits a bucket."""
    data = np.frombuffer(text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 2, 0), _SLICE):
        part = data[at : at + _SLICE + 2].astype(np.uint32)
        triplets = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(triplets * np.uint32(2654435761) >> np.uint32(24), minlength=BUCKETS)
    cuts = np.partition(counts, (BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1))
    cuts = cuts[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts[:, None] > cuts).sum(1).reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return f"{round(16 * math.log2(len(text) + 1)):04x}{codes.astype(np.uint8).tobytes().hex()}"


@F.pandas_udf(T.StringType())
def text_digest(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Digest of UTF-8 bytes."""
    for series in texts:
        yield pd.Series([digest(t) for t in series], dtype=object)


def _parsed(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, _BODY + 2)
    codes = (raw[:, 2:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(len(raw), BUCKETS)
    return codes.astype(np.int8), raw[:, 0].astype(int) * 256 + raw[:, 1]


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal digests, down to 0."""
    (a, a_length), (b, b_length) = _parsed(left), _parsed(right)
    score = _STEP[np.abs(a - b)].sum(1) + np.abs(a_length - b_length)
    return pd.Series(1 - np.minimum(score, _BOUND) / _BOUND)


def with_following(docs: DataFrame, columns: list[str], part_rows: int = 10_000) -> DataFrame:
    """docs with next_<column>: the value in the next row by ascending doc_id; after the last row comes the first.

    Rows are cut into ranges of ids of about part_rows each, and each range also
    gets a copy of the first row of the following one, so every row finds its
    successor inside its own range. A NULL id sorts first; rows with equal ids
    follow the order of columns.
    """
    order_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ids = docs.select(order_id.alias("id"))
    count, first = ids.agg(F.count("*"), F.min("id")).first()
    parts = max(1, math.ceil(count / part_rows))
    shares = [i / parts for i in range(1, parts)]
    cuts = ids.agg(F.percentile_approx("id", shares, 10 * parts)).first()[0] if shares else []
    starts = np.array(sorted({first or 0, *cuts}), np.int64)

    @F.pandas_udf("array<int>")
    def ranges(series: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, series.to_numpy(np.int64), "right") - 1
        leads = starts[own] == series.to_numpy(np.int64)
        return pd.Series([[r, (r - 1) % len(starts)] if lead else [r] for r, lead in zip(own.tolist(), leads)])

    placed = docs.withColumn("order_id", order_id).select("*", F.posexplode(ranges("order_id")).alias("is_copy", "range"))
    wraps = (F.col("is_copy") == 1) & (F.col("order_id") == int(starts[0]))
    ordered = Window.partitionBy("range").orderBy(wraps, "order_id", "is_copy", *columns)
    return (
        placed.withColumns({f"next_{c}": F.lead(c).over(ordered) for c in columns})
        .where("is_copy = 0")
        .drop("order_id", "is_copy", "range")
    )


def replaced_tail(text: Column, following: Column) -> Column:
    """text with its last quarter (rounded down) replaced by as many first code points of following."""
    tail = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - tail), F.substring(following, F.lit(1), tail))


def digest_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its digest, that of its edited text, and how alike they are.

    The edited text ends in the beginning of the next document, which shows how
    far a digest moves when a quarter of a text changes; near_next compares with
    the next document itself. Returns doc_id, text, edited_text, fingerprint,
    edited_fingerprint, near_edited and near_next. NULL text counts as empty,
    repeated rows are kept, an empty table gives an empty result, and other
    columns of docs are not carried along.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    marked = texts.withColumn("fingerprint", text_digest(F.col("text").cast("binary")))
    return (
        with_following(marked, ["text", "fingerprint"])
        .withColumn("edited_text", replaced_tail(F.col("text"), F.col("next_text")))
        .withColumn("edited_fingerprint", text_digest(F.col("edited_text").cast("binary")))
        .withColumn("near_edited", likeness("fingerprint", "edited_fingerprint"))
        .withColumn("near_next", likeness("fingerprint", "next_fingerprint"))
        .drop("next_text", "next_fingerprint")
    )
