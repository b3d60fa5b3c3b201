"""Corpus jobs: each takes (spark, folder of tables) and returns its result over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import (
    collocations, digests, divergence, line_rules, mixing, packing, secret_models, sharding, simhash, stable_hashing, token_trees, window_model, wrappers,
)
from paylake.llm.tables import read_table, whole_text


def tokenizer(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words follow from the words around them."""
    return window_model.score_corpus(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt into eight shards of nearly the same number of bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.crc32(whole_text().cast("binary")).alias("text_crc32"))
    return sharding.shard_documents(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_digests(spark: SparkSession, root: str) -> DataFrame:
    """A digest of every text and of its edited version, with how alike they are."""
    found = digests.digest_documents(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096 tokens."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the line rules keep it."""
    judged = line_rules.judge_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"verdict.{name}" for name in names))


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked, recounted only around the masks."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_trees.count_tokens(docs, ranks).withColumn("edits", token_trees.masking_edits(F.col("text")))
    before = counted.withColumns(
        {"tokens_before": F.col("n_tokens"), "n_edits": F.size("edits"), "n_chars": F.length(whole_text()).cast("long")}
    )
    after = token_trees.apply_edits(before, ranks)
    return after.select("doc_id", "n_chars", "tokens_before", "n_edits", F.col("n_tokens").alias("tokens_after"), "encoded_chars")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_models.find_secrets(docs, secret_models.train(secret_models.labelled_samples(docs)))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [_count(kind).alias(f"n_{kind}") for kind, *_ in secret_models.PATTERNS]
    digest = F.sha2(_listed(known).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = wrappers.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources with target weights takes."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and the group it belongs to."""
    return stable_hashing.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of each language whose words stand together far more often than chance."""
    return collocations.collocations(read_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words, from one another and from the language."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
