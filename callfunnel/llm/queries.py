"""Corpus queries over a data folder: each applies one operator to a whole table.

Texts, ids and spans are returned as digests and counts, which are enough to compare two runs.
Vocabulary files are taken from ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel.llm import (bpe, exact_dedup, infilling, language_model, main_text, packing,
                            passages, sharding, simhash, token_counts, top_k)
from callfunnel.llm import toxicity as tox
from callfunnel.llm.tables import table

SEQUENCE_TOKENS = 2048
LONG_TOKENS = 512


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; one in five labels, chosen by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = tox.fit(docs, table(spark, sf_dir, "labels").where(~held_out))
    return tox.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return top_k.top_k(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens long."""
    counts = token_counts.token_counts(table(spark, sf_dir, "documents"),
                                       vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_TOKENS)


def fluency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How usual the word pairs of every document are in the whole corpus."""
    return language_model.backoff_scores(table(spark, sf_dir, "documents"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return passages.without_repeats(table(spark, sf_dir, "documents")).select(
        "document.doc_id", "n_words", "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.copies(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"),
                        SEQUENCE_TOKENS)


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    encoded = bpe.encode_and_decode(table(spark, sf_dir, "documents"),
                                    vocabulary("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in 24 shards of near equal bytes, in the order of ids."""
    return sharding.shard(table(spark, sf_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def infilled_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document with its middle last, and of the text rebuilt from that."""
    filled = infilling.fill_in_middle(table(spark, sf_dir, "documents"))
    return filled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
