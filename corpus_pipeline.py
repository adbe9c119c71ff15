"""From raw documents to packed training sequences.

Toxic documents go; of equal and of nearly equal texts one stays; passages that an earlier
document has are cut; what is left is packed.  Each stage takes (spark, docs, data folder) and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel.llm import exact_dedup, packing, passages, simhash, toxicity
from callfunnel.llm.queries import SEQUENCE_TOKENS, vocabulary
from callfunnel.llm.tables import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half, by a model of all labelled ones."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.scored(docs, model, name="_toxicity").where("_toxicity < 0.5").drop(
        "_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has.

    A text that loses nothing stays as it is.
    """
    cut = passages.without_repeats(docs.withColumn("_text", F.col("text")))
    changed = F.col("n_removed") > 0
    values = {c: F.col(f"document.`{c}`") for c in docs.columns if c != "text"}
    values["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("document._text"))
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(values["n_chars"])
    return cut.select(*(values[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each one's result is stored for the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
