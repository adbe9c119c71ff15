"""Shared steps of the corpus operators: whole texts, settled results, worker batches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel.session import shared_dir, ship_package


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of every row; a null text is an empty one, other columns go."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), whole(text_col).alias("text"))


def whole(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def settled(df: DataFrame) -> DataFrame:
    """The result computed once into the cluster's shared checkpoint folder.

    Later steps read these files, so a lost executor costs no recomputation, and results that
    depend on how rows were dealt to tasks stay the same.  Spark removes the files with the
    DataFrame when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The result written to the shared folder as Parquet.

    Unlike after a checkpoint, the planner knows its size, and broadcasts it in a join only if
    it is small.
    """
    path = f"{shared_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
