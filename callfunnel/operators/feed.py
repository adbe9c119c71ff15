"""Time series as JSON records in ascending time order, ready for a page to read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.operators.ordering import preceding_total


def records(dataset: DataFrame, name: str, time: str) -> DataFrame:
    """Each row as a JSON object with every column, nulls included, and its time as text."""
    return dataset.select(F.lit(name).alias("dataset"), F.col(time).cast("string").alias("time"),
                          F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))


def time_ordered(datasets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The records of several datasets, given with their time columns, numbered from 1 by time.

    Positions come from range-partitioned counts, so a long series is dealt to many tasks.
    """
    rows = reduce(DataFrame.unionByName, [
        records(df, name, time) for name, (df, time) in datasets.items()])
    placed = preceding_total(rows, ["dataset"], [F.col("time").asc(), F.col("record").asc()])
    return placed.select("dataset", (F.col("before") + 1).alias("position"), "time", "record")
