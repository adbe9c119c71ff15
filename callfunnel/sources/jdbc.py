"""Database extracts over JDBC.

An extract is read in parallel partitions over a numeric or time column, so no single connection
pulls the whole table.  Spark resolves a JDBC schema when the reader is
loaded, which is when connection and permission errors surface; those mark the source as
unavailable.  Errors during the later scan are real failures and are not hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None,
              fetch_size: int = 10000) -> DataFrame | None:
    """Read ``table`` (a table name or a parenthesised subquery with an alias) over JDBC.

    With a ``partition_column`` the read is split into ``num_partitions`` range queries
    between the bounds; bounds only shape the split, rows outside them are still read.
    A column without values
    leaves one partition.  Returns None when the source cannot be resolved.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = jdbc_bounds(spark, url, table, partition_column, properties)
            lower_bound, upper_bound = bounds or (None, None)
    if partition_column and lower_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    try:
        return reader.load()
    except Exception:
        return None


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str] | None = None) -> tuple[str, str] | None:
    """Minimum and maximum of ``column`` computed by the database (one row comes back)."""
    query = f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table} src) bounds'
    df = jdbc_scan(spark, url, query, properties=properties)
    row = df.first() if df is not None else None
    return None if row is None or row[0] is None else (str(row[0]), str(row[1]))
