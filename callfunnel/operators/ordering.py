"""Exact positions and running totals within groups, without gathering a group into one task.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to one task, so one hot
group (a campaign with a third of all agents, a shift value shared by millions of rows) would
run on a single core.  Here the rows are range-partitioned on (group, key), which splits a hot
group across many partitions by sampled key bounds; each partition computes local running
totals, and the totals of the earlier partitions of the same group are added as an offset.  The
offset table has at most one row per partition and group, so it stays small.

The range-partitioned rows are checkpointed before they are read twice: the partition a row
lands in depends on sampled bounds, and the checkpoint fixes it, so a recomputation after a
lost executor cannot move rows between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure checkpoints go to the shared folder named by ``spark.checkpoint.dir``."""
    from callfunnel.session import shared_dir

    shared_dir(spark)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def preceding_total(df: DataFrame, group_cols: list[str], order: list[Column],
                    weight: str | None = None, out: str = "before") -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row when None) of the rows of the same group that
    come strictly before each row in ``order``.

    ``order`` must be a total order within a group (no two rows of a group with equal keys), as
    positions of tied rows would otherwise be arbitrary.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    keys = [F.col(g) for g in group_cols] + list(order)
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(_partitions(spark), *keys)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    by_part = ["_part", *group_cols]
    local = Window.partitionBy(*by_part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    totals = ranged.groupBy(*by_part).agg(F.sum("_w").alias("_part_total"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by_part, F.coalesce(F.sum("_part_total").over(earlier),
                                                 F.lit(0)).alias("_offset"))
    return (with_local.join(offsets, by_part, "inner")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_w", "_part", "_local", "_offset"))


def rank_within(df: DataFrame, group_cols: list[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``out``: the ascending rank of ``value`` in its group, ties sharing the lowest rank
    (1 plus the number of rows with a smaller value).  Null values get a null rank."""
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n")))
    ranked = preceding_total(counts, group_cols, [F.col(value).asc()], weight="_n",
                             out="_before")
    ranks = ranked.select(*group_cols, value, (F.col("_before") + 1).alias(out))
    return df.join(ranks, [*group_cols, value], "left")


def value_counts(values: DataFrame, value: str) -> DataFrame:
    """Rows per distinct ``value`` (column ``_n``), partially aggregated in every map task and
    checkpointed, so later passes read the counts rather than the rows."""
    return freeze(values.groupBy(value).agg(F.count(F.lit(1)).alias("_n")))


def order_statistics(counts: DataFrame, value: str, ranks: DataFrame) -> DataFrame:
    """The values at the 0-based ranks listed in ``ranks`` (column ``k``) of the ascending order
    of the counted values, as ``(k, value)``; ``counts`` comes from ``value_counts``.

    Running counts over the distinct values locate each rank.  ``ranks`` holds a handful of
    rows, so it is broadcast against the distinct values.
    """
    cum = preceding_total(counts, [], [F.col(value).asc()], weight="_n", out="_before")
    return (F.broadcast(ranks).join(cum, (F.col("k") >= F.col("_before"))
                                    & (F.col("k") < F.col("_before") + F.col("_n")), "inner")
            .select("k", F.col(value).alias("value")))
