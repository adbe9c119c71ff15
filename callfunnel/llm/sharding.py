"""Dealing documents into shards of near equal bytes, in the order of a key.

A sample of keys, drawn in proportion to the size of their records, gives quantile boundaries.
They range-partition the records, and ranges that turn out overfull, such as that of a key which
many records share, are subdivided.  Sums over ranges and parts tell where in the whole table each
of them begins, so that every task can cut its own records into shards of equal length.

Only native Spark expressions run here, on rows that hold sizes and checksums instead of texts.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfunnel.llm.tables import stored, whole

RECORD_BYTES = 8  # what a record takes beside its text
DRAWS = 16  # sampled keys for each range, about


def splitters(records: DataFrame, ranges: int, total: int) -> list[Any]:
    """Fewer than ``ranges`` keys, in order, that part ``records`` into ranges of like size.

    A record is drawn with a chance in proportion to its ``size``; one larger than a draw stands for
    is always drawn, with its own weight.  The sample doesn't grow with the table.
    """
    draw = total / (ranges * DRAWS)
    chance = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = (records.where(F.col("key").isNotNull() & (chance < F.col("size") / draw))
              .groupBy("key").agg(F.sum(F.greatest("size", F.lit(draw))).alias("weight")))
    upto = F.sum("weight").over(Window.orderBy("key")) / F.sum("weight").over(Window.partitionBy())
    quantile = sample.select("key", F.floor(upto * ranges).alias("range"))
    bounds = quantile.groupBy("range").agg(F.min("key").alias("key")).where("range > 0")
    return [r.key for r in bounds.orderBy("key").collect()]


def range_of(key: Column, bounds: list[Any]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, found by halving; 0 for a null."""
    if not bounds:
        return F.lit(0)
    steps = [1 << n for n in reversed(range(len(bounds).bit_length()))]
    sorted_keys = F.array(*map(F.lit, bounds))
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.get(sorted_keys, at + step - 1) <= key, at + step).otherwise(at))


def _starts(parts: DataFrame) -> DataFrame:
    """Bytes and rows before every part of every range."""
    ranges = parts.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))

    def before(table: DataFrame, window: Window, name: str) -> DataFrame:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = (F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{name}_{c}")
                for c in ("bytes", "rows"))
        return table.select(*(c for c in ("range", "part") if c in table.columns), *sums)

    in_range = before(parts, Window.partitionBy("range").orderBy("part"), "part")
    return in_range.join(F.broadcast(before(ranges, Window.orderBy("range"), "range")), "range").select(
        "range", "part", (F.col("range_bytes") + F.col("part_bytes")).alias("bytes_before"),
        (F.col("range_rows") + F.col("part_rows")).alias("rows_before"))


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
          key_col: str | None = None, ranges_per_shard: int = 16, part_rows: int = 1_000_000
          ) -> DataFrame:
    """The shard (0 to ``shards`` - 1) of every document, and its place there.

    Shards follow the order of ``key_col``, by default the id, nulls first, and each has its share of
    the bytes to within one document at either end.  Only in ranges of more than ``part_rows`` records
    is the order given up.  A document's ``size`` is 8 bytes and its text in UTF-8, none if null.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which counts the rows of
    a shard from 0 without gaps.  Repeated rows are dealt like others, and an empty table gives no
    rows.
    """
    text = whole(text_col)
    records = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(key_col or id_col).alias("key"),
        (F.octet_length(text) + F.lit(RECORD_BYTES).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("row")))
    total = records.agg(F.sum("size")).first()[0] or 1
    ranged = records.withColumn("range", range_of(
        F.col("key"), splitters(records, shards * ranges_per_shard, total)))

    # The broadcast tables have a row for each range and for each further ``part_rows`` records.
    overfull = ranged.groupBy("range").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    dealt = ranged.join(F.broadcast(overfull), "range").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.col("parts"))).drop("parts")
    starts = _starts(dealt.groupBy("range", "part").agg(F.sum("size").alias("bytes"),
                                                        F.count("*").alias("rows")))
    in_order = Window.partitionBy("range", "part").orderBy("key", "row")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (dealt.withColumn("bytes", F.sum("size").over(upto))
              .withColumn("rows", F.row_number().over(in_order))
              .join(F.broadcast(starts), ["range", "part"])
              .withColumn("middle", 2 * (F.col("bytes_before") + F.col("bytes")) - F.col("size"))
              .withColumn("shard", F.floor(F.col("middle") / (2 * total) * shards).cast("int"))
              .withColumn("nth", F.col("rows_before") + F.col("rows")))
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
