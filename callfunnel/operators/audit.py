"""Source rows that cleaning would lose, multiply or turn into zeros, with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import parse_day, service_month
from callfunnel.functions.numbers import PLAIN_DECIMAL
from callfunnel.functions.text import strip_space
from callfunnel.operators.ordering import freeze
from callfunnel.operators.rates import payload_rate

REPEATABLE = ("agent_activity", "agent_commissions", "client_ledger")
MAX_BROADCAST_HASHES = 2_000_000  # 16 bytes each


def _no_agent() -> Column:
    return F.coalesce(strip_space(F.col("agent_code")), F.lit("")) == ""


def _not_plain(column: str) -> Column:
    return ~F.coalesce(strip_space(F.col(column)).rlike(PLAIN_DECIMAL), F.lit(False))


def _checks() -> dict[str, dict[str, Column]]:
    """Per source, what is wrong with a row when a condition over its columns holds."""
    rate = payload_rate()
    numbers = [_not_plain(c) for c in ("attempts", "contacts", "commitments", "amount")]
    return {
        "agent_activity": {
            "bad_day": parse_day(F.col("day")).isNull(), "no_agent": _no_agent(),
            "bad_number": reduce(Column.__or__, numbers), "no_work_order": F.col("_ordered").isNull()},
        "agent_commissions": {
            "no_agent": _no_agent(),
            "no_figure": F.col("units").isNull() | F.col("amount").isNull()},
        "lead_loads": {"bad_period": F.coalesce(F.col("period"), F.lit(0)) <= 0,
                       "no_figure": F.col("records").isNull()},
        "client_ledger": {"no_day": F.col("day").isNull()},
        "billing_lines": {
            "no_month": service_month(F.col("service_month"), F.col("service_year")).isNull(),
            "no_figure": F.col("provisioned").isNull()},
        "quality_reviews": {"no_time": F.col("handled_at").isNull(),
                            "no_figure": F.col("score").isNull()},
        "rate_responses": {
            "no_figure": rate.isNull(),
            "implausible": (F.col("feed") == "primary")
            & ~((rate > params.RATE_MIN) & (rate < params.RATE_MAX))},
        "product_groups": {"repeated_product": F.col("_nth") > 1},
    }


def _record(columns: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"})


def repeated_rows(source: DataFrame, max_broadcast: int = MAX_BROADCAST_HASHES) -> DataFrame:
    """Rows of ``source`` that are there more than once, each once, with their number in ``_rows``.

    Hashes are counted first, so tasks keep a few bytes for each row instead of whole rows.  Only
    rows whose hash comes up again are compared in full, so equal hashes of different rows do no harm.
    """
    columns = [F.col(f"`{c}`") for c in source.columns]
    hashed = source.withColumn("_hash", F.xxhash64(*columns))
    again = freeze(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
                   .filter(F.col("_rows") > 1).select("_hash"))
    few = again.count() <= max_broadcast
    again = F.broadcast(again) if few else again.hint("shuffle_hash")
    return (hashed.join(again, "_hash", "left_semi").groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1))


def failing_rows(tables) -> DataFrame:
    """Every failing row of the source ``tables`` as JSON, once for each reason.

    ``copies`` is 1, or for ``repeated`` rows how many there are beyond the first; those are
    counted before they are dealt out, so a row sent a million times stays one row.
    """
    parts = []
    for name, reasons in _checks().items():
        source = getattr(tables, name)
        columns = source.columns
        if name == "agent_activity":
            ordered = tables.product_work_orders.select("product_id").distinct()
            source = source.join(ordered.withColumn("_ordered", F.lit(True)), "product_id", "left")
        if name == "product_groups":
            same = Window.partitionBy("product_id").orderBy("product_name", "product_group")
            source = source.withColumn("_nth", F.row_number().over(same))
        found = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in reasons.items()]))
        failing = source.withColumn("_reasons", found).filter(F.size("_reasons") > 0)
        parts.append(failing.select(
            F.lit(name).alias("source"), F.explode("_reasons").alias("reason"),
            F.lit(1).cast("bigint").alias("copies"), _record(columns).alias("record")))
        if name in REPEATABLE:
            parts.append(repeated_rows(getattr(tables, name)).select(
                F.lit(name).alias("source"), F.lit("repeated").alias("reason"),
                (F.col("_rows") - 1).alias("copies"), _record(columns).alias("record")))
    return reduce(DataFrame.unionByName, parts)


def source_audit(tables, failing: DataFrame) -> DataFrame:
    """Failing and total rows of every source and reason, 0 where none fails.

    ``failing`` holds the result of ``failing_rows``, best as written to a table.
    """
    totals = []
    for name, reasons in _checks().items():
        listed = [*reasons, *(["repeated"] if name in REPEATABLE else [])]
        totals.append(getattr(tables, name).agg(F.count(F.lit(1)).alias("total")).select(
            F.lit(name).alias("source"),
            F.explode(F.array(*[F.lit(r) for r in listed])).alias("reason"), "total"))
    failed = failing.groupBy("source", "reason").agg(F.sum("copies").alias("failed"))
    return reduce(DataFrame.unionByName, totals).join(failed, ["source", "reason"], "left").select(
        "source", "reason", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"), "total")
