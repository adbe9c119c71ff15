"""The bank's own daily ledger: window, monthly rollup, daily listing and product mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import window_start
from callfunnel.functions.numbers import truncate

# Roles reported on the dashboard (the TSYS count is only priced).
REPORTED_ROLES = tuple(r for r in params.LEDGER_ROLES if r != "tsys")


def ledger_window(ledger: DataFrame, as_of=None) -> DataFrame:
    """Conformed ledger rows on or after the first day of the month twelve months back."""
    return ledger.filter(F.col("day") >= F.lit(window_start(as_of)))


def _attach_rate(seg_o, av_o):
    """Insurance operations per 100 cash advances, one decimal, half to even; 0.0 without
    advances."""
    return F.when(av_o != 0, F.bround(seg_o * 100.0 / av_o, 1)).otherwise(
        F.lit(0.0))


def ledger_monthly(ledger: DataFrame) -> DataFrame:
    """Per month: distinct dates reported, role sums truncated after summing, attach rate."""
    sums = [F.sum(r).alias(r) for r in REPORTED_ROLES]
    monthly = ledger.groupBy("month").agg(F.countDistinct("day").alias("days"), *sums)
    return monthly.select(
        "month", F.col("days").cast("bigint").alias("days"),
        *[truncate(F.col(r)).alias(r) for r in REPORTED_ROLES]
    ).withColumn("attach_rate", _attach_rate(F.col("seg_o"), F.col("av_o")))


def ledger_daily(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its measures truncated per row and its attach rate."""
    return ledger.select(
        "day", "month", "office_code",
        *[truncate(F.col(r)).alias(r) for r in REPORTED_ROLES]
    ).withColumn("attach_rate", _attach_rate(F.col("seg_o"), F.col("av_o")))


def product_mix(monthly: DataFrame, products=params.MIX_PRODUCTS) -> DataFrame:
    """Each product's share of the month's reported operations (null when the month has none)."""
    total = sum((F.col(r) for _, r in products), F.lit(0))
    with_total = monthly.withColumn("_total", total)
    entries = F.array(*[F.struct(F.lit(p).alias("product"), F.col(r).alias("operations"))
                        for p, r in products])
    return (with_total.select("month", "_total", F.inline(entries))
            .select("month", "product", F.col("operations").cast("bigint").alias("operations"),
                    F.when(F.col("_total") != 0,
                           F.col("operations") / F.col("_total")).alias("share")))


def ledger_latest(ledger: DataFrame, binding: dict[str, str | None] | None = None) -> DataFrame:
    """One row per ledger day and office: the latest report, with the number of reports.

    The bank re-sends rows and sends corrections with a later report time, and both stay in
    its table; summing them double counts.  The latest report wins (ties between different
    rows go to the larger figures, in role order); re-sent exact copies collapse.  The choice
    is a ``max`` over a struct, a partial aggregate, so an office sending most rows costs no
    more than any other.
    """
    from callfunnel.functions.numbers import zero_if_missing
    from callfunnel.operators.conform import bind_ledger_columns

    binding = bind_ledger_columns(ledger.columns) if binding is None else binding
    raw = [(F.col(f"`{binding[r]}`").cast("double") if binding.get(r) else F.lit(None)
            .cast("double")).alias(r) for r in params.LEDGER_ROLES]
    latest = (ledger.filter(F.col("day").isNotNull())
              .groupBy(F.to_date("day").alias("day"), "office_code")
              .agg(F.max(F.struct(F.col("reported_at"), *raw)).alias("_latest"),
                   F.count(F.lit(1)).alias("reports")))
    return latest.select("day", "office_code", F.col("_latest.reported_at").alias("reported_at"),
                         *[zero_if_missing(F.col(f"_latest.{r}")).alias(r)
                           for r in params.LEDGER_ROLES],
                         F.col("reports").cast("bigint"))
