"""Sales-funnel rollups of clean activity, and lead loads against dialling effort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfunnel.functions.dates import period_label
from callfunnel.functions.numbers import ratio
from callfunnel.functions.text import classify_product

FUNNEL = ("attempts", "contacts", "commitments", "amount")


def _funnel_sums():
    return [F.sum(c).cast("bigint").alias(c) for c in FUNNEL]


def funnel_monthly(activity: DataFrame) -> DataFrame:
    """Attempts, contacts, commitments and committed amount by period and campaign.

    Undated rows count: they still belong to their period.
    """
    return activity.groupBy("period", "campaign").agg(*_funnel_sums())


def funnel_daily(activity: DataFrame) -> DataFrame:
    """The funnel by calendar day and campaign; a day belongs to its own date even when the
    row's period names another month."""
    return (activity.filter(F.col("day").isNotNull())
            .groupBy("day", "campaign").agg(*_funnel_sums()))


def period_labels(funnel: DataFrame) -> DataFrame:
    """Each funnel period with its short Spanish label (202601 gives ``ENE-26``)."""
    return (funnel.select("period").distinct()
            .select("period", period_label(F.col("period")).alias("label")))


def loads_monthly(loads: DataFrame) -> DataFrame:
    """Lead records loaded per period, for periods above 0."""
    return (loads.filter(F.col("period") > 0)
            .groupBy("period").agg(F.sum("records").cast("bigint").alias("records")))


def loads_vs_attempts(loads_by_period: DataFrame, funnel: DataFrame) -> DataFrame:
    """Records loaded against attempts made over all campaigns, per loaded period."""
    attempts = funnel.groupBy("period").agg(F.sum("attempts").cast("bigint").alias("attempts"))
    return (loads_by_period.join(attempts, "period", "left")
            .select("period", "records",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def records_by_campaign(loads: DataFrame, campaigns=None) -> DataFrame:
    """Records loaded per period and campaign."""
    return (loads
            .withColumn("campaign", classify_product("product_id", campaigns))
            .filter(F.col("campaign").isNotNull() & (F.col("period") > 0))
            .groupBy("period", "campaign")
            .agg(F.sum("records").cast("bigint").alias("records")))


def loads_by_campaign(loads: DataFrame, funnel: DataFrame, campaigns=None) -> DataFrame:
    """Records loaded per period and campaign, with the campaign's attempts and attempts per
    loaded record (null when nothing was loaded)."""
    by_campaign = records_by_campaign(loads, campaigns)
    effort = funnel.select("period", "campaign", "attempts")
    joined = by_campaign.join(effort, ["period", "campaign"], "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    return joined.select("period", "campaign", "records", attempts.alias("attempts"),
                         ratio(attempts, F.col("records")).alias("attempts_per_record"))


def funnel_history(activity: DataFrame) -> DataFrame:
    """The monthly funnel as it was known after each date on which some of its rows arrived.

    ``activity`` is clean activity with the ``loaded_at`` of its source rows.  So a figure
    published earlier can be found again, and ``completeness`` tells how much of the attempts
    known today had arrived.  The running sums go over one row per date, not over activity.
    """
    arrivals = (activity.groupBy("period", "campaign", F.to_date("loaded_at").alias("known_on"))
                .agg(*_funnel_sums(), F.count(F.lit(1)).alias("arrived")))
    month = Window.partitionBy("period", "campaign")
    so_far = month.orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.sum(c).over(so_far) for c in FUNNEL}
    return arrivals.select(
        "period", "campaign", "known_on", *[known[c].cast("bigint").alias(c) for c in FUNNEL],
        "arrived", ratio(known["attempts"], F.sum("attempts").over(month)).alias("completeness"))


def lead_load_yield(loads: DataFrame, activity: DataFrame, campaigns=None) -> DataFrame:
    """What each batch of loaded leads brought until the product's next batch arrived.

    ``loads`` has the ``loaded_at`` of its source rows; a batch is all loads of one product on one
    date.  Activity counts for its product's latest batch, that of its own day included; undated
    activity and activity before the first batch count for none.  Both sides are summed by product
    and day first, so the running window goes over the calendar, however much activity there is.
    """
    batches = (loads.dropDuplicates(["load_id"])
               .withColumn("campaign", classify_product("product_id", campaigns))
               .filter(F.col("campaign").isNotNull())
               .groupBy("product_id", F.to_date("loaded_at").alias("day"), "campaign")
               .agg(F.count(F.lit(1)).alias("files"), F.sum("records").alias("records")))
    worked = (activity.filter(F.col("day").isNotNull())
              .groupBy("product_id", "day").agg(*_funnel_sums()))
    by_day = Window.partitionBy("product_id").orderBy("day")
    latest = F.last(F.when(F.col("files").isNotNull(), F.col("day")), ignorenulls=True)
    spans = (batches.join(worked, ["product_id", "day"], "full")
             .withColumn("loaded_on", latest.over(by_day))
             .filter(F.col("loaded_on").isNotNull())
             .groupBy("product_id", "loaded_on")
             .agg(*[F.max(c).alias(c) for c in ("campaign", "files", "records")],
                  *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FUNNEL]))
    next_on = F.lead("loaded_on").over(Window.partitionBy("product_id").orderBy("loaded_on"))
    return spans.select(
        "product_id", "loaded_on", "campaign", "files", "records", next_on.alias("next_on"), *FUNNEL,
        ratio(F.col("commitments"), F.col("records")).alias("commitments_per_record"))
