"""Call-quality scores: means by cycle, campaign and agent, and agent ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.operators.ordering import freeze, preceding_total


def mean_score(score="score"):
    """Mean of decimal scores rounded half to even to four decimals, null without scores.

    The mean is divided in decimal arithmetic, so a mean lying exactly half-way (69.58625) is
    rounded as a decimal, not as its nearest binary double.
    """
    return F.bround(F.try_divide(F.sum(score), F.count(score)), 4).cast("double")


def _scores():
    return [mean_score().alias("mean_score"), F.count("score").cast("bigint").alias("scored")]


def quality_by_cycle(quality: DataFrame) -> DataFrame:
    """Mean score and scored calls by period, evaluation cycle and campaign (null cycles left
    out; unscored calls do not count)."""
    return (quality.filter(F.col("cycle").isNotNull())
            .groupBy("period", "cycle", "campaign").agg(*_scores()))


def quality_by_campaign(quality: DataFrame) -> DataFrame:
    """Mean score and scored calls by period and campaign, whatever the cycle."""
    return quality.groupBy("period", "campaign").agg(*_scores())


def quality_by_agent(quality: DataFrame) -> DataFrame:
    """Mean score and scored calls by agent login exactly as stored, period and campaign."""
    return quality.groupBy("agent", "period", "campaign").agg(*_scores())


# Each level of the summary with what it groups by, from one cycle or agent up to all calls.
LEVELS = {"cycle": ("period", "cycle", "campaign"), "agent": ("agent", "period", "campaign"),
          "campaign": ("period", "campaign"), "period": ("period",), "total": ()}


def quality_levels(quality: DataFrame) -> DataFrame:
    """Mean score and scored calls at every one of ``LEVELS``, in one pass over the calls.

    A column that a level doesn't group by is null.  Calls without a cycle are left out of the
    cycle level only, so the other levels don't add up from it.
    """
    columns = ("period", "cycle", "campaign", "agent")
    apart = {name: F.lit(True) for name in LEVELS}
    for name, keys in LEVELS.items():
        for c in columns:
            apart[name] &= F.grouping(c) == int(c not in keys)
    level = F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in apart.items()])
    grouped = quality.groupingSets([[F.col(c) for c in keys] for keys in LEVELS.values()],
                                   *[F.col(c) for c in columns])
    return (grouped.agg(level.alias("level"), *_scores())
            .filter((F.col("level") != "cycle") | F.col("cycle").isNotNull())
            .select("level", *columns, "mean_score", "scored"))


def quality_ranking(by_agent: DataFrame) -> DataFrame:
    """Dense rank of agents' mean scores within each period and campaign, highest first.

    The rank of a mean is one plus the number of distinct higher means in its group.  Rows are
    checkpointed once, and running counts over the distinct means come from range partitions, so
    a large group is not gathered into one task.
    """
    group = ["period", "campaign"]
    scored = freeze(by_agent.filter(F.col("mean_score").isNotNull()))
    means = scored.select(*group, "mean_score").distinct()
    ranked = preceding_total(means, group, [F.col("mean_score").desc()], out="_higher")
    ranks = ranked.select(*group, "mean_score", (F.col("_higher") + 1).cast("int").alias("rank"))
    return (scored.join(ranks, [*group, "mean_score"], "inner")
            .select("period", "campaign", "agent", "mean_score", "scored", "rank"))
