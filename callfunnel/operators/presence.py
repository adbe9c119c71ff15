"""Distinct agents at work over any span of days, from a small table that is kept.

Counting an agent once in a span means counting one of their working days in it, the last.  A
working day is an agent's last up to every date before their next one.  So it is enough to know, for
each day, how many agents worked then and next on which other day.  That table grows with the
calendar, not with agents or activity, and answers every span exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel import params


def campaign_set(names: Iterable[str], campaigns: Iterable[str] = params.CAMPAIGN_PRODUCTS) -> int:
    """The number that stands for a set of campaigns in ``working_days``: one bit for each."""
    places = {name: 1 << n for n, name in enumerate(campaigns)}
    return sum(places[name] for name in set(names))


def working_days(activity: DataFrame, campaigns: Iterable[str] = params.CAMPAIGN_PRODUCTS
                 ) -> DataFrame:
    """``campaigns`` (a set of them), ``day``, ``next_day`` and ``agents``: how many worked for any
    of these campaigns on that day and next on the other, null if never again.

    There is an entry for every set, of which few campaigns make few.  An agent's days are gathered
    in one row, whose length is bounded by the calendar, the automatic dialler's included.
    """
    names = list(campaigns)
    bit = F.coalesce(*[F.when(F.col("campaign") == name, F.lit(1 << n))
                       for n, name in enumerate(names)])
    worked = (activity.filter(F.col("day").isNotNull()).groupBy("agent")
              .agg(F.collect_set(F.struct("day", bit.alias("campaign"))).alias("worked")))
    sets = F.sequence(F.lit(1), F.lit((1 << len(names)) - 1))
    days = F.array_sort(F.array_distinct(F.transform(
        F.filter("worked", lambda x: x["campaign"].bitwiseAND(F.col("campaigns")) != 0),
        lambda x: x["day"])))
    steps = F.transform("days", lambda day, n: F.struct(
        day.alias("day"), F.get("days", n + 1).alias("next_day")))
    return (worked.withColumn("campaigns", F.explode(sets)).select("campaigns", days.alias("days"))
            .select("campaigns", F.inline(steps))
            .groupBy("campaigns", "day", "next_day").agg(F.count(F.lit(1)).alias("agents")))


def agents_at_work(kept: DataFrame, spans: Iterable[int], sets: Mapping[str, int]) -> DataFrame:
    """Distinct agents in the ``span`` days up to each working day, for each of the named ``sets``.

    ``kept`` is a table of ``working_days``.  Days on which nobody worked, and sets that nobody worked
    for during a span, have no row.
    """
    day = kept.select("day").distinct()
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("campaign"), F.lit(number).alias("set"))
                                for name, number in sets.items()]))
    last = F.least(F.date_add("day", F.col("span") - 1), F.date_sub("next_day", 1))
    return (kept.filter(F.col("campaigns").isin(*set(sets.values())))
            .withColumn("span", F.explode(F.array(*map(F.lit, spans))))
            .select("campaigns", "span", "agents", F.explode(F.sequence("day", last)).alias("day"))
            .groupBy("day", "span", "campaigns").agg(F.sum("agents").alias("agents"))
            .join(day, "day", "left_semi")
            .select("day", "span", "campaigns", "agents", asked.alias("asked"))
            .filter(F.col("asked.set") == F.col("campaigns"))
            .select("day", "span", F.col("asked.campaign").alias("campaign"), "agents"))
