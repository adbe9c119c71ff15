"""Agent performance: sales, allocation of sales over dialled campaigns, workforce and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.operators.ordering import (
    freeze, order_statistics, preceding_total, rank_within, value_counts,
)

SALES_COLUMNS = ("agent", "period", "campaign", "attempts", "contacts", "units", "amount")


def agent_sales(commissions: DataFrame) -> DataFrame:
    """Commission units and amount per agent, period and canonical campaign."""
    return (commissions.groupBy("agent", "period", "campaign")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("amount").cast("bigint").alias("amount")))


def agent_campaign_activity(activity: DataFrame) -> DataFrame:
    """Attempts and contacts per agent, period and campaign."""
    return (activity.groupBy("agent", "period", "campaign")
            .agg(F.sum("attempts").cast("bigint").alias("attempts"),
                 F.sum("contacts").cast("bigint").alias("contacts")))


def sales_allocation(effort: DataFrame, sales: DataFrame) -> DataFrame:
    """Split each agent's monthly sales over the campaigns they dialled, by share of attempts.

    The sale's own campaign label is ignored: commissions are booked under loose labels, while
    the dialler knows what the agent actually worked.  Each share is rounded half to even on
    its own, so totals may drift by half a unit per row.  Effort rows are gathered per agent
    and period (at most one per campaign) and joined once to that agent-period's sales totals.
    """
    gathered = (effort.groupBy("agent", "period")
                .agg(F.collect_list(F.struct("campaign", "attempts", "contacts")).alias("_eff"),
                     F.sum("attempts").alias("_t")))
    totals = (sales.groupBy("agent", "period")
              .agg(F.sum("units").alias("_u"), F.sum("amount").alias("_a")))
    joined = gathered.join(totals, ["agent", "period"], "left")
    return joined.select("agent", "period",
                         F.inline(F.transform("_eff", _allocated_row))).select(*SALES_COLUMNS)


def _allocated_row(x):
    """One allocated campaign row of an agent-period with attempts total ``_t`` and sales
    totals ``_u`` and ``_a`` (0 without sales or attempts)."""
    ok = (F.col("_t") != 0) & F.col("_u").isNotNull()
    share = x["attempts"].cast("double") / F.col("_t").cast("double")
    return F.struct(
        x["campaign"].alias("campaign"), x["attempts"].alias("attempts"),
        x["contacts"].alias("contacts"),
        F.when(ok, F.bround(F.col("_u").cast("double") * share, 0)).otherwise(0)
        .cast("bigint").alias("units"),
        F.when(ok, F.bround(F.col("_a").cast("double") * share, 0)).otherwise(0)
        .cast("bigint").alias("amount"))


def orphan_sales(sales: DataFrame, effort: DataFrame, generic=params.GENERIC_CARD) -> DataFrame:
    """Sales of agent-periods without any dialling row, kept under their own campaign.

    The generic card label cannot be placed under one campaign, so those rows are dropped.
    """
    worked = effort.select("agent", "period")
    return (sales.join(worked, ["agent", "period"], "left_anti")
            .filter(F.col("campaign") != generic)
            .select("agent", "period", "campaign",
                    F.lit(0).cast("bigint").alias("attempts"),
                    F.lit(0).cast("bigint").alias("contacts"), "units", "amount"))


def agent_monthly(allocated: DataFrame, orphans: DataFrame) -> DataFrame:
    """Allocated sales rows followed by orphan rows; they never share an agent and period."""
    return allocated.select(*SALES_COLUMNS).unionByName(orphans.select(*SALES_COLUMNS))


def agent_monthly_fused(effort: DataFrame, commissions: DataFrame,
                        generic=params.GENERIC_CARD) -> DataFrame:
    """``agent_monthly`` in one pass over each source: the same rows as allocated sales plus
    orphan sales.

    Effort per agent, period and campaign and sales per agent, period and campaign are each
    gathered per agent and period (at most one entry per campaign, so the lists are bounded by
    the campaign list) and joined once with a full outer join on co-partitioned keys.  An
    agent-period with effort yields its allocated campaign rows; one without yields its sales
    under their own campaigns, generic card sales left out.
    """
    sales = agent_sales(commissions)
    e = (effort.groupBy("agent", "period")
         .agg(F.collect_list(F.struct("campaign", "attempts", "contacts")).alias("_eff"),
              F.sum("attempts").alias("_t")))
    s = (sales.groupBy("agent", "period")
         .agg(F.collect_list(F.struct("campaign", "units", "amount")).alias("_sal"),
              F.sum("units").alias("_u"), F.sum("amount").alias("_a")))
    j = e.join(s, ["agent", "period"], "full_outer")

    def orphan(x):
        return F.struct(x["campaign"].alias("campaign"), F.lit(0).cast("bigint").alias("attempts"),
                        F.lit(0).cast("bigint").alias("contacts"), x["units"].alias("units"),
                        x["amount"].alias("amount"))

    rows = F.when(F.col("_eff").isNotNull(), F.transform("_eff", _allocated_row)).otherwise(
        F.transform(F.filter("_sal", lambda x: x["campaign"] != generic), orphan))
    return j.select("agent", "period", F.inline(rows)).select(*SALES_COLUMNS)


def top_agents(commissions: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` agents with the highest commission amount (ties by agent), with their rank."""
    per_agent = (commissions.groupBy("agent")
                 .agg(F.sum("units").cast("bigint").alias("units"),
                      F.sum("amount").cast("bigint").alias("amount")))
    top = per_agent.orderBy(F.desc("amount"), F.asc("agent")).limit(k)
    ranked = Window.orderBy(F.desc("amount"), F.asc("agent"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"),
                      "agent", "units", "amount")


def top_agents_enriched(top: DataFrame, activity: DataFrame) -> DataFrame:
    """Top agents with their attempts, contacts and contact rate over the whole window.

    ``top`` has at most ``k`` rows by construction, so it is broadcast to keep only those
    agents' activity before aggregating.
    """
    agents = F.broadcast(top.select("agent"))
    effort = (activity.join(agents, "agent", "left_semi").groupBy("agent")
              .agg(F.sum("attempts").alias("attempts"), F.sum("contacts").alias("contacts")))
    joined = top.join(effort, "agent", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    contacts = F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint")
    rate = F.when(attempts > 0, F.bround(contacts * 100.0 / attempts, 1)) \
        .otherwise(F.lit(0.0))
    return joined.select("rank", "agent", "units", "amount", attempts.alias("attempts"),
                         contacts.alias("contacts"), rate.alias("contact_rate"))


def headcount_daily(activity: DataFrame) -> DataFrame:
    """Exact distinct agents per period and day (the dialler and null logins count)."""
    return (activity.filter(F.col("day").isNotNull())
            .groupBy("period", "day")
            .agg(F.countDistinct("agent").cast("bigint").alias("agents")))


def headcount_daily_approx(activity: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct agents per period and day from mergeable HLL sketches.

    Each task sketches its rows and only sketches cross the shuffle, so no (day, agent) pair
    is ever shuffled.  With ``lg_k`` 14 the relative standard error is under 1%, and a day
    with few agents is counted exactly.
    """
    return (activity.filter(F.col("day").isNotNull())
            .groupBy("period", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("agent", lg_k)).cast("double")
                 .alias("agents")))


def headcount_monthly(daily: DataFrame) -> DataFrame:
    """Mean and peak daily headcount per period, and the days observed."""
    return (daily.groupBy("period")
            .agg(F.bround(F.avg("agents"), 1).alias("avg_agents"),
                 F.max("agents").cast("bigint").alias("max_agents"),
                 F.countDistinct("day").cast("bigint").alias("days")))


def _divisor(p95):
    return (F.when(p95 > params.SHIFT_MS_THRESHOLD, F.lit(3600000.0))
            .when(p95 > params.SHIFT_S_THRESHOLD, F.lit(3600.0))
            .otherwise(F.lit(1.0)))


def shift_hours(activity: DataFrame, percentile: float = params.SHIFT_PERCENTILE) -> DataFrame:
    """Unit of the shift column inferred from the exact 95th percentile of positive values.

    Above 10,000 the column is read as milliseconds, above 100 as seconds, otherwise hours; one
    unit applies to the whole column.
    """
    counts = value_counts(activity.select("shift").filter(F.col("shift") > 0), "shift")
    return shift_hours_from_counts(counts, percentile)


def shift_hours_from_counts(counts: DataFrame,
                            percentile: float = params.SHIFT_PERCENTILE) -> DataFrame:
    """``shift_hours`` from positive shift values counted per distinct value (``value_counts``).

    The percentile interpolates linearly between the two order statistics around rank
    ``0.95 * (n - 1)``; they are found from running counts of distinct values, so no task ever
    holds all values.
    """
    h = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).select(
        ((F.col("n") - 1) * F.lit(percentile)).alias("h"), "n")
    ranks = (h.filter(F.col("n") > 0)
             .select("h", F.explode(F.array(F.floor("h").cast("bigint"),
                                            F.ceil("h").cast("bigint"))).alias("k")))
    stats = order_statistics(counts, "shift", ranks.select("k"))
    lo_hi = (ranks.join(stats, "k", "left").groupBy("h")
             .agg(F.min_by("value", "k").alias("lo"), F.max_by("value", "k").alias("hi")))
    p95 = (F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo")))
    value = h.join(lo_hi, "h", "left").select(p95.cast("double").alias("p95"))
    return value.select("p95", _divisor(F.col("p95")).alias("divisor"))


def shift_hours_approx(activity: DataFrame, percentile: float = params.SHIFT_PERCENTILE,
                       accuracy: int = 10000) -> DataFrame:
    """Shift unit from an approximate 95th percentile (rank error at most 1/``accuracy``)."""
    p95 = F.percentile_approx(F.col("shift"), percentile, accuracy)
    return (activity.filter(F.col("shift") > 0).agg(p95.cast("double").alias("p95"))
            .select("p95", _divisor(F.col("p95")).alias("divisor")))


def agent_time(activity: DataFrame, unit: DataFrame) -> DataFrame:
    """Per agent and period: talk and available seconds, mean handle time, shift hours in the
    inferred unit, attempts and distinct days worked.  ``unit`` is the one-row shift unit.
    ``activity`` is clean rows or their daily fact (with ``rows``, which weights the mean).

    Times are summed as decimals, so a half-way value such as a mean of 325.65 is rounded
    half to even as written rather than through an accumulated binary sum.
    """
    dec = "decimal(28,6)"
    rows = F.sum("rows") if "rows" in activity.columns else F.count(F.lit(1))
    per_agent = (activity.groupBy("agent", "period")
                 .agg(F.sum(F.col("talk").cast(dec)).alias("talk"),
                      F.sum(F.col("available").cast(dec)).alias("available"),
                      F.try_divide(F.sum(F.col("aht").cast(dec)), rows).alias("aht"),
                      F.sum(F.col("shift").cast(dec)).alias("shift"),
                      F.sum("attempts").cast("bigint").alias("attempts"),
                      F.countDistinct("day").cast("bigint").alias("days")))
    divisor = F.broadcast(unit.select(F.col("divisor").cast("decimal(10,0)").alias("divisor")))
    return per_agent.crossJoin(divisor).select(
        "agent", "period",
        F.bround("talk", 2).cast("double").alias("talk"),
        F.bround("available", 2).cast("double").alias("available"),
        F.bround("aht", 1).cast("double").alias("aht"),
        F.bround(F.try_divide(F.col("shift"), F.col("divisor")), 1).cast("double")
        .alias("shift_hours"),
        "attempts", "days")


def agent_productivity(times: DataFrame) -> DataFrame:
    """Occupancy (talk seconds over shift seconds), attempts per shift hour and per day."""
    def per(num, den):
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))
    occupancy = F.when(F.col("shift_hours") != 0,
                       F.col("talk") / (F.col("shift_hours") * 3600.0))
    return times.select("agent", "period", occupancy.alias("occupancy"),
                        per("attempts", "shift_hours").alias("attempts_per_hour"),
                        per("attempts", "days").alias("attempts_per_day"))


def _rank_metric():
    """Units rank card campaigns, amount ranks the others."""
    return F.when(F.col("campaign").isin(*params.CARD_CAMPAIGNS), F.col("units")) \
        .otherwise(F.col("amount"))


def top_agents_by_campaign(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best agents of each period and campaign: cards on units, others on amount.

    The row-number filter is planned as a group limit, applied inside each map task before
    the shuffle, so at most ``k`` rows per group and task cross it.
    """
    order = Window.partitionBy("period", "campaign").orderBy(_rank_metric().desc(),
                                                              F.col("agent").asc())
    return (monthly.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("period", "campaign", F.col("rank").cast("int"), "agent", "units",
                    "amount", "attempts", "contacts"))


def agent_quartiles(monthly: DataFrame) -> DataFrame:
    """Performance quartile of each agent per period and campaign, quartile 1 being best.

    The score is the percent rank of units for card campaigns and the mean of the percent
    ranks of units and amount otherwise; quartiles split the agents ordered by score (ties by
    agent) into four groups whose sizes differ by at most one.  The agent rows are
    checkpointed once; ranks and positions come from range-partitioned running counts, so a
    campaign with most of the agents is still dealt to many tasks.
    """
    group = ["period", "campaign"]
    rows = freeze(monthly.select("period", "campaign", "agent", "units", "amount"))
    cards = F.col("campaign").isin(*params.CARD_CAMPAIGNS)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(rank_within(rows, group, "units", "_ru"), group, "amount", "_ra")
    ranked = ranked.join(sizes, group, "inner")

    def pct(r):
        return F.when(F.col("_n") > 1, (F.col(r) - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))

    score = F.when(cards, pct("_ru")).otherwise((pct("_ru") + pct("_ra")) / 2.0)
    scored = ranked.withColumn("score", score.cast("double"))
    placed = preceding_total(scored, group, [F.col("score").desc(), F.col("agent").asc()],
                             out="_pos")
    n, pos = F.col("_n"), F.col("_pos")
    base = F.floor(n / 4)
    extra = n % 4
    big = extra * (base + 1)
    quartile = F.when(pos < big, F.floor(pos / (base + 1)) + 1) \
        .otherwise(extra + F.floor((pos - big) / F.greatest(base, F.lit(1))) + 1)
    return placed.select("period", "campaign", "agent", "score",
                         quartile.cast("int").alias("quartile"))


def agent_scorecard(times: DataFrame, monthly: DataFrame, quality: DataFrame) -> DataFrame:
    """One row per agent and period: effort, allocated sales, time use and quality scores.

    Quality logins are normalised like dialler logins so the two sources meet on one key.
    """
    from callfunnel.functions.text import normalize_key
    from callfunnel.operators.quality import mean_score

    sales = (monthly.groupBy("agent", "period")
             .agg(F.sum("attempts").alias("attempts"), F.sum("contacts").alias("contacts"),
                  F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    scores = (quality.withColumn("agent", normalize_key(F.col("agent")))
              .groupBy("agent", "period")
              .agg(mean_score().alias("mean_score"), F.count("score").alias("scored")))
    joined = (times.select("agent", "period", "talk", "shift_hours", "days")
              .join(sales, ["agent", "period"], "left")
              .join(scores, ["agent", "period"], "left"))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(
        "agent", "period", zero("attempts"), zero("contacts"), zero("units"), zero("amount"),
        "talk", "shift_hours", "days",
        "mean_score", zero("scored"))


def agent_scorecard_quality_by_campaign(monthly: DataFrame, quality: DataFrame) -> DataFrame:
    """Effort, allocated sales and quality scores per agent, period and campaign.

    Agents with only sales or only reviews stay.  Both sources go through one aggregate, so no
    join has to match them.
    """
    from callfunnel.functions.text import normalize_key
    from callfunnel.operators.quality import mean_score

    key, figures = ["agent", "period", "campaign"], ["attempts", "contacts", "units", "amount"]
    reviews = quality.select(normalize_key(F.col("agent")).alias("agent"), *key[1:], "score")
    rows = monthly.select(*key, *figures).unionByName(reviews, allowMissingColumns=True)
    return rows.groupBy(*key).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures],
        mean_score().alias("mean_score"), F.count("score").alias("scored"))
