"""Dashboard analytics over the rollups: comparisons, conversion, levers, alerts and overviews.

Time comparisons use frames over a month index rather than row offsets, so a missing month is
a gap, not a skipped row.  The windows are partitioned by campaign and figure, and each
partition holds one row per calendar month (or per month and day of month), so partition size
is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import period_index, period_month
from callfunnel.functions.numbers import ratio

KPIS = ("attempts", "contacts", "commitments", "amount")
RATES = ("contact_rate", "commitment_rate", "realisation")


def _long(df: DataFrame, keys: list[str], kpis, value_type: str = "bigint") -> DataFrame:
    entries = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast(value_type).alias("value"))
                        for k in kpis])
    return df.select(*keys, F.inline(entries))


def monthly_comparison(funnel: DataFrame) -> DataFrame:
    """Each monthly funnel figure with the previous calendar month and the mean of the three
    calendar months before that are present; both null for a period that is no month."""
    rows = _long(funnel, ["period", "campaign"], KPIS).withColumn(
        "_idx", period_index(F.col("period")))
    w = Window.partitionBy("campaign", "kpi").orderBy("_idx")

    def dated(value):
        return F.when(F.col("_idx").isNotNull(), value)

    return rows.select(
        "period", "campaign", "kpi", "value",
        dated(F.first("value").over(w.rangeBetween(-1, -1))).alias("previous"),
        dated(F.avg("value").over(w.rangeBetween(-3, -1))).alias("avg3"))


def daily_comparison(daily: DataFrame) -> DataFrame:
    """Each daily funnel figure with the same day of month in the previous calendar month and
    the mean over the three previous calendar months that have that day."""
    rows = (_long(daily, ["day", "campaign"], KPIS)
            .withColumn("_dom", F.dayofmonth("day"))
            .withColumn("_idx", F.year("day") * 12 + F.month("day") - 1))
    w = Window.partitionBy("campaign", "kpi", "_dom").orderBy("_idx")
    return rows.select(
        "day", "campaign", "kpi", "value",
        F.first("value").over(w.rangeBetween(-1, -1)).alias("previous"),
        F.avg("value").over(w.rangeBetween(-3, -1)).alias("avg3"))


def campaign_operations(ledger_months: DataFrame, figures=params.CAMPAIGN_OPERATIONS) -> DataFrame:
    """The bank's monthly operations per dialler campaign, in long form."""
    entries = F.array(*[F.struct(F.lit(c).alias("campaign"), F.col(r).alias("client_operations"))
                        for c, r in figures])
    return ledger_months.select("month", F.inline(entries))


def funnel_conversion(funnel: DataFrame, ledger_months: DataFrame) -> DataFrame:
    """Contact, commitment and realisation rates per period and campaign; realisation is the
    bank's real operations per own commitment."""
    ops = campaign_operations(ledger_months)
    joined = (funnel.withColumn("month", period_month(F.col("period")))
              .join(ops, ["month", "campaign"], "left"))
    return joined.select(
        "period", "campaign", "attempts", "contacts", "commitments",
        F.col("client_operations").cast("bigint").alias("client_operations"),
        ratio(F.col("contacts"), F.col("attempts")).alias("contact_rate"),
        ratio(F.col("commitments"), F.col("contacts")).alias("commitment_rate"),
        ratio(F.col("client_operations"), F.col("commitments")).alias("realisation"))


def lever_waterfall(conversion: DataFrame) -> DataFrame:
    """Month-on-month change in the bank's operations per campaign, attributed to attempts and
    then to each conversion rate, changing one lever at a time; the parts sum to the change."""
    complete = (conversion
                .filter(F.col("contact_rate").isNotNull() & F.col("commitment_rate").isNotNull()
                        & F.col("realisation").isNotNull())
                .select("period", "campaign", F.col("attempts").cast("double").alias("A"),
                        F.col("contact_rate").alias("c"), F.col("commitment_rate").alias("k"),
                        F.col("realisation").alias("r"),
                        period_index(F.col("period")).alias("_idx")))
    before = complete.select("campaign", (F.col("_idx") + 1).alias("_idx"),
                             *[F.col(x).alias(f"{x}0") for x in ("A", "c", "k", "r")])
    j = complete.join(before, ["campaign", "_idx"], "inner")
    A1, c1, k1, r1 = F.col("A"), F.col("c"), F.col("k"), F.col("r")
    A0, c0, k0, r0 = F.col("A0"), F.col("c0"), F.col("k0"), F.col("r0")
    return j.select(
        "period", "campaign",
        (A0 * c0 * k0 * r0).alias("previous_operations"),
        (A1 * c1 * k1 * r1).alias("operations"),
        ((A1 - A0) * c0 * k0 * r0).alias("attempts_effect"),
        (A1 * (c1 - c0) * k0 * r0).alias("contact_effect"),
        (A1 * c1 * (k1 - k0) * r0).alias("commitment_effect"),
        (A1 * c1 * k1 * (r1 - r0)).alias("realisation_effect"))


def kpi_alerts(conversion: DataFrame, drop: float = params.ALERT_DROP) -> DataFrame:
    """Conversion rates more than ``drop`` below the mean of the campaign's previous three
    calendar months."""
    rows = (_long(conversion, ["period", "campaign"], RATES, "double")
            .withColumn("_idx", period_index(F.col("period")))
            .filter(F.col("value").isNotNull() & F.col("_idx").isNotNull()))
    w = Window.partitionBy("campaign", "kpi").orderBy("_idx").rangeBetween(-3, -1)
    with_base = rows.withColumn("baseline", F.avg("value").over(w))
    return (with_base.filter(F.col("baseline").isNotNull()
                             & (F.col("value") < (1 - drop) * F.col("baseline")))
            .select("period", "campaign", "kpi", "value", "baseline"))


def campaign_monthly_overview(funnel: DataFrame, records: DataFrame, monthly: DataFrame,
                              ledger_months: DataFrame, quality: DataFrame) -> DataFrame:
    """One row per period and campaign joining the funnel, loaded records, allocated sales, the
    bank's operations and quality scores."""
    keys = ["period", "campaign"]
    sales = monthly.groupBy(*keys).agg(F.sum("units").alias("units"),
                                       F.sum("amount").alias("sold_amount"))
    joined = (funnel.withColumn("month", period_month(F.col("period")))
              .join(records, keys, "left")
              .join(sales, keys, "left")
              .join(campaign_operations(ledger_months), ["month", "campaign"], "left")
              .join(quality.select(*keys, "mean_score", "scored"), keys, "left"))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(*keys, "attempts", "contacts", "commitments", "amount",
                         zero("records"), zero("units"), zero("sold_amount"),
                         F.col("client_operations").cast("bigint").alias("client_operations"),
                         "mean_score", zero("scored"))


def dimension_values(funnel: DataFrame, orphan_sales: DataFrame, ledger_months: DataFrame,
                     billing: DataFrame, quality_campaigns: DataFrame | None,
                     quality_cycles: DataFrame | None) -> DataFrame:
    """Distinct values of every dashboard filter, as ``(dimension, value)`` text rows.

    Agents have results in the campaigns they dialled, or without activity in those they sold
    in; and every billing group is reconciled.  So neither sales nor billing has to be worked out.
    """
    worked = funnel.select("campaign").unionByName(orphan_sales.select("campaign"))
    parts = [
        funnel.select(F.lit("periods").alias("dimension"),
                       F.col("period").cast("string").alias("value")),
        worked.filter(~F.col("campaign").isin("CONSUMO", params.GENERIC_CARD))
        .select(F.lit("agent_campaigns").alias("dimension"), F.col("campaign").alias("value")),
        ledger_months.select(F.lit("ledger_months").alias("dimension"),
                             F.col("month").alias("value")),
        billing.select(F.lit("billing_months").alias("dimension"),
                              F.col("month").alias("value")),
        billing.filter(F.col("product") != "PLAN ZERO PER")
        .select(F.lit("products").alias("dimension"), F.col("product").alias("value")),
    ]
    if quality_campaigns is not None:
        parts.append(quality_campaigns.select(F.lit("quality_campaigns").alias("dimension"),
                                              F.col("campaign").alias("value")))
    if quality_cycles is not None:
        parts.append(quality_cycles.select(F.lit("quality_cycles").alias("dimension"),
                                           F.col("cycle").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).distinct()
