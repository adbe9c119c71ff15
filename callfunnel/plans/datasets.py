"""The dataset graph of the dashboard: every dataset defined once from the source tables.

``Datasets`` wires the operators together lazily.  Each property is a DataFrame built on first
access and reused by every later dataset of the same run, so one plan never re-derives a shared
input with different parameters.  Nothing is computed until a DataFrame is acted on.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import as_date, month_of
from callfunnel.operators import (
    agents, billing, conform, fees, forecast, funnel, insights, ledger, presence, quality, rates,
    seasonal, tariffs,
)
from callfunnel.sources.resolve import Tables
from callfunnel.sources.tables import SOURCE_TABLES


class Datasets:
    """All dashboard datasets for one data folder and reporting date ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, tables: Tables | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_date(as_of)
        self.tables = tables or Tables(spark, data_dir)

    # Clean facts --------------------------------------------------------------------------
    @cached_property
    def activity_clean(self) -> DataFrame:
        t = self.tables
        return conform.activity_clean(t.agent_activity, t.product_work_orders, t.product_groups,
                                      self.as_of)

    @cached_property
    def activity_base(self) -> DataFrame:
        """What the activity datasets aggregate: the clean rows, or their daily fact when a
        refresh job has materialised it (every sum and distinct count is the same either way)."""
        return self.activity_clean

    @cached_property
    def activity_daily(self) -> DataFrame:
        return conform.activity_daily(self.activity_clean)

    @cached_property
    def shift_value_counts(self) -> DataFrame:
        """Positive shift values counted per distinct value (column ``_n``)."""
        return (self.activity_clean.select("shift").filter(F.col("shift") > 0)
                .groupBy("shift").agg(F.count(F.lit(1)).alias("_n")))

    @cached_property
    def shift_counts(self) -> DataFrame:
        """``shift_value_counts`` materialised in the shared checkpoint folder."""
        from callfunnel.operators.ordering import freeze

        return freeze(self.shift_value_counts)

    @cached_property
    def commissions_clean(self) -> DataFrame:
        return conform.commissions_clean(self.tables.agent_commissions, self.as_of)

    @cached_property
    def campaign_canonical(self) -> DataFrame:
        return conform.campaign_canonical(self.tables.agent_commissions)

    @cached_property
    def unpaid_campaign_labels(self) -> DataFrame:
        return conform.unpaid_campaign_labels(self.tables.agent_commissions, self.as_of)

    @cached_property
    def ledger_column_binding(self) -> DataFrame:
        return conform.ledger_column_binding(self.tables.client_ledger)

    @cached_property
    def ledger_conform(self) -> DataFrame:
        return conform.ledger_conform(self.tables.client_ledger)

    @cached_property
    def ledger_window(self) -> DataFrame:
        return ledger.ledger_window(self.ledger_conform, self.as_of)

    @cached_property
    def billing_conform(self) -> DataFrame:
        return conform.billing_conform(self.tables.billing_lines, self.as_of)

    @cached_property
    def quality_clean(self) -> DataFrame:
        return conform.quality_clean(self.tables.quality_reviews, self.as_of)

    @cached_property
    def loads_extract(self) -> DataFrame:
        return conform.loads_extract(self.tables.lead_loads, self.tables.product_groups,
                                     self.as_of)

    # Funnel and loads ---------------------------------------------------------------------
    @cached_property
    def funnel_monthly(self) -> DataFrame:
        return funnel.funnel_monthly(self.activity_base)

    @cached_property
    def funnel_daily(self) -> DataFrame:
        return funnel.funnel_daily(self.activity_base)

    @cached_property
    def period_labels(self) -> DataFrame:
        return funnel.period_labels(self.funnel_monthly)

    @cached_property
    def loads_monthly(self) -> DataFrame:
        return funnel.loads_monthly(self.loads_extract)

    @cached_property
    def loads_vs_attempts(self) -> DataFrame:
        return funnel.loads_vs_attempts(self.loads_monthly, self.funnel_monthly)

    @cached_property
    def loads_by_campaign(self) -> DataFrame:
        return funnel.loads_by_campaign(self.loads_extract, self.funnel_monthly)

    @cached_property
    def lead_load_yield(self) -> DataFrame:
        loads = conform.loads_extract(self.tables.lead_loads, self.tables.product_groups, self.as_of,
                                      carry=("loaded_at",))
        return funnel.lead_load_yield(loads, self.activity_clean)

    @cached_property
    def funnel_history(self) -> DataFrame:
        t = self.tables
        return funnel.funnel_history(conform.activity_clean(
            t.agent_activity, t.product_work_orders, t.product_groups, self.as_of,
            carry=("loaded_at",)))

    @cached_property
    def working_days(self) -> DataFrame:
        return presence.working_days(self.activity_base)

    @cached_property
    def active_agents(self) -> DataFrame:
        sets = {name: presence.campaign_set([name]) for name in params.CAMPAIGN_PRODUCTS}
        everything = {params.ALL_CAMPAIGNS: presence.campaign_set(params.CAMPAIGN_PRODUCTS)}
        return presence.agents_at_work(self.working_days, params.HEADCOUNT_SPANS, sets | everything)

    # Ledger -------------------------------------------------------------------------------
    @cached_property
    def ledger_monthly(self) -> DataFrame:
        return ledger.ledger_monthly(self.ledger_window)

    @cached_property
    def ledger_daily(self) -> DataFrame:
        return ledger.ledger_daily(self.ledger_window)

    @cached_property
    def ledger_latest(self) -> DataFrame:
        return ledger.ledger_latest(self.tables.client_ledger)

    @cached_property
    def ledger_monthly_latest(self) -> DataFrame:
        latest = self.ledger_latest.withColumn("month", month_of(self.ledger_latest["day"]))
        return ledger.ledger_monthly(ledger.ledger_window(latest, self.as_of))

    @cached_property
    def product_mix(self) -> DataFrame:
        return ledger.product_mix(self.ledger_monthly)

    # Agents -------------------------------------------------------------------------------
    @cached_property
    def agent_sales(self) -> DataFrame:
        return agents.agent_sales(self.commissions_clean)

    @cached_property
    def agent_campaign_activity(self) -> DataFrame:
        return agents.agent_campaign_activity(self.activity_base)

    @cached_property
    def sales_allocation(self) -> DataFrame:
        return agents.sales_allocation(self.agent_campaign_activity, self.agent_sales)

    @cached_property
    def orphan_sales(self) -> DataFrame:
        return agents.orphan_sales(self.agent_sales, self.agent_campaign_activity)

    @cached_property
    def agent_monthly(self) -> DataFrame:
        return agents.agent_monthly_fused(self.agent_campaign_activity, self.commissions_clean)

    @cached_property
    def top_agents(self) -> DataFrame:
        return agents.top_agents(self.commissions_clean)

    @cached_property
    def top_agents_enriched(self) -> DataFrame:
        return agents.top_agents_enriched(self.top_agents, self.activity_base)

    @cached_property
    def headcount_daily(self) -> DataFrame:
        return agents.headcount_daily(self.activity_base)

    @cached_property
    def headcount_daily_approx(self) -> DataFrame:
        return agents.headcount_daily_approx(self.activity_clean)

    @cached_property
    def headcount_monthly(self) -> DataFrame:
        return agents.headcount_monthly(self.headcount_daily)

    @cached_property
    def shift_hours(self) -> DataFrame:
        return agents.shift_hours_from_counts(self.shift_counts)

    @cached_property
    def shift_hours_approx(self) -> DataFrame:
        return agents.shift_hours_approx(self.activity_clean)

    @cached_property
    def agent_time(self) -> DataFrame:
        return agents.agent_time(self.activity_base, self.shift_hours)

    @cached_property
    def agent_productivity(self) -> DataFrame:
        return agents.agent_productivity(self.agent_time)

    @cached_property
    def agent_scorecard(self) -> DataFrame:
        return agents.agent_scorecard(self.agent_time, self.agent_monthly, self.quality_clean)

    @cached_property
    def agent_scorecard_quality_by_campaign(self) -> DataFrame:
        return agents.agent_scorecard_quality_by_campaign(self.agent_monthly, self.quality_clean)

    @cached_property
    def top_agents_by_campaign(self) -> DataFrame:
        return agents.top_agents_by_campaign(self.agent_monthly)

    @cached_property
    def agent_quartiles(self) -> DataFrame:
        return agents.agent_quartiles(self.agent_monthly)

    # Quality ------------------------------------------------------------------------------
    @cached_property
    def quality_by_cycle(self) -> DataFrame:
        return quality.quality_by_cycle(self.quality_clean)

    @cached_property
    def quality_by_campaign(self) -> DataFrame:
        return quality.quality_by_campaign(self.quality_clean)

    @cached_property
    def quality_by_agent(self) -> DataFrame:
        return quality.quality_by_agent(self.quality_clean)

    @cached_property
    def quality_levels(self) -> DataFrame:
        return quality.quality_levels(self.quality_clean)

    @cached_property
    def quality_ranking(self) -> DataFrame:
        return quality.quality_ranking(self.quality_by_agent)

    # Billing and reconciliation -----------------------------------------------------------
    @cached_property
    def work_order_dim(self) -> DataFrame:
        return billing.work_order_dim(self.spark)

    @cached_property
    def billing_monthly(self) -> DataFrame:
        return billing.billing_monthly(self.billing_conform)

    @cached_property
    def work_order_activity(self) -> DataFrame:
        return billing.work_order_activity(self.activity_base)

    @cached_property
    def work_orders_in_force(self) -> DataFrame:
        t = self.tables
        return billing.work_order_activity(conform.activity_in_force(
            t.agent_activity, t.product_work_orders, self.as_of))

    @cached_property
    def billing_labelled(self) -> DataFrame:
        return billing.billing_labelled(self.billing_monthly, self.work_order_dim)

    @cached_property
    def billing_vs_activity(self) -> DataFrame:
        return billing.billing_vs_activity(self.billing_labelled, self.work_order_activity)

    @cached_property
    def billing_reconciliation(self) -> DataFrame:
        return billing.billing_reconciliation(self.billing_vs_activity, self.ledger_monthly)

    @cached_property
    def billing_variance(self) -> DataFrame:
        return billing.billing_variance(self.billing_monthly)

    @cached_property
    def source_correlation(self) -> DataFrame:
        return billing.source_correlation(self.billing_reconciliation)

    # Tariff model -------------------------------------------------------------------------
    @cached_property
    def tariff_lines_ordered(self) -> DataFrame:
        return tariffs.tariff_lines(self.ledger_conform)

    @cached_property
    def tariff_lines(self) -> DataFrame:
        return self.tariff_lines_ordered.drop("ordinal")

    @cached_property
    def tariff_invoice(self) -> DataFrame:
        return tariffs.tariff_invoice(self.tariff_lines_ordered, self.ledger_conform)

    @cached_property
    def invoice_corrections(self) -> DataFrame:
        return tariffs.invoice_corrections(
            conform.ledger_conform(self.tables.client_ledger, carry=("reported_at",)))

    # Index rate and fees ------------------------------------------------------------------
    @cached_property
    def rates_from_payloads(self) -> DataFrame:
        return rates.rates_from_payloads(self.tables.rate_responses)

    @cached_property
    def rate_as_of(self) -> DataFrame:
        days = rates.request_days(self.tables.rate_responses)
        return rates.rate_as_of(self.rates_from_payloads, days)

    @cached_property
    def current_rate(self) -> DataFrame:
        """The rate in force on ``as_of``: one row, or none when no rate resolves.

        Only the reporting day is resolved, so the lookup touches one day's candidates.
        """
        return rates.rate_on_day(self.rates_from_payloads, self.as_of).select("rate")

    @cached_property
    def indexed_fees_daily(self) -> DataFrame:
        return fees.indexed_fees_daily(self.ledger_conform, self.current_rate)

    @cached_property
    def indexed_fees_monthly(self) -> DataFrame:
        return fees.indexed_fees_monthly(self.indexed_fees_daily)

    # Forecast -----------------------------------------------------------------------------
    @cached_property
    def month_progress(self) -> DataFrame:
        return forecast.month_progress(self.indexed_fees_daily)

    @cached_property
    def run_rate_projection(self) -> DataFrame:
        return forecast.run_rate_projection(self.indexed_fees_daily)

    @cached_property
    def prior_month_projection(self) -> DataFrame:
        return forecast.prior_month_projection(self.indexed_fees_daily)

    @cached_property
    def blend_weights(self) -> DataFrame:
        return forecast.blend_weights(self.indexed_fees_daily)

    @cached_property
    def billing_nowcast(self) -> DataFrame:
        return forecast.billing_nowcast(self.indexed_fees_daily)

    @cached_property
    def nowcast_backtest(self) -> DataFrame:
        return forecast.nowcast_backtest(self.indexed_fees_daily)

    @cached_property
    def nowcast_interval(self) -> DataFrame:
        return forecast.nowcast_interval(self.indexed_fees_daily)

    @cached_property
    def seasonal_forecast(self) -> DataFrame:
        return forecast.seasonal_forecast(self.indexed_fees_daily)

    @cached_property
    def seasonal_model_forecast(self) -> DataFrame:
        return seasonal.seasonal_model_forecast(self.indexed_fees_daily)

    @cached_property
    def billing_nowcast_with_model(self) -> DataFrame:
        return forecast.billing_nowcast_with_model(self.indexed_fees_daily)

    @cached_property
    def sales_projection_6m(self) -> DataFrame:
        return forecast.sales_projection(self.ledger_conform)

    # Insights -----------------------------------------------------------------------------
    @cached_property
    def monthly_comparison(self) -> DataFrame:
        return insights.monthly_comparison(self.funnel_monthly)

    @cached_property
    def daily_comparison(self) -> DataFrame:
        return insights.daily_comparison(self.funnel_daily)

    @cached_property
    def funnel_conversion(self) -> DataFrame:
        return insights.funnel_conversion(self.funnel_monthly, self.ledger_monthly)

    @cached_property
    def lever_waterfall(self) -> DataFrame:
        return insights.lever_waterfall(self.funnel_conversion)

    @cached_property
    def kpi_alerts(self) -> DataFrame:
        return insights.kpi_alerts(self.funnel_conversion)

    @cached_property
    def campaign_monthly_overview(self) -> DataFrame:
        return insights.campaign_monthly_overview(
            self.funnel_monthly, funnel.records_by_campaign(self.loads_extract),
            self.agent_monthly, self.ledger_monthly, self.quality_by_campaign)

    def dimension_values_of(self, with_quality: bool = True) -> DataFrame:
        return insights.dimension_values(
            self.funnel_monthly, self.orphan_sales, self.ledger_monthly, self.billing_labelled,
            self.quality_by_campaign if with_quality else None,
            self.quality_by_cycle if with_quality else None)

    @cached_property
    def dimension_values(self) -> DataFrame:
        return self.dimension_values_of(True)


def source_fallback(spark: SparkSession, data_dir: str, url: str | None = None,
                    tables: dict[str, str] | None = None, as_of=None) -> DataFrame:
    """Where each source was found, its rows, and the rows that cleaning makes of them.

    Every dataset reads its sources through the same resolver, so the database's rows and a
    stored file's go through the same filters.
    """
    ds = Datasets(spark, data_dir, as_of, Tables(spark, data_dir, url, tables))
    cleaned = {"agent_activity": "activity_clean", "agent_commissions": "commissions_clean",
               "lead_loads": "loads_extract", "client_ledger": "ledger_conform",
               "billing_lines": "billing_conform", "quality_reviews": "quality_clean"}
    parts = []
    for name in SOURCE_TABLES:
        source = getattr(ds.tables, name)
        rows = source.agg(F.count(F.lit(1)).alias("rows"))
        kept = getattr(ds, cleaned[name]) if name in cleaned else source
        parts.append(rows.crossJoin(kept.agg(F.count(F.lit(1)).alias("cleaned"))).select(
            F.lit(name).alias("source"), F.lit(ds.tables.origins[name]).alias("origin"),
            "rows", "cleaned"))
    return reduce(DataFrame.unionByName, parts)
