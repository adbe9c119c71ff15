"""Queries over a data folder: each reads the source tables and returns one dataset.

Every query takes a Spark session and the folder holding the source tables (one Parquet table per
source), plus the reporting date ``as_of``, and returns the dataset of its name as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callfunnel.plans.datasets import Datasets


def _query(name: str) -> Callable[..., DataFrame]:
    def query(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        return getattr(Datasets(spark, data_dir, as_of), name)

    query.__name__ = query.__qualname__ = name
    query.__doc__ = getattr(Datasets, name).__doc__ or f"The ``{name}`` dataset."
    return query


activity_clean = _query("activity_clean")
commissions_clean = _query("commissions_clean")
campaign_canonical = _query("campaign_canonical")
ledger_column_binding = _query("ledger_column_binding")
ledger_conform = _query("ledger_conform")
billing_conform = _query("billing_conform")
quality_clean = _query("quality_clean")
loads_extract = _query("loads_extract")
funnel_monthly = _query("funnel_monthly")
funnel_daily = _query("funnel_daily")
period_labels = _query("period_labels")
loads_monthly = _query("loads_monthly")
loads_vs_attempts = _query("loads_vs_attempts")
loads_by_campaign = _query("loads_by_campaign")
ledger_monthly = _query("ledger_monthly")
ledger_daily = _query("ledger_daily")
product_mix = _query("product_mix")
agent_sales = _query("agent_sales")
agent_campaign_activity = _query("agent_campaign_activity")
sales_allocation = _query("sales_allocation")
orphan_sales = _query("orphan_sales")
agent_monthly = _query("agent_monthly")
top_agents = _query("top_agents")
top_agents_enriched = _query("top_agents_enriched")
headcount_daily = _query("headcount_daily")
headcount_daily_approx = _query("headcount_daily_approx")
headcount_monthly = _query("headcount_monthly")
shift_hours = _query("shift_hours")
shift_hours_approx = _query("shift_hours_approx")
agent_time = _query("agent_time")
agent_productivity = _query("agent_productivity")
agent_scorecard = _query("agent_scorecard")
top_agents_by_campaign = _query("top_agents_by_campaign")
agent_quartiles = _query("agent_quartiles")
quality_by_cycle = _query("quality_by_cycle")
quality_by_campaign = _query("quality_by_campaign")
quality_by_agent = _query("quality_by_agent")
quality_levels = _query("quality_levels")
quality_ranking = _query("quality_ranking")
billing_monthly = _query("billing_monthly")
work_order_activity = _query("work_order_activity")
billing_labelled = _query("billing_labelled")
billing_vs_activity = _query("billing_vs_activity")
billing_reconciliation = _query("billing_reconciliation")
billing_variance = _query("billing_variance")
source_correlation = _query("source_correlation")
tariff_lines = _query("tariff_lines")
tariff_invoice = _query("tariff_invoice")
rates_from_payloads = _query("rates_from_payloads")
rate_as_of = _query("rate_as_of")
indexed_fees_daily = _query("indexed_fees_daily")
indexed_fees_monthly = _query("indexed_fees_monthly")
month_progress = _query("month_progress")
run_rate_projection = _query("run_rate_projection")
prior_month_projection = _query("prior_month_projection")
blend_weights = _query("blend_weights")
billing_nowcast = _query("billing_nowcast")
seasonal_forecast = _query("seasonal_forecast")
billing_nowcast_with_model = _query("billing_nowcast_with_model")
sales_projection_6m = _query("sales_projection_6m")
monthly_comparison = _query("monthly_comparison")
daily_comparison = _query("daily_comparison")
funnel_conversion = _query("funnel_conversion")
lever_waterfall = _query("lever_waterfall")
kpi_alerts = _query("kpi_alerts")
campaign_monthly_overview = _query("campaign_monthly_overview")
dimension_values = _query("dimension_values")
ledger_latest = _query("ledger_latest")
ledger_monthly_latest = _query("ledger_monthly_latest")
funnel_history = _query("funnel_history")
lead_load_yield = _query("lead_load_yield")
invoice_corrections = _query("invoice_corrections")
agent_scorecard_quality_by_campaign = _query("agent_scorecard_quality_by_campaign")
nowcast_backtest = _query("nowcast_backtest")
active_agents = _query("active_agents")
work_orders_in_force = _query("work_orders_in_force")
unpaid_campaign_labels = _query("unpaid_campaign_labels")
nowcast_interval = _query("nowcast_interval")
