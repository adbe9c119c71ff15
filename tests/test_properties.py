"""Properties that hold on the real tables whatever their values."""

import pytest
from pyspark.sql import functions as F

from callfunnel.functions.dates import period_of
from callfunnel.operators import funnel
from callfunnel.plans import queries


def test_monthly_funnel_is_daily_funnel_rolled_up(spark, sf01):
    clean = queries.activity_clean(spark, sf01)
    in_period = clean.filter(F.col("day").isNotNull() & (period_of(F.col("day")) == F.col("period")))
    monthly = {(r.period, r.campaign): tuple(r)[2:] for r in funnel.funnel_monthly(in_period).collect()}
    daily = (funnel.funnel_daily(in_period).withColumn("period", period_of(F.col("day")))
             .groupBy("period", "campaign").agg(*[F.sum(c).alias(c) for c in funnel.FUNNEL]))
    rolled = {(r.period, r.campaign): tuple(r)[2:] for r in daily.collect()}
    assert monthly == rolled


def test_allocation_drifts_at_most_half_a_unit_per_row(spark, sf01):
    alloc = queries.sales_allocation(spark, sf01)
    sales = queries.agent_sales(spark, sf01).groupBy("agent", "period").agg(
        F.sum("units").alias("u"), F.sum("amount").alias("a"))
    per_agent = (alloc.groupBy("agent", "period")
                 .agg(F.sum("units").alias("au"), F.sum("amount").alias("aa"),
                      F.count(F.lit(1)).alias("rows"), F.sum("attempts").alias("t"))
                 .join(sales, ["agent", "period"]).filter(F.col("t") > 0))
    rows = per_agent.collect()
    assert rows
    for r in rows:
        assert abs(r.au - r.u) <= 0.5 * r.rows
        assert abs(r.aa - r.a) <= 0.5 * r.rows


def test_waterfall_parts_sum_to_change(spark, sf01):
    rows = queries.lever_waterfall(spark, sf01).collect()
    assert rows
    for r in rows:
        parts = r.attempts_effect + r.contact_effect + r.commitment_effect + r.realisation_effect
        assert parts == pytest.approx(r.operations - r.previous_operations, rel=1e-9, abs=1e-6)


def test_reconciliation_keeps_billing_rows(spark, odd):
    assert queries.billing_reconciliation(spark, odd).count() == \
        queries.billing_monthly(spark, odd).count()


def test_product_shares_sum_to_one(spark, sf01):
    sums = queries.product_mix(spark, sf01).groupBy("month").agg(F.sum("share").alias("s"))
    for r in sums.collect():
        assert r.s is None or r.s == pytest.approx(1.0)
