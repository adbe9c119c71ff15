"""Operators on small hand-built tables with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callfunnel.operators import agents, billing, fees, ledger, quality, tariffs
from callfunnel.operators.conform import ledger_conform

EFFORT = "agent string, period int, campaign string, attempts bigint, contacts bigint"
SALES = "agent string, period int, campaign string, units bigint, amount bigint"


def test_allocation_splits_by_attempts(spark):
    effort = spark.createDataFrame([("A", 202601, "AVANCE", 10, 4),
                                    ("A", 202601, "TDC TITULAR", 10, 2)], EFFORT)
    sales = spark.createDataFrame([("A", 202601, "REFINANCIAMIENTO", 5, 1001)], SALES)
    rows = sorted(agents.sales_allocation(effort, sales).collect())
    assert [(r.campaign, r.units, r.amount) for r in rows] == \
        [("AVANCE", 2, 500), ("TDC TITULAR", 2, 500)]


def test_zero_attempts_neither_allocated_nor_orphaned(spark):
    effort = spark.createDataFrame([("A", 202601, "AVANCE", 0, 0)], EFFORT)
    sales = spark.createDataFrame([("A", 202601, "AVANCE", 5, 100)], SALES)
    allocated = agents.sales_allocation(effort, sales).collect()
    assert [(r.units, r.amount) for r in allocated] == [(0, 0)]
    assert agents.orphan_sales(sales, effort).count() == 0


def test_orphans_keep_campaign_and_drop_generic_cards(spark):
    effort = spark.createDataFrame([("B", 202601, "AVANCE", 3, 1)], EFFORT)
    sales = spark.createDataFrame([("A", 202601, "AVANCE", 1, 10), ("A", 202601, "TDC", 2, 20)],
                                  SALES)
    rows = agents.orphan_sales(sales, effort).collect()
    assert [(r.agent, r.campaign, r.attempts, r.units) for r in rows] == [("A", "AVANCE", 0, 1)]


@pytest.mark.parametrize("values, divisor", [([8.0] * 20, 1.0), ([7200.0] * 20, 3600.0),
                                             ([28800.0] * 20, 3600000.0),
                                             ([28800000.0] * 20, 3600000.0)])
def test_shift_unit(spark, values, divisor):
    df = spark.createDataFrame([(v,) for v in values + [0.0]], "shift double")
    row = agents.shift_hours(df).first()
    assert row.divisor == divisor and row.p95 == values[0]


def test_shift_percentile_interpolates(spark):
    import numpy as np
    values = [float(v) for v in [5, 1, 9, 3, 3, 7, 2, 8, 8, 4, 6]]
    df = spark.createDataFrame([(v,) for v in values], "shift double")
    assert agents.shift_hours(df).first().p95 == pytest.approx(np.percentile(values, 95))
    empty = spark.createDataFrame([(0.0,)], "shift double")
    row = agents.shift_hours(empty).first()
    assert row.p95 is None and row.divisor == 1.0


def test_agent_time_means_null_handle_time_as_zero(spark):
    rows = [("A", 202601, dt.date(2026, 1, 2), 1, 8.0, 10.0, 5.0, 100.0),
            ("A", 202601, dt.date(2026, 1, 3), 2, 8.0, 10.0, 5.0, 0.0)]
    df = spark.createDataFrame(rows, "agent string, period int, day date, attempts bigint, "
                                     "shift double, talk double, available double, aht double")
    unit = spark.createDataFrame([(1.0,)], "divisor double")
    r = agents.agent_time(df, unit).first()
    assert (r.aht, r.shift_hours, r.talk, r.attempts, r.days) == (50.0, 16.0, 20.0, 3, 2)


def test_quality_mean_skips_null_scores(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(202601, "AVANCE", Decimal("80.00")),
                                (202601, "AVANCE", Decimal("90.00")),
                                (202601, "AVANCE", None)], "period int, campaign string, score decimal(10,2)")
    r = quality.quality_by_campaign(df).first()
    assert (r.mean_score, r.scored) == (85.0, 2)


def test_quality_half_way_mean_rounds_to_even(spark):
    from decimal import Decimal
    scores = ["69.58"] * 3 + ["69.59"] * 5
    df = spark.createDataFrame([(202601, "AVANCE", Decimal(v)) for v in scores],
                               "period int, campaign string, score decimal(10,2)")
    # The exact mean 556.69 / 8 = 69.58625 lies half-way at four decimals.
    assert quality.quality_by_campaign(df).first().mean_score == 69.5862


def test_billing_groups_repeat_activity(spark):
    monthly = spark.createDataFrame(
        [(1220005, "2026-01", "A", 10.0, 0.0), (1220005, "2026-01", "B", 5.0, 1.0),
         (1220005, "2026-01", None, 7.0, 0.0)],
        "work_order bigint, month string, portfolio string, provisioned double, invoiced double")
    grouped = billing.billing_monthly(monthly)
    labelled = billing.billing_labelled(grouped, billing.work_order_dim(spark))
    act = spark.createDataFrame([(1220005, "2026-01", 100, 50, 5, 900, 3)],
                                "work_order bigint, month string, attempts bigint, contacts bigint,"
                                " commitments bigint, amount bigint, agents bigint")
    rows = sorted(billing.billing_vs_activity(labelled, act).collect())
    assert [(r.portfolio, r.label, r.attempts) for r in rows] == \
        [("A", "A | OT 1220005", 100), ("B", "B | OT 1220005", 100)]


def test_tariff_invoice(spark):
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 5), "X", 10.0, 2.0)],
                                "day timestamp_ntz, office_code string, "
                                "avance_externo_nro_op double, tc_titular double")
    conf = ledger_conform(raw)
    lines = tariffs.tariff_lines(conf)
    fees_by_product = {r.product: r.fee for r in lines.collect()}
    assert fees_by_product["AVANCE"] == 154388 and fees_by_product["TDC TITULAR"] == 57896
    inv = tariffs.tariff_invoice(lines, conf).first()
    assert (inv.days, inv.subtotal, inv.fixed_charges, inv.total) == \
        (1, 212284, 18000000, 18212284)
    assert [x.product for x in inv.lines][:2] == ["AVANCE", "SEG. DESGRAVAMEN"]


def test_indexed_fee_formula(spark):
    raw = spark.createDataFrame([(dt.datetime(2026, 1, 5), "X", 5.0, 2000000.0, 10.0, 1000000.0)],
                                "day timestamp_ntz, office_code string, avance_externo_nro_op double,"
                                " avance_externo_monto_mm double, pago_flexible_nro_op double,"
                                " pago_flexible_monto_mm double")
    rate = spark.createDataFrame([(40000.0,)], "rate double")
    r = fees.indexed_fees_daily(ledger_conform(raw), rate).first()
    assert (r.fee_pf, r.fee_av, r.fee_total) == pytest.approx((136000.0, 89000.0, 225000.0))
    none = spark.createDataFrame([], "rate double")
    assert fees.indexed_fees_daily(ledger_conform(raw), none).count() == 0


def test_attach_rate_and_truncation(spark):
    raw = spark.createDataFrame(
        [(dt.datetime(2025, 6, 1), "X", 3.0, 1.6, 1.0), (dt.datetime(2025, 6, 2), "X", 0.0, 1.6, 1.0)],
        "day timestamp_ntz, office_code string, avance_externo_nro_op double, "
        "avance_externo_monto_mm double, seguros_desgravamen_avance_nro_op double")
    conf = ledger_conform(raw)
    daily = sorted(ledger.ledger_daily(conf).collect())
    assert [(r.av_m, r.attach_rate) for r in daily] == [(1, 33.3), (1, 0.0)]
    monthly = ledger.ledger_monthly(conf).first()
    assert (monthly.av_m, monthly.days, monthly.attach_rate) == (3, 2, 66.7)


def test_window_keeps_first_day_of_start_month(spark):
    raw = spark.createDataFrame([(dt.datetime(2025, 2, 28),), (dt.datetime(2025, 3, 1),),
                                 (dt.datetime(2026, 4, 1),)], "day timestamp_ntz")
    kept = ledger.ledger_window(ledger_conform(raw.withColumn("office_code", F.lit("X"))),
                                "2026-03-18")
    assert sorted(r.day for r in kept.collect()) == [dt.date(2025, 3, 1), dt.date(2026, 4, 1)]


def test_fused_agent_monthly_equals_union(spark, sf01):
    from callfunnel.plans import queries
    effort = queries.agent_campaign_activity(spark, sf01)
    union = agents.agent_monthly(queries.sales_allocation(spark, sf01),
                                 queries.orphan_sales(spark, sf01))
    fused = agents.agent_monthly_fused(effort, queries.commissions_clean(spark, sf01))
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, union.collect()))


def test_fused_agent_monthly_edge_cases(spark):
    effort = spark.createDataFrame([("A", 202601, "AVANCE", 0, 0), ("B", 202601, "AVANCE", 3, 1)],
                                   EFFORT)
    sales = spark.createDataFrame([("A", 202601, "AVANCE", 5, 100), ("C", 202601, "TDC", 2, 20),
                                   ("C", 202601, "AVANCE", 1, 10)],
                                  "agent string, period int, campaign string, units bigint, "
                                  "amount bigint")
    rows = sorted(tuple(r) for r in agents.agent_monthly_fused(effort, sales).collect())
    assert rows == [("A", 202601, "AVANCE", 0, 0, 0, 0), ("B", 202601, "AVANCE", 3, 1, 0, 0),
                    ("C", 202601, "AVANCE", 0, 0, 1, 10)]


def test_latest_report_wins_and_copies_collapse(spark):
    t0, t1 = dt.datetime(2026, 1, 6, 8), dt.datetime(2026, 1, 9, 8)
    day = dt.datetime(2026, 1, 5)
    rows = [(day, "X", 10.0, t0), (day, "X", 10.0, t0), (day, "X", 12.0, t1),
            (day, "Y", float("nan"), t0), (None, "X", 99.0, t0)]
    raw = spark.createDataFrame(rows, "day timestamp_ntz, office_code string, "
                                      "avance_externo_nro_op double, reported_at timestamp_ntz")
    got = {r.office_code: (r.av_o, r.reports, r.reported_at)
           for r in ledger.ledger_latest(raw).collect()}
    assert got == {"X": (12.0, 3, t1), "Y": (0.0, 1, t0)}


def test_in_values_quotes_text(spark):
    from callfunnel.functions.text import in_values
    df = spark.createDataFrame([("it's",), ("a\\b",), ("x",)], "c string")
    assert [r.c for r in df.filter(in_values("c", ["it's", "a\\b"])).collect()] == ["it's", "a\\b"]
