"""Comparisons, rates and overviews on small hand-built tables with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callfunnel.operators import agents, billing, forecast, funnel, insights, tariffs
from callfunnel.params import LEDGER_ROLES

FUNNEL = ("period int, campaign string, attempts bigint, contacts bigint, commitments bigint, "
          "amount bigint")


def ledger_months(spark, *rows):
    """Monthly ledger figures; roles that a row leaves out are 0."""
    return spark.createDataFrame([(m, *[figures.get(r, 0) for r in LEDGER_ROLES])
                                  for m, figures in rows],
                                 "month string, " + ", ".join(f"{r} bigint" for r in LEDGER_ROLES))


def test_monthly_comparison_skips_gaps_and_periods_that_are_no_month(spark):
    rows = [(202511, "A", 10, 0, 0, 0), (202512, "A", 20, 0, 0, 0), (202513, "A", 99, 0, 0, 0),
            (202602, "A", 40, 0, 0, 0)]
    got = {r.period: (r.previous, r.avg3) for r in insights.monthly_comparison(
        spark.createDataFrame(rows, FUNNEL)).where("kpi = 'attempts'").collect()}
    assert got == {202511: (None, None), 202512: (10, 10.0), 202513: (None, None),
                   202602: (None, 15.0)}


def test_conversion_and_alerts(spark):
    rows = [(p, "AVANCE", 100, c, 10, 0) for p, c in
            ((202511, 50), (202512, 50), (202513, 1), (202601, 44), (202602, 48))]
    conversion = insights.funnel_conversion(
        spark.createDataFrame(rows, FUNNEL), ledger_months(spark, ("2026-01", {"av_o": 5})))
    january = conversion.where("period = 202601").first()
    assert (january.contact_rate, january.realisation) == (0.44, 0.5)
    assert january.commitment_rate == pytest.approx(10 / 44)
    alerts = [(r.period, r.kpi, r.baseline) for r in insights.kpi_alerts(conversion).collect()]
    assert alerts == [(202601, "contact_rate", 0.5)]


def test_overview_keeps_every_funnel_row(spark):
    rows = spark.createDataFrame([(202601, "AVANCE", 9, 3, 2, 70), (202602, "AVANCE", 8, 1, 0, 0)],
                                 FUNNEL)
    records = spark.createDataFrame([(202601, "AVANCE", 30)],
                                    "period int, campaign string, records bigint")
    sales = spark.createDataFrame([(202601, "AVANCE", 1, 10), (202601, "AVANCE", 2, 20)],
                                  "period int, campaign string, units bigint, amount bigint")
    scores = spark.createDataFrame([(202602, "AVANCE", 88.5, 2)],
                                   "period int, campaign string, mean_score double, scored bigint")
    got = sorted(tuple(r) for r in insights.campaign_monthly_overview(
        rows, records, sales, ledger_months(spark, ("2026-01", {"av_o": 5})), scores).collect())
    assert got == [(202601, "AVANCE", 9, 3, 2, 70, 30, 3, 30, 5, None, 0),
                   (202602, "AVANCE", 8, 1, 0, 0, 0, 0, 0, None, 88.5, 2)]


def test_billing_sums_stay_whole_and_grow_by_month(spark):
    lines = spark.createDataFrame(
        [(1, m, "WEB", 0.1, 1.0) for m in ["2025-12"] * 10 + ["2026-01"] * 20]
        + [(1, "2025-13", "WEB", 5.0, 0.0), (1, "2026-01", None, 9.0, 9.0)],
        "work_order bigint, month string, portfolio string, provisioned double, invoiced double")
    monthly = billing.billing_monthly(lines)
    got = {r.month: (r.provisioned, r.invoiced, r.difference, r.ratio, r.growth)
           for r in billing.billing_variance(monthly).collect()}
    assert got == {"2025-12": (1, 10, 9, 10.0, None), "2026-01": (2, 20, 18, 10.0, 1.0),
                   "2025-13": (5, 0, -5, 0.0, None)}


def test_correlation_counts_a_month_once(spark):
    rows = [(1, f"2026-0{m}", "P", p, m, 4 - m) for m in (1, 2, 3) for p in (m, m)]
    got = billing.source_correlation(spark.createDataFrame(
        rows, "work_order bigint, month string, product string, provisioned bigint, "
              "commitments bigint, client_operations bigint")).first()
    assert (got.months, round(got.corr_own_client, 9), round(got.corr_own_billing, 9)) == (3, -1, 1)


def test_top_agents_rank_cards_on_units(spark):
    rows = [("A", 202601, c, 1, 0, u, a) for c, u, a in (("TDC TITULAR", 1, 900), ("AVANCE", 1, 900))]
    rows += [("B", 202601, c, 1, 0, u, a) for c, u, a in (("TDC TITULAR", 5, 10), ("AVANCE", 5, 10))]
    best = agents.top_agents_by_campaign(spark.createDataFrame(
        rows, "agent string, period int, campaign string, attempts bigint, contacts bigint, "
              "units bigint, amount bigint")).where("rank = 1").collect()
    assert {r.campaign: r.agent for r in best} == {"TDC TITULAR": "B", "AVANCE": "A"}


def test_funnel_history_adds_up_arrivals(spark):
    first, late = dt.datetime(2026, 2, 1, 9), dt.datetime(2026, 2, 20, 8)
    rows = [(202601, "AVANCE", 3, 1, 0, 0, first), (202601, "AVANCE", 3, 1, 0, 0, first),
            (202601, "AVANCE", 6, 0, 0, 5, late)]
    got = sorted((str(r.known_on), r.attempts, r.arrived, r.completeness)
                 for r in funnel.funnel_history(spark.createDataFrame(
                     rows, FUNNEL + ", loaded_at timestamp_ntz")).collect())
    assert got == [("2026-02-01", 6, 2, 0.5), ("2026-02-20", 12, 1, 1.0)]


def test_copies_and_corrections_change_only_the_billed_invoice(spark):
    day, early, late = dt.date(2026, 1, 5), dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 9)
    columns = "day date, month string, office_code string, reported_at timestamp_ntz, " + \
        ", ".join(f"{r} double" for r in LEDGER_ROLES)

    def line(*reports):
        rows = [(day, "2026-01", "1", at, *[n if r == "av_o" else 0.0 for r in LEDGER_ROLES])
                for at, n in reports]
        got = tariffs.invoice_corrections(spark.createDataFrame(rows, columns),
                                          tariffs=(("AVANCE", "av_o", 2.0),)).first()
        return got.billed_ops, got.valid_ops, got.billed_fee, got.valid_fee, got.credit

    assert line((early, 10.0), (late, 4.0)) == (14, 4, 28, 8, 20)
    assert line((early, 10.0), (late, 4.0), (late, 4.0)) == (18, 4, 36, 8, 28)


def test_later_dates_never_change_an_earlier_nowcast(spark):
    days = [dt.date(2025, 12, 1) + dt.timedelta(days=3 * i) for i in range(35)]
    daily = spark.createDataFrame([(d, f"{d:%Y-%m}", float(i % 7 + 1), 2.0, 0.0)
                                   for i, d in enumerate(days)],
                                  "day date, month string, fee_pf double, fee_av double, fee_total double")
    every = {(r.cutoff, r.series): r for r in forecast.nowcast_backtest(daily).collect()}
    assert {r.month for r in every.values()} == {"2025-12", "2026-01", "2026-02"}
    assert all(r.error is None for (_, series), r in every.items() if series == "tot")
    cutoff = dt.date(2026, 1, 12)
    for r in forecast.billing_nowcast(daily.where(F.col("day") <= cutoff)).collect():
        replayed = every[cutoff, r.series]
        assert (replayed.projection, replayed.fraction) == (r.projection, r.fraction)


def test_headcount_estimate_of_many_agents(spark):
    rows = spark.range(20000).selectExpr(
        "202601 period", "date'2026-01-05' day", "concat('EJ', id % 8000) agent")
    estimate = agents.headcount_daily_approx(rows).first().agents
    assert abs(estimate - 8000) <= 0.05 * 8000
