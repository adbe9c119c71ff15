"""Month-end nowcast cases: progress, weights, blending, the actual floor and the model."""

import datetime as dt

import pytest

from callfunnel.operators import forecast


def fee_days(spark, months):
    """Daily fee rows: ``months`` maps ``(year, month)`` to ``(days, value)``."""
    rows = []
    for (y, m), (days, value) in months.items():
        for d in range(1, days + 1):
            rows.append((dt.date(y, m, d), f"{y:04d}-{m:02d}", value, value, value))
    return spark.createDataFrame(rows, "day date, month string, fee_pf double, fee_av double, "
                                       "fee_total double")


def by_series(df):
    return {r.series: r for r in df.collect()}


def test_prior_month_and_run_rate(spark):
    daily = fee_days(spark, {(2026, 1): (20, 100.0), (2026, 2): (10, 120.0)})
    w = forecast.blend_weights(daily).first()
    assert (w.weight_run, w.weight_prior, w.weight_seasonal) == (0.6, 0.357, 0.043)
    p = forecast.month_progress(daily).first()
    assert (p.current_month, p.days_so_far, p.mean_days, p.fraction) == ("2026-02", 10, 20.0, 0.5)
    r = by_series(forecast.billing_nowcast(daily))["tot"]
    assert (r.actual, r.projection, r.low, r.high) == (1200, 2257, 2400, 2400)
    assert by_series(forecast.prior_month_projection(daily))["pf"].prev == pytest.approx(2000.0)


def test_no_closed_month_uses_twenty_days(spark):
    daily = fee_days(spark, {(2026, 2): (10, 120.0)})
    assert forecast.month_progress(daily).first().mean_days == 20.0
    assert by_series(forecast.billing_nowcast(daily))["av"].projection == 1543


def test_projection_never_below_actual(spark):
    daily = fee_days(spark, {(2026, 1): (30, 100.0)})
    r = by_series(forecast.billing_nowcast(daily))["pf"]
    assert (r.actual, r.projection) == (3000, 3000)


def test_model_point_is_capped_by_run_rate(spark):
    daily = fee_days(spark, {(2025, 12): (20, 50.0), (2026, 1): (20, 100.0),
                             (2026, 2): (10, 120.0)})
    s = by_series(forecast.seasonal_forecast(daily))["tot"]
    assert s.model_used and s.point == pytest.approx(3000.0)
    assert s.low == pytest.approx(3000.0) and s.high == pytest.approx(3000.0)
    r = by_series(forecast.billing_nowcast_with_model(daily))["tot"]
    assert r.projection == 2283


def test_gap_before_current_month_disables_model(spark):
    daily = fee_days(spark, {(2025, 11): (20, 50.0), (2025, 12): (20, 100.0),
                             (2026, 2): (10, 120.0)})
    s = by_series(forecast.seasonal_forecast(daily))["pf"]
    assert not s.model_used and s.point == s.low == s.high
    plain = by_series(forecast.billing_nowcast(daily))["pf"]
    model = by_series(forecast.billing_nowcast_with_model(daily))["pf"]
    assert plain == model


def test_weights_sum_to_one(spark):
    for days in (1, 5, 14, 20, 31):
        daily = fee_days(spark, {(2026, 1): (20, 1.0), (2026, 3): (days, 1.0)})
        w = forecast.blend_weights(daily).first()
        assert w.weight_run + w.weight_prior + w.weight_seasonal == pytest.approx(1.0, abs=2e-3)


def test_empty_without_fees(spark):
    daily = spark.createDataFrame([], "day date, month string, fee_pf double, fee_av double, "
                                      "fee_total double")
    assert forecast.billing_nowcast(daily).count() == 0
    assert forecast.month_progress(daily).count() == 0


def test_sales_projection_extends_line(spark):
    from callfunnel.operators.conform import ledger_conform
    rows = [(dt.datetime(2025, m, 1), "X", float(10 * m)) for m in range(1, 7)]
    raw = spark.createDataFrame(rows, "day timestamp_ntz, office_code string, "
                                      "avance_externo_nro_op double")
    out = {(r.product, r.horizon): r for r in forecast.sales_projection(ledger_conform(raw)).collect()}
    first = out[("AVANCE", 1)]
    assert first.month == "2025-06" and first.point == pytest.approx(60.0)
    assert out[("AVANCE", 6)].month == "2025-11" and out[("AVANCE", 6)].point == pytest.approx(110.0)
