"""The seasonal model follows changes of trend and errs less than the straight line."""

import datetime as dt

import numpy as np
import pytest

from callfunnel.operators.forecast import seasonal_forecast
from callfunnel.operators.seasonal import fit_and_forecast, seasonal_model_forecast, trend_line
from callfunnel.plans import jobs


def test_changing_trend_and_season():
    months = np.arange(24_000, 24_072)
    n = np.arange(72)
    level = 100 + 2 * n - 3.5 * np.maximum(0, n - 40)
    values = level * (1 + 0.2 * np.sin(2 * np.pi * months / 12)) * (
        1 + np.random.default_rng(1).normal(0, 0.02, 72))
    def errors(model):
        return np.array([model(months[:n], values[:n], months[n]) / values[n] - 1
                         for n in range(24, 72)])
    own = errors(lambda *x: fit_and_forecast(*x)[0])
    assert np.abs(own).mean() < 0.8 * np.abs(errors(trend_line)).mean()
    held = [abs(f - values[n]) <= 1.645 * s for n in range(24, 40)
            for f, s in [fit_and_forecast(months[:n], values[:n], months[n])]]
    assert np.mean(held) >= 0.6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_errors_on_closed_months(spark, request, tmp_path, folder):
    rows = jobs.seasonal_model_forecast(spark, request.getfixturevalue(folder),
                                        str(tmp_path)).toPandas()
    assert (rows["low"] <= rows["forecast"]).all() and (rows["forecast"] <= rows["high"]).all()
    run = jobs.latest_run(spark, str(tmp_path), "seasonal_model_forecast")
    written = {r.series: r for r in spark.read.parquet(f"{run}/errors").collect()}
    for name, series in rows[rows["outcome"] > 0].groupby("series"):
        own, line = ((series[c] / series["outcome"] - 1).abs().mean() for c in ("forecast", "baseline"))
        assert len(series) >= 10 and own <= 1.1 * line
        assert (written[name].forecast_error, written[name].baseline_error) == pytest.approx((own, line))


def daily(spark, totals):
    """Fees of one day in each month from 2020 on, made up for the test."""
    days = [dt.date(2020 + n // 12, n % 12 + 1, 5) for n in range(len(totals))]
    return spark.createDataFrame(
        [(d, f"{d:%Y-%m}", float(x), float(x), float(x)) for d, x in zip(days, totals)],
        "day date, month string, fee_pf double, fee_av double, fee_total double")


def test_later_months_change_nothing_and_the_line_is_the_present_one(spark):
    totals = [100 + 3 * n + 20 * (n % 12 == 5) for n in range(31)]
    full = {(r.series, r.month): r for r in seasonal_model_forecast(daily(spark, totals)).collect()}
    cut = seasonal_model_forecast(daily(spark, [*totals[:20], 9e9])).collect()
    assert len(full) == 3 * 29 and len(cut) == 3 * 19
    for r in cut:
        assert r.forecast == full[r.series, r.month].forecast
        assert r.baseline == full[r.series, r.month].baseline
    present = seasonal_forecast(daily(spark, totals)).first().point
    assert full["pf", "2022-07"].baseline == pytest.approx(present)
    assert full["pf", "2022-07"].outcome is None
    assert seasonal_model_forecast(daily(spark, [0, 0, 0, 0])).count() == 6
    assert seasonal_model_forecast(daily(spark, [5, 5])).count() == 0
