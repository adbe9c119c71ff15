"""A monthly model with a trend that may change and a yearly season, tried on every past month.

A series has a row for each month, so one task fits a series as often as it has months, and Spark deals
the series out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import month_index
from callfunnel.operators.forecast import fee_series
from callfunnel.session import ship_code

FORECAST = ("series string, month string, forecast double, low double, high double, "
            "baseline double, outcome double")


def _trend(at: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """One column each for level, slope and the change of slope at every break."""
    return np.column_stack([np.ones_like(at), at, *(np.maximum(0, at - b) for b in breaks)])


def _season(months: np.ndarray) -> np.ndarray:
    angles = 2 * np.pi * np.outer(months, np.arange(1, params.SEASON_WAVES + 1)) / 12
    return np.hstack([np.sin(angles), np.cos(angles)])


def _solve(x: np.ndarray, y: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Least squares with each coefficient held to 0 as by ``prior`` more months that say so."""
    return np.linalg.solve(x.T @ x + np.diag(prior + 1e-9), x.T @ y)


def fit_and_forecast(months: np.ndarray, values: np.ndarray, ahead: int) -> tuple[float, float]:
    """The value expected in month ``ahead``, and the standard error of the months fitted.

    Months are numbered throughout the years.  Trend and season multiply, so each is fitted in turn to
    what the other leaves.  Few months say little about slopes and seasons, which then stay small.
    """
    scale = np.abs(values).mean() or 1.0
    years, next_year = (months - months[0]) / 12, (ahead - months[0]) / 12
    breaks = np.linspace(0, years[-1] * params.TREND_BREAK_REACH, params.TREND_BREAKS + 2)[1:-1]
    trend = _trend(years, breaks)
    season, y = _season(months), values / scale
    prior = np.array([0, params.SLOPE_PRIOR] + [params.BREAK_PRIOR] * len(breaks), float)
    factor = np.ones(len(y))
    for _ in range(params.FIT_TURNS):
        slopes = _solve(trend * factor[:, None], y, prior)
        level = trend @ slopes
        waves = _solve(season * level[:, None], y - level,
                       np.full(season.shape[1], params.SEASON_PRIOR))
        factor = 1 + season @ waves
    next_level = _trend(np.array([next_year]), breaks) @ slopes
    forecast = scale * (next_level * (1 + _season(np.array([ahead])) @ waves))[0]
    spread = scale * np.sqrt(((y - level * factor) ** 2).sum() / max(1, len(y) - 2))
    return float(forecast), float(spread)


def trend_line(months: np.ndarray, values: np.ndarray, ahead: int) -> float:
    """The present model: a straight line, times how that month of earlier years stood to it."""
    slope, level = np.polyfit(months - ahead, values, 1)
    line, same = level + slope * (months - ahead), months % 12 == ahead % 12
    factors = values[same & (line != 0)] / line[same & (line != 0)]
    return float(level * (factors.mean() if len(values) >= params.SEASONAL_MIN_MONTHS
                          and len(factors) else 1))


def seasonal_model_forecast(daily: DataFrame) -> DataFrame:
    """Each month's fees as expected from all earlier months, from a series' third month on.

    ``low`` and ``high`` hold 90% of outcomes if errors are normal.  ``baseline`` is what the straight
    trend line expected, and ``outcome`` what the month brought, null for the latest.
    """
    ship_code("callfunnel")
    monthly = fee_series(daily).groupBy("series", "month").agg(F.sum("value").alias("value"))

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        months, values = rows["k"].to_numpy("int64"), rows["value"].to_numpy("float64")
        found = []
        for n in range(2, len(rows)):
            earlier = months[:n], values[:n], int(months[n])
            forecast, spread = fit_and_forecast(*earlier)
            half = params.INTERVAL_Z * spread
            found.append((rows["series"].iloc[0], rows["month"].iloc[n], forecast, forecast - half,
                          forecast + half, trend_line(*earlier),
                          values[n] if n + 1 < len(rows) else None))
        return pd.DataFrame(found, columns=[c.split()[0] for c in FORECAST.split(", ")])

    return monthly.withColumn("k", month_index(F.col("month"))).groupBy("series").applyInPandas(
        replay, FORECAST)


def model_errors(forecasts: DataFrame) -> DataFrame:
    """Mean relative error of the model and of the trend line for each series, on months above 0."""
    def error(name: str):
        return F.avg(F.abs(F.col(name) / F.col("outcome") - 1)).alias(f"{name}_error")

    return forecasts.filter(F.col("outcome") > 0).groupBy("series").agg(
        F.count(F.lit(1)).alias("months"), error("forecast"), error("baseline"))
