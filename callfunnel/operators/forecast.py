"""Month-end nowcast of the index-linked fees and the seasonal trend model.

The fee series are small (one value per ledger date), but the plans handle any number of
series in long form ``(series, day, month, value)`` in one pass, and every per-series figure
is an aggregate, so no series is looped over on the driver.  The windows used here run over
the monthly rollup, one row per series and calendar month, so their size is bounded by the
calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import index_month, month_index
from callfunnel.functions.numbers import ratio

FEE_SERIES = (("pf", "fee_pf"), ("av", "fee_av"), ("tot", "fee_total"))


def fee_series(daily: DataFrame, series=FEE_SERIES) -> DataFrame:
    """Daily fees in long form: one row per series and date."""
    entries = F.array(*[F.struct(F.lit(s).alias("series"), F.col(c).alias("value"))
                        for s, c in series])
    return daily.select("day", "month", F.inline(entries))


def _monthly_summary(daily: DataFrame, series=FEE_SERIES) -> DataFrame:
    """One row per series with everything the nowcast and the trend model need.

    The daily fees are first rolled up to one row per series and month (dates and total), a
    table bounded by the calendar.  Over it: the current month C (latest in the data), its
    dates n and total, the mean dates D of the months before C, the previous calendar month's
    daily mean, and a least-squares line through the closed months' totals with its
    residual spread and the mean actual-to-line ratio of C's calendar month.  The line is a
    window aggregate per series, so residuals and ratios come out of the same pass.
    """
    monthly = (fee_series(daily, series).groupBy("series", "month")
               .agg(F.count(F.lit(1)).alias("days"), F.sum("value").alias("total")))
    everything = Window.partitionBy()
    per_series = Window.partitionBy("series")
    month_k = month_index(F.col("month"))
    rows = (monthly.withColumn("current_month", F.max("month").over(everything))
            .withColumn("k", month_k)
            .withColumn("c_idx", month_index(F.col("current_month"))))
    closed = F.col("month") < F.col("current_month")
    y, k = F.when(closed, F.col("total")), F.when(closed, F.col("k"))
    fitted = (rows.withColumn("_slope", F.regr_slope(y, k).over(per_series))
              .withColumn("_icpt", F.regr_intercept(y, k).over(per_series)))
    line = F.col("_icpt") + F.col("_slope") * F.col("k")
    current = F.col("month") == F.col("current_month")
    previous = F.col("k") == F.col("c_idx") - 1
    same_moy = closed & (F.col("k") % 12 == F.col("c_idx") % 12)
    summary = fitted.groupBy("series", "current_month", "c_idx", "_slope", "_icpt").agg(
        F.max(F.when(current, F.col("days"))).cast("double").alias("n"),
        F.avg(F.when(closed, F.col("days"))).alias("_d"),
        F.max(F.when(current, F.col("total"))).alias("actual"),
        F.max(F.when(previous, F.col("total") / F.col("days"))).alias("_prev_mean"),
        F.count(F.when(closed, F.lit(1))).alias("_months"),
        F.max(F.when(closed, F.col("k"))).alias("_last"),
        F.stddev_pop(F.when(closed, F.col("total") - line)).alias("_sd"),
        F.avg(F.when(same_moy, F.try_divide(F.col("total"), line))).alias("_factor"))
    return _paced(summary)


def _paced(rows: DataFrame) -> DataFrame:
    """Add the mean dates ``D`` of a closed month, the progress ``f`` and the projections at the
    current month's pace (``run``) and at the previous month's (``prev``)."""
    span = F.greatest(F.col("D"), F.col("n"))
    return (rows
            .withColumn("D", F.coalesce(F.col("_d"), F.lit(params.DEFAULT_MONTH_DAYS)))
            .withColumn("f", F.col("n") / F.col("D"))
            .withColumn("run", F.col("actual") / F.col("n") * span)
            .withColumn("prev", F.coalesce(F.col("_prev_mean") * span, F.lit(0.0))))


def month_progress(daily: DataFrame) -> DataFrame:
    """How far the current fee month has progressed: dates so far against mean closed-month
    dates (identical for every series, so one row)."""
    return (_monthly_summary(daily).select(
        "current_month", F.col("n").cast("bigint").alias("days_so_far"),
        F.bround("D", 1).alias("mean_days"), F.bround("f", 4).alias("fraction")).distinct())


def run_rate_projection(daily: DataFrame) -> DataFrame:
    """Each series projected to month end at the current month's daily pace."""
    return _monthly_summary(daily).select("series", "actual", "run")


def prior_month_projection(daily: DataFrame) -> DataFrame:
    """Each series projected to month end at the previous calendar month's daily pace (0 when
    that month has no dates)."""
    return _monthly_summary(daily).select("series", "prev")


def _weights(f: Column) -> tuple[Column, Column, Column]:
    """Run-rate, prior-month and seasonal weights for progress ``f``, normalised to sum to 1."""
    s = F.when(f < params.SEASONAL_FADE,
               params.SEASONAL_WEIGHT * (1 - f / params.SEASONAL_FADE)).otherwise(F.lit(0.0))
    r = F.least(F.lit(params.RUN_WEIGHT_CAP), params.RUN_WEIGHT_SLOPE * f)
    p = F.greatest(F.lit(params.PRIOR_WEIGHT_FLOOR), 1 - r - s)
    total = r + p + s
    return r / total, p / total, s / total


def blend_weights(daily: DataFrame) -> DataFrame:
    """Weights of the run-rate, prior-month and seasonal projections for the month's progress."""
    r, p, s = _weights(F.col("f"))
    return (_monthly_summary(daily).select(F.bround(r, 3).alias("weight_run"),
                                           F.bround(p, 3).alias("weight_prior"),
                                           F.bround(s, 3).alias("weight_seasonal")).distinct())


def _with_model(summary: DataFrame) -> DataFrame:
    """Add the seasonal point and interval: the model needs at least two closed months and the
    month just before the current one; the seasonal factor applies from 24 closed months.
    The point is capped at 1.25 times a positive run rate; the interval is not capped.
    Without the model, point and interval equal the run rate."""
    usable = ((F.col("_months") >= params.MIN_CLOSED_MONTHS)
              & (F.col("_last") == F.col("c_idx") - 1))
    used = F.coalesce(usable, F.lit(False))
    factor = F.when(F.col("_months") >= params.SEASONAL_MIN_MONTHS,
                    F.coalesce(F.col("_factor"), F.lit(1.0))).otherwise(F.lit(1.0))
    point = (F.col("_icpt") + F.col("_slope") * F.col("c_idx")) * factor
    capped = F.when(F.col("run") > 0, F.least(point, params.FORECAST_CAP * F.col("run"))) \
        .otherwise(point)
    half = params.INTERVAL_Z * F.col("_sd")
    return (summary.withColumn("model_used", used)
            .withColumn("point", F.when(used, capped).otherwise(F.col("run")))
            .withColumn("low", F.when(used, point - half).otherwise(F.col("run")))
            .withColumn("high", F.when(used, point + half).otherwise(F.col("run"))))


def seasonal_forecast(daily: DataFrame) -> DataFrame:
    """Trend with yearly seasonality fitted to each series' closed months, forecasting the
    current month with a 90% interval."""
    return _with_model(_monthly_summary(daily)).select("series", "model_used", "point", "low",
                                                       "high")


def _blend(point: str) -> Column:
    r, p, s = _weights(F.col("f"))
    return r * F.col("run") + p * F.col("prev") + s * F.col(point)


def _nowcast(rows: DataFrame, point: str, low: str, high: str) -> DataFrame:
    r, p, s = _weights(F.col("f"))
    actual = F.coalesce(F.col("actual"), F.lit(0.0))
    blend = _blend(point)
    return rows.select(
        "series", F.col("current_month").alias("month"),
        F.bround(actual, 0).cast("bigint").alias("actual"),
        F.bround(F.greatest(blend, actual), 0).cast("bigint").alias("projection"),
        F.bround(F.greatest(F.col(low), actual), 0).cast("bigint").alias("low"),
        F.bround(F.col(high), 0).cast("bigint").alias("high"),
        F.bround(r, 3).alias("weight_run"), F.bround(p, 3).alias("weight_prior"),
        F.bround(s, 3).alias("weight_seasonal"), F.bround("f", 4).alias("fraction"))


def billing_nowcast(daily: DataFrame) -> DataFrame:
    """Month-end fee nowcast per series, blending run-rate and prior-month projections (the
    seasonal share goes to the run rate), never below the actual so far."""
    return _nowcast(_monthly_summary(daily), "run", "run", "run")


def _replayed(daily: DataFrame) -> DataFrame:
    """The nowcast as it would have been on every date, later dates never counting.

    ``n`` numbers the dates of a month, ``actual`` is what it had brought by then, ``_outcome`` what it
    finally brought and ``_latest`` the month still open.  The windows go over one row per series and
    date or month.
    """
    month = Window.partitionBy("series", "month")
    so_far = month.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dates = fee_series(daily).select(
        "series", "month", "day", F.count(F.lit(1)).over(so_far).cast("double").alias("n"),
        F.sum("value").over(so_far).alias("actual"))
    by_month = Window.partitionBy("series").orderBy("k")
    months = (dates.groupBy("series", "month")
              .agg(F.max("n").alias("days"), F.max_by("actual", "day").alias("total"))
              .withColumn("k", month_index(F.col("month")))
              .select("series", "month", "k", "days", F.col("total").alias("_outcome"),
                      F.avg("days").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
                      .alias("_d"),
                      F.first(F.col("total") / F.col("days")).over(by_month.rangeBetween(-1, -1))
                      .alias("_prev_mean"),
                      F.max("month").over(Window.partitionBy("series")).alias("_latest")))
    return _paced(dates.join(months, ["series", "month"])).withColumn(
        "projection", _pesos(F.greatest(_blend("run"), F.col("actual"))))


def _pesos(value: Column) -> Column:
    return F.bround(value, 0).cast("bigint")


def nowcast_backtest(daily: DataFrame) -> DataFrame:
    """The nowcast of every date of the closed months, and its error relative to the outcome."""
    rows = _replayed(daily).filter(F.col("month") < F.col("_latest")).select(
        F.col("day").alias("cutoff"), "month", "series", F.bround("f", 4).alias("fraction"),
        "projection", _pesos(F.col("run")).alias("run"), _pesos(F.col("prev")).alias("prior"),
        _pesos(F.col("_outcome")).alias("outcome"))
    return rows.select("*", *[
        (ratio(F.col(c), F.col("outcome")) - 1).alias(name)
        for c, name in (("projection", "error"), ("run", "run_error"), ("prior", "prior_error"))])


def nowcast_interval(daily: DataFrame, percent: int = params.INTERVAL_PERCENT,
                     least: int = params.INTERVAL_MIN_ERRORS) -> DataFrame:
    """A range around the nowcast of every date of the closed months and of the latest date.

    Its width comes from how far the nowcast was out at the same date, counted from the start of the
    month, of earlier months: that many of the past errors are within it that ``percent`` of new ones
    should be, too.  With fewer than ``least`` of them there is no range.  Projections of 0 and those
    made without a month before say nothing.  ``covered`` tells whether the outcome lay within.
    """
    closed = F.col("month") < F.col("_latest")
    latest = ~closed & (F.col("n") == F.col("days"))
    outcome = F.when(closed, _pesos(F.col("_outcome")))
    telling = (F.col("projection") != 0) & F.col("_prev_mean").isNotNull()
    earlier = (Window.partitionBy("series", "n").orderBy("k")
               .rangeBetween(Window.unboundedPreceding, -1))  # one row for each month
    rows = (_replayed(daily).withColumn("outcome", outcome)
            .withColumn("miss", F.when(telling, F.abs(F.col("outcome") / F.col("projection") - 1)))
            .withColumn("misses", F.array_sort(F.collect_list("miss").over(earlier)))
            .filter(closed | latest).withColumn("past", F.size("misses")))
    place = F.floor((percent * (F.col("past") + 1) + 99) / 100).cast("int")
    margin = F.when(F.col("past") >= least, F.get("misses", place - 1))

    def bound(factor: Column) -> Column:
        reached = _pesos(F.col("actual"))
        return F.when(F.col("margin").isNotNull(),
                      F.greatest(_pesos(F.col("projection") * factor), reached))

    return rows.withColumn("margin", margin).select(
        F.col("day").alias("cutoff"), "month", "series", "projection", "margin",
        bound(1 - F.col("margin")).alias("low"), bound(1 + F.col("margin")).alias("high"),
        "outcome").withColumn("covered", F.col("outcome").between(F.col("low"), F.col("high")))


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """How many ranges of each series can be judged, and the share of them that held."""
    return intervals.filter(F.col("covered").isNotNull()).groupBy("series").agg(
        F.count(F.lit(1)).alias("ranges"), F.avg(F.col("covered").cast("int")).alias("held"))


def billing_nowcast_with_model(daily: DataFrame) -> DataFrame:
    """Month-end fee nowcast that blends in the seasonal forecast and takes its interval."""
    return _nowcast(_with_model(_monthly_summary(daily)), "point", "low", "high")


def sales_projection(ledger: DataFrame, series=params.PROJECTION_SERIES,
                     horizon: int = params.PROJECTION_HORIZON) -> DataFrame:
    """The bank's monthly operations per product projected for the ``horizon`` months after the
    last closed month, with the trend model of ``seasonal_forecast`` (no cap).

    Closed months are those before the latest month in the data; a product needs two of them.
    """
    entries = F.array(*[F.struct(F.lit(p).alias("product"), F.col(r).alias("value"))
                        for p, r in series])
    monthly = (ledger.select("month", F.inline(entries))
               .groupBy("product", "month").agg(F.sum("value").alias("y")))
    rows = (monthly.withColumn("_latest", F.max("month").over(Window.partitionBy()))
            .filter(F.col("month") < F.col("_latest"))
            .withColumn("k", month_index(F.col("month"))))
    per_product = Window.partitionBy("product")
    fitted = (rows.withColumn("_slope", F.regr_slope("y", "k").over(per_product))
              .withColumn("_icpt", F.regr_intercept("y", "k").over(per_product)))
    line = F.col("_icpt") + F.col("_slope") * F.col("k")
    fitted = fitted.withColumn("_res", F.col("y") - line) \
        .withColumn("_ratio", F.try_divide(F.col("y"), line))
    fit = fitted.groupBy("product", "_slope", "_icpt").agg(
        F.count(F.lit(1)).alias("_months"), F.max("k").alias("_last"),
        F.stddev_pop("_res").alias("_sd"))
    factors = (fitted.groupBy("product", (F.col("k") % 12).alias("_moy"))
               .agg(F.avg("_ratio").alias("_factor")))
    ahead = (fit.filter(F.col("_months") >= params.MIN_CLOSED_MONTHS)
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
             .withColumn("_k", F.col("_last") + F.col("horizon"))
             .withColumn("_moy", F.col("_k") % 12)
             .join(factors, ["product", "_moy"], "left"))
    factor = F.when(F.col("_months") >= params.SEASONAL_MIN_MONTHS,
                    F.coalesce(F.col("_factor"), F.lit(1.0))).otherwise(F.lit(1.0))
    point = (F.col("_icpt") + F.col("_slope") * F.col("_k")) * factor
    half = params.INTERVAL_Z * F.col("_sd")
    return ahead.select("product", F.col("horizon").cast("int"),
                        index_month(F.col("_k")).alias("month"),
                        point.alias("point"), (point - half).alias("low"),
                        (point + half).alias("high"))
