"""Index rate: typed observations from stored service replies, and the rate in force per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.numbers import parse_decimal, parse_local_decimal


def payload_rate() -> Column:
    """The rate in a stored reply, null when there is none that can be read."""
    value = F.get_json_object("payload", "$.Series.Obs[0].value")
    other = F.translate(F.get_json_object("payload", "$.serie[0].valor"), ",", ".")
    return F.when(F.col("feed") == "primary",
                  F.coalesce(parse_decimal(value), parse_local_decimal(value))) \
        .otherwise(parse_decimal(other))


def rates_from_payloads(responses: DataFrame) -> DataFrame:
    """One typed observation per stored reply.

    Primary replies carry ``Series.Obs[0].value`` for the requested day, in plain or local
    (``40.844,79``) notation.  Secondary replies carry ``serie[0].valor`` with a decimal comma
    and their own date in ``serie[0].fecha``.  No plausibility check is applied here.
    """
    primary = F.col("feed") == "primary"
    s_day = F.substring(F.get_json_object("payload", "$.serie[0].fecha"), 1, 10).try_cast("date")
    return responses.select(
        "response_id", "feed", "requested_day",
        F.when(primary, F.col("requested_day")).otherwise(s_day).alias("rate_day"),
        payload_rate().alias("rate"), "received_at")


def rate_as_of(rates: DataFrame, days: DataFrame, lookback: int = params.RATE_LOOKBACK_DAYS,
               low: float = params.RATE_MIN, high: float = params.RATE_MAX) -> DataFrame:
    """The rate in force on each day of ``days`` (column ``day``).

    The latest plausible primary value published from ``lookback`` days before up to the day
    wins; ties go to the latest reply.  Without one, the latest secondary value dated on or
    before the day is used, unchecked.  The primary lookup is an equi-join on the day after
    expanding each value over the days it can serve; the secondary lookup carries the last
    value forward over the calendar of days, which holds one row per date.
    """
    prio = F.struct("rate_day", "received_at", "response_id")
    primary = (rates.filter((F.col("feed") == "primary") & (F.col("rate") > low)
                            & (F.col("rate") < high))
               .select("rate", "rate_day", "received_at", "response_id",
                       F.explode(F.sequence(F.lit(0), F.lit(lookback))).alias("_k"))
               .withColumn("day", F.date_add("rate_day", F.col("_k"))))
    best_primary = (days.join(primary, "day", "inner").groupBy("day")
                    .agg(F.max_by(F.struct("rate", "rate_day"), prio).alias("_p")))
    secondary = (rates.filter((F.col("feed") == "secondary") & F.col("rate").isNotNull()
                              & F.col("rate_day").isNotNull())
                 .groupBy(F.col("rate_day").alias("day"))
                 .agg(F.max_by(F.struct("rate", "rate_day"), prio).alias("_s")))
    calendar = (days.select("day").unionByName(secondary.select("day")).distinct()
                .join(secondary, "day", "left"))
    carried = calendar.withColumn(
        "_s", F.last("_s", ignorenulls=True).over(
            Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    resolved = (days.join(best_primary, "day", "left").join(carried, "day", "left"))
    chosen = F.coalesce(
        F.when(F.col("_p").isNotNull(), F.struct(F.col("_p.rate").alias("rate"),
                                                  F.col("_p.rate_day").alias("rate_day"),
                                                  F.lit("primary").alias("source"))),
        F.when(F.col("_s").isNotNull(), F.struct(F.col("_s.rate").alias("rate"),
                                                  F.col("_s.rate_day").alias("rate_day"),
                                                  F.lit("secondary").alias("source"))))
    return (resolved.select("day", chosen.alias("_c")).filter(F.col("_c").isNotNull())
            .select("day", "_c.rate", "_c.rate_day", "_c.source"))


def rate_on_day(rates: DataFrame, day, lookback: int = params.RATE_LOOKBACK_DAYS,
                low: float = params.RATE_MIN, high: float = params.RATE_MAX) -> DataFrame:
    """The rate in force on one requested ``day``, by the rules of ``rate_as_of``, as one row
    (none when the day was never requested or no value resolves).  A single aggregate over
    the typed replies: each candidate set is a conditional ``max_by``."""
    d = F.lit(day).cast("date")
    primary = ((F.col("feed") == "primary") & (F.col("rate") > low) & (F.col("rate") < high)
               & F.col("rate_day").between(F.date_sub(d, lookback), d))
    secondary = ((F.col("feed") == "secondary") & F.col("rate").isNotNull()
                 & (F.col("rate_day") <= d))
    prio = F.struct("rate_day", "received_at", "response_id")
    value = F.struct("rate", "rate_day")
    best = rates.agg(
        F.max_by(value, F.when(primary, prio)).alias("_p"),
        F.max_by(value, F.when(secondary, prio)).alias("_s"),
        F.max(F.col("requested_day") == d).alias("_asked"))
    chosen = F.when(F.col("_p").isNotNull(),
                    F.struct(F.col("_p.rate"), F.col("_p.rate_day"), F.lit("primary").alias("source"))) \
        .otherwise(F.when(F.col("_s").isNotNull(),
                          F.struct(F.col("_s.rate"), F.col("_s.rate_day"),
                                   F.lit("secondary").alias("source"))))
    return (best.filter(F.col("_asked")).select(d.alias("day"), chosen.alias("_c"))
            .filter(F.col("_c").isNotNull()).select("day", "_c.rate", "_c.rate_day", "_c.source"))


def request_days(responses: DataFrame) -> DataFrame:
    """Distinct requested days of the stored replies."""
    return responses.select(F.col("requested_day").alias("day")).distinct()
