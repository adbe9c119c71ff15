"""Index-linked fee model: refinancing and cash-advance operations priced at the index rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel import params


def indexed_fees_daily(ledger: DataFrame, rate: DataFrame) -> DataFrame:
    """Per ledger date, summed over offices, copies and corrections: operations, amounts and
    the fee of each product at the index rate.

    ``rate`` is the one-row rate in force (column ``rate``); with no row the result is empty.
    Amounts are used as stored: the bank's headers say millions but the values are pesos.
    """
    daily = (ledger.groupBy("day")
             .agg(*[F.sum(c).alias(c) for c in ("pf_o", "pf_m", "av_o", "av_m")]))
    r = F.col("_rate")
    fee_pf = F.col("pf_o") * params.FEE_PF_RATE_SHARE * r + F.col("pf_m") * params.FEE_PF_AMOUNT_SHARE
    fee_av = F.col("av_o") * params.FEE_AV_RATE_SHARE * r + F.col("av_m") * params.FEE_AV_AMOUNT_SHARE
    priced = daily.crossJoin(F.broadcast(rate.select(F.col("rate").alias("_rate"))))
    return priced.select(
        "day", F.date_format("day", "yyyy-MM").alias("month"),
        "pf_o", "pf_m", "av_o", "av_m",
        fee_pf.alias("fee_pf"), fee_av.alias("fee_av"), (fee_pf + fee_av).alias("fee_total"))


def indexed_fees_monthly(daily: DataFrame) -> DataFrame:
    """Monthly sums of the daily fees, rounded to pesos, flagging the latest month in the data."""
    monthly = daily.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        *[F.sum(c).alias(c) for c in ("pf_o", "pf_m", "av_o", "av_m")],
        *[F.bround(F.sum(c), 0).cast("bigint").alias(c) for c in ("fee_pf", "fee_av", "fee_total")])
    latest = F.broadcast(monthly.agg(F.max("month").alias("_latest")))
    return monthly.crossJoin(latest).select(
        "month", "days", "pf_o", "pf_m", "av_o", "av_m", "fee_pf", "fee_av", "fee_total",
        (F.col("month") == F.col("_latest")).alias("is_current"))
