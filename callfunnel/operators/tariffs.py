"""Tariff billing model: the bank's monthly operations priced at fixed unit tariffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.numbers import truncate


def tariff_lines(ledger: DataFrame, tariffs=params.TARIFFS) -> DataFrame:
    """Per month and product over all history: operations (month sum truncated), tariff, fee.

    The month sums are computed once in a wide aggregate and then turned into one row per
    product, so the ledger is scanned a single time.
    """
    roles = sorted({r for _, r, _ in tariffs})
    sums = ledger.groupBy("month").agg(*[F.sum(r).alias(r) for r in roles])
    entries = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(p).alias("product"),
                                 truncate(F.col(r)).alias("ops"),
                                 F.lit(float(t)).alias("tariff"))
                        for i, (p, r, t) in enumerate(tariffs)])
    lines = sums.select("month", F.inline(entries))
    return lines.select("month", "product", "ops", "tariff",
                        F.bround(F.col("ops") * F.col("tariff"), 0).cast("bigint").alias("fee"),
                        "ordinal")


def tariff_invoice(lines: DataFrame, ledger: DataFrame,
                   fixed_charges: int = params.BACK_OFFICE_CHARGE + params.WEB_CHARGE) -> DataFrame:
    """The monthly invoice: days reported, subtotal of unrounded line fees, fixed charges, total
    and the priced lines in invoice order."""
    days = ledger.groupBy("month").agg(F.countDistinct("day").cast("bigint").alias("days"))
    raw = F.col("ops") * F.col("tariff")
    per_month = lines.groupBy("month").agg(
        F.sum(raw).alias("_raw"),
        F.sort_array(F.collect_list(F.struct("ordinal", "product", "ops", "fee"))).alias("_lines"))
    entries = F.transform("_lines", lambda x: F.struct(x["product"].alias("product"),
                                                       x["ops"].alias("ops"),
                                                       x["fee"].alias("fee")))
    return per_month.join(days, "month", "left").select(
        "month", "days",
        F.bround(F.col("_raw"), 0).cast("bigint").alias("subtotal"),
        F.lit(fixed_charges).cast("bigint").alias("fixed_charges"),
        F.bround(F.col("_raw") + F.lit(float(fixed_charges)), 0).cast("bigint").alias("total"),
        entries.alias("lines"))


def latest_figures(ledger: DataFrame) -> DataFrame:
    """Ledger figures with each date and office counted once, by its latest report.

    ``ledger`` is the conformed ledger with ``reported_at``.  Of several reports with the latest
    time, the largest value of each role counts.
    """
    latest = [F.max(F.struct("reported_at", r))[r].alias(r) for r in params.LEDGER_ROLES]
    return ledger.groupBy("day", "month", "office_code").agg(*latest)


def invoice_corrections(ledger: DataFrame, tariffs=params.TARIFFS) -> DataFrame:
    """What re-sent and corrected reports add to each line of the monthly invoice.

    Billed figures count every copy and correction, valid ones only the latest report of a date
    and office; ``credit`` is the difference in fees.  ``ledger`` is as in ``latest_figures``.
    """
    billed = tariff_lines(ledger, tariffs).select(
        "month", "product", F.col("ops").alias("billed_ops"), F.col("fee").alias("billed_fee"))
    valid = tariff_lines(latest_figures(ledger), tariffs).select(
        "month", "product", F.col("ops").alias("valid_ops"), F.col("fee").alias("valid_fee"))
    return billed.join(valid, ["month", "product"]).select(
        "month", "product", "billed_ops", "valid_ops", "billed_fee", "valid_fee",
        (F.col("billed_fee") - F.col("valid_fee")).alias("credit"))
