"""Billing: monthly provisions and invoices, crossed with own activity and the bank's ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.functions.dates import month_index, period_month
from callfunnel.functions.text import strip_space

ACTIVITY_FIGURES = ("attempts", "contacts", "commitments", "amount", "agents")


def work_order_dim(spark: SparkSession, pairs=params.WORK_ORDERS) -> DataFrame:
    """Canonical product name of each billing work order (five rows)."""
    return spark.createDataFrame(list(pairs), "product string, work_order bigint")


def _whole_sum(column: str):
    """The sum truncated toward zero.  Added as decimals, a whole sum of fractions stays whole."""
    total = F.sum(F.col(column).try_cast("decimal(28,4)")).cast("bigint")
    return F.coalesce(total, F.lit(0)).cast("bigint").alias(column)


def billing_monthly(billing: DataFrame) -> DataFrame:
    """Provisioned and invoiced sums by work order, service month and portfolio, truncated after
    summing.  Lines without a portfolio are left out; an empty portfolio is its own group."""
    return (billing.filter(F.col("portfolio").isNotNull())
            .groupBy("work_order", "month", "portfolio")
            .agg(_whole_sum("provisioned"), _whole_sum("invoiced")))


def work_order_activity(activity: DataFrame) -> DataFrame:
    """The funnel and distinct agents by work order and month (``yyyy-MM`` of the period)."""
    return (activity.withColumn("month", period_month(F.col("period")))
            .groupBy("work_order", "month")
            .agg(F.sum("attempts").cast("bigint").alias("attempts"),
                 F.sum("contacts").cast("bigint").alias("contacts"),
                 F.sum("commitments").cast("bigint").alias("commitments"),
                 F.sum("amount").cast("bigint").alias("amount"),
                 F.countDistinct("agent").cast("bigint").alias("agents")))


def billing_labelled(monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Billing groups with their product name and display label ``'<portfolio> | OT <wo>'``.

    The dimension is the five-row work-order table, broadcast by construction.  A work order
    without a product is named ``OT_<wo>``; a blank portfolio is labelled with the product.
    """
    named = monthly.join(F.broadcast(dim), "work_order", "left")
    wo = F.col("work_order").cast("string")
    product = F.coalesce(F.col("product"), F.concat(F.lit("OT_"), wo))
    portfolio = strip_space(F.col("portfolio"))
    label = F.concat(F.when(portfolio == "", product).otherwise(portfolio), F.lit(" | OT "), wo)
    return named.select("work_order", "month", "portfolio", product.alias("product"),
                        label.alias("label"), "provisioned", "invoiced")


def billing_vs_activity(labelled: DataFrame, activity: DataFrame) -> DataFrame:
    """Billing groups with own activity of the same work order and month (0 when none); the
    figures repeat on every portfolio row of a work order and month."""
    joined = labelled.join(activity, ["work_order", "month"], "left")
    return joined.select(
        "work_order", "month", "portfolio", "product", "label", "provisioned", "invoiced",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ACTIVITY_FIGURES])


def client_figures(ledger_months: DataFrame, figures=params.CLIENT_FIGURES) -> DataFrame:
    """The bank's monthly operations and amount per product, in long form."""
    entries = F.array(*[F.struct(F.lit(p).alias("product"), F.col(o).alias("client_operations"),
                                 F.col(a).alias("client_amount")) for p, o, a in figures])
    return ledger_months.select("month", F.inline(entries))


def billing_reconciliation(with_activity: DataFrame, ledger_months: DataFrame) -> DataFrame:
    """Billing, own activity and the bank's reported operations per work order, month and
    portfolio.  Billing drives the rows, so the row count equals that of the billing groups."""
    joined = with_activity.join(client_figures(ledger_months), ["month", "product"], "left")
    return joined.select(
        "work_order", "month", "portfolio", "product", "label", "provisioned", "invoiced",
        *ACTIVITY_FIGURES,
        F.coalesce(F.col("client_operations"), F.lit(0)).cast("bigint").alias("client_operations"),
        F.coalesce(F.col("client_amount"), F.lit(0)).cast("bigint").alias("client_amount"))


def billing_variance(monthly: DataFrame) -> DataFrame:
    """Invoiced against provisioned per work order and month, with growth over the previous
    calendar month.  Months numbered 13 have no calendar neighbour."""
    per_month = (monthly.groupBy("work_order", "month")
                 .agg(F.sum("provisioned").cast("bigint").alias("provisioned"),
                      F.sum("invoiced").cast("bigint").alias("invoiced"))
                 .withColumn("_idx", month_index(F.col("month"))))
    previous = per_month.select("work_order", (F.col("_idx") + 1).alias("_idx"),
                                F.col("provisioned").alias("_prev"))
    joined = per_month.join(previous, ["work_order", "_idx"], "left")
    return joined.select(
        "work_order", "month", "provisioned", "invoiced",
        (F.col("invoiced") - F.col("provisioned")).alias("difference"),
        F.when(F.col("provisioned") != 0,
               F.col("invoiced") / F.col("provisioned")).alias("ratio"),
        F.when(F.col("_prev") != 0,
               F.col("provisioned") / F.col("_prev") - 1.0).alias("growth"))


def source_correlation(reconciliation: DataFrame) -> DataFrame:
    """Pearson correlations across months, per product, of own commitments, the bank's
    operations and provisioned billing.  Activity and client figures repeat per portfolio, so
    rows are first collapsed to one per work order and month."""
    per_month = (reconciliation.groupBy("work_order", "month")
                 .agg(F.sum("provisioned").cast("double").alias("billing"),
                      F.max("product").alias("product"),
                      F.max("commitments").cast("double").alias("own"),
                      F.max("client_operations").cast("double").alias("client")))

    def corr(a, b):
        sa, sb = F.stddev_pop(a), F.stddev_pop(b)
        ok = (F.count(F.lit(1)) >= 2) & (sa > 0) & (sb > 0)
        return F.when(ok, F.try_divide(F.covar_pop(a, b), sa * sb))

    return (per_month.groupBy("product")
            .agg(F.count(F.lit(1)).cast("bigint").alias("months"),
                 corr("own", "client").alias("corr_own_client"),
                 corr("own", "billing").alias("corr_own_billing"),
                 corr("client", "billing").alias("corr_client_billing")))

