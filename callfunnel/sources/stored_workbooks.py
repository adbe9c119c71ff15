"""Ledger, billing and commissions as they are also delivered: one workbook per month and office.

Every file names its columns its own way, so each is bound by its own headers, with the rules that
the tables follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfunnel import params
from callfunnel.functions.dates import month_of, parse_day
from callfunnel.functions.numbers import parse_decimal, truncated_count
from callfunnel.functions.text import strip_space
from callfunnel.operators.conform import bind_ledger_columns
from callfunnel.sources.tables import SCHEMAS, missing_columns, source_columns, table_path
from callfunnel.sources.workbook import read_bound

_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType())])


def _files(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    files = spark.read.schema(_SCHEMA).parquet(table_path(data_dir, "source_workbooks"))
    return files.filter(F.col("source") == source)


def _ledger_headers(headers: list[str]) -> dict[str, str | None]:
    found = source_columns(headers, "client_ledger")
    return {"day": found["day"], "office_code": found["office_code"]} | bind_ledger_columns(headers)


def ledger_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all ledger workbooks by role, as ``read_bound`` gives them."""
    return read_bound(_files(spark, data_dir, "ledger"), _ledger_headers,
                      ["day", "office_code", *params.LEDGER_ROLES], required=("day",))


def billing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all billing workbooks by declared column, as ``read_bound`` gives them."""
    names = [n for n in SCHEMAS["billing_lines"].fieldNames() if n != "line_id"]
    required = tuple(missing_columns([], "billing_lines"))
    return read_bound(_files(spark, data_dir, "billing"),
                      lambda headers: source_columns(headers, "billing_lines"),
                      names, required=(*required, "client_name", "portfolio"))


def _commission_headers(headers: list[str]) -> dict[str, str | None]:
    plain = {" ".join(h.replace("_", " ").split()).upper(): h for h in reversed(headers)}
    return {name: plain.get(header) for name, header in params.COMMISSION_HEADERS.items()}


def commission_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all commission workbooks by declared column, as ``read_bound`` gives them.

    Their rows are in a sheet of a fixed name, which may follow others.
    """
    names = list(params.COMMISSION_HEADERS)
    return read_bound(_files(spark, data_dir, "commissions"), _commission_headers, names,
                      required=tuple(names), sheet=params.COMMISSION_SHEET)


def _figure(column: str) -> Column:
    return F.coalesce(parse_decimal(F.col(column)), F.lit(0.0))


def ledger_from(texts: DataFrame) -> DataFrame:
    """The conformed ledger of the workbooks' cells; unreadable figures are 0."""
    day = parse_day(strip_space(F.col("day")))
    return texts.withColumn("day", day).filter(F.col("day").isNotNull()).select(
        "day", month_of(F.col("day")).alias("month"), "office_code",
        *[_figure(role).alias(role) for role in params.LEDGER_ROLES])


def billing_from(texts: DataFrame) -> DataFrame:
    """The workbooks' cells as billing lines, not yet filtered; lines have no ids here."""
    return texts.filter(F.col("problem").isNull()).select(
        F.lit(None).cast("bigint").alias("line_id"), _figure("work_order").cast("bigint")
        .alias("work_order"), "service_month", _figure("service_year").cast("int")
        .alias("service_year"), _figure("provisioned").alias("provisioned"),
        _figure("invoiced").alias("invoiced"), "client_name",
        F.nullif(F.col("portfolio"), F.lit("")).alias("portfolio"))


def commissions_from(texts: DataFrame) -> DataFrame:
    """The workbooks' cells as commission sales; a row without a whole number as period is none.

    Units and amount are truncated, and count 0 unless they are plain decimals.
    """
    period = parse_decimal(F.col("period"))
    return texts.filter(F.col("problem").isNull() & (period == F.floor(period))).select(
        "agent_code", period.try_cast("int").alias("period"), "campaign",
        truncated_count(F.col("units")).alias("units"),
        truncated_count(F.col("amount")).cast("double").alias("amount"))
