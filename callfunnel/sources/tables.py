"""Declared schemas of the source tables and readers that apply them.

A stored file's own headers decide which column is which, as the bank renames them from time to
time; then the declared types apply.  A file without a required column is refused, so that a
renamed column can't turn into nulls or zeros unnoticed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfunnel import params
from callfunnel.operators.conform import find_column

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "agent_activity": _schema(
        ("period", _I), ("day", _S), ("agent_code", _S), ("agent_rut", _S), ("agent_name", _S),
        ("product_id", _I), ("product_name", _S), ("attempts", _S), ("contacts", _S),
        ("commitments", _S), ("amount", _S), ("shift", _D), ("talk", _D), ("available", _D),
        ("aht", _D), ("loaded_at", _TS)),
    "agent_commissions": _schema(
        ("agent_code", _S), ("agent_rut", _S), ("period", _I), ("campaign", _S), ("units", _L),
        ("amount", _D), ("booked_at", _TS)),
    "lead_loads": _schema(
        ("load_id", _L), ("period", _I), ("product_id", _I), ("load_type", _I), ("records", _L),
        ("file_name", _S), ("loaded_at", _TS)),
    "client_ledger": _schema(
        ("day", _TS), ("office_code", _S), ("avance_externo_nro_op", _D),
        ("avance_externo_monto_mm", _D), ("seguros_desgravamen_avance_nro_op", _D),
        ("pago_flexible_nro_op", _D), ("pago_flexible_monto_mm", _D), ("plan_zero_nro_op", _D),
        ("per_nro_op", _D), ("tc_titular", _D), ("tc_adicional", _D), ("tc_digital", _D),
        ("tc_tsys", _D), ("reported_at", _TS)),
    "billing_lines": _schema(
        ("line_id", _L), ("work_order", _L), ("service_month", _S), ("service_year", _I),
        ("provisioned", _D), ("invoiced", _D), ("client_name", _S), ("portfolio", _S)),
    "quality_reviews": _schema(
        ("review_id", _L), ("agent_rut", _S), ("agent_user", _S), ("handled_at", _TS),
        ("cycle", _I), ("score", T.DecimalType(10, 2)), ("product_id", _I),
        ("product_name", _S), ("debtor_rut", _S), ("month", _I)),
    "product_groups": _schema(("product_id", _I), ("product_name", _S), ("product_group", _S)),
    "product_work_orders": _schema(("product_id", _I), ("work_order", _L), ("valid_from", _DATE)),
    "rate_responses": _schema(
        ("response_id", _L), ("requested_day", _DATE), ("feed", _S), ("payload", _S),
        ("received_at", _TS)),
}

SOURCE_TABLES = tuple(SCHEMAS)
LEDGER_MEASURES = tuple(column for _, column in params.LEDGER_ROLE_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table under a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def source_columns(columns: list[str], name: str) -> dict[str, str | None]:
    """The stored column of each declared column of source ``name`` (None when it has none).

    A column matches by name ignoring case, else by the source's header patterns (the bank's
    own headers, such as ``MES DEL SERVICIO``).  The ledger's measures are not among them: they
    keep their stored names, by which ``bind_ledger_columns`` gives them their roles.
    """
    by_lower = {c.lower(): c for c in columns}
    patterns = params.SOURCE_HEADER_PATTERNS.get(name, {})
    measures = LEDGER_MEASURES if name == "client_ledger" else ()
    return {f.name: by_lower.get(f.name.lower()) or find_column(columns, *patterns.get(f.name, ()))
            for f in SCHEMAS[name].fields if f.name not in measures}


def missing_columns(columns: list[str], name: str) -> list[str]:
    """Required columns of source ``name`` that no stored column matches."""
    optional = params.OPTIONAL_SOURCE_COLUMNS.get(name, ())
    return [declared for declared, stored in source_columns(columns, name).items()
            if stored is None and declared not in optional]


def conform_schema(df: DataFrame, name: str) -> DataFrame | None:
    """The columns of source ``name`` with their declared names and types.

    Optional columns that are missing read null; None when a required column is missing.  The
    ledger keeps its other columns as stored, in table order.
    """
    if missing_columns(df.columns, name):
        return None
    found = source_columns(df.columns, name)
    declared = {stored: column for column, stored in found.items() if stored}
    types = {f.name: f.dataType for f in SCHEMAS[name].fields}

    def typed(column: str):
        value = F.col(f"`{found[column]}`") if found[column] else F.lit(None)
        return value.cast(types[column]).alias(column)

    if name == "client_ledger":
        return df.select(*[typed(declared[c]) if c in declared else F.col(f"`{c}`")
                           for c in df.columns],
                         *[typed(c) for c, stored in found.items() if stored is None])
    return df.select(*[typed(c) for c in found])


def conformed(df: DataFrame, name: str, path: str) -> DataFrame:
    """``conform_schema``, with an error that names the columns that ``path`` lacks."""
    found = conform_schema(df, name)
    if found is None:
        raise ValueError(f"{path} has no column for {', '.join(missing_columns(df.columns, name))}")
    return found


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored source table by its own headers, in the declared names and types."""
    path = table_path(data_dir, name)
    return conformed(spark.read.parquet(path), name, path)


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a source table is present, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))
