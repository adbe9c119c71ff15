"""Where each source comes from: the bank's database if it answers, else the stored files.

Both come out with the declared names and types, so the same cleaning and window filters apply
to either origin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel import params
from callfunnel.sources.jdbc import jdbc_scan
from callfunnel.sources.tables import (
    SCHEMAS, conform_schema, read_table, source_columns, table_exists,
)

JDBC_URL_CONF = "spark.callfunnel.jdbc.url"


def resolve_source(spark: SparkSession, name: str, data_dir: str, url: str | None = None,
                   tables: dict[str, str] | None = None,
                   properties: dict[str, str] | None = None) -> tuple[DataFrame, str]:
    """Source ``name`` and its origin, ``database`` or ``file``.

    The database (``url``, else ``spark.callfunnel.jdbc.url``) is used when it answers and its
    table has the required columns; ``tables`` gives names that differ there.
    """
    url = url or spark.conf.get(JDBC_URL_CONF, None)
    if url:
        table = (tables or {}).get(name, name)
        extract = jdbc_scan(spark, url, table, properties=properties)
        if extract is not None:
            split = source_columns(extract.columns, name).get(params.SOURCE_SPLIT_COLUMNS[name])
            parallel = jdbc_scan(spark, url, table, partition_column=split, properties=properties)
            conformed = conform_schema(parallel or extract, name)
            if conformed is not None:
                return conformed, "database"
    return read_table(spark, data_dir, name), "file"


def arrived_before(name: str, time: dt.datetime) -> Column:
    """Whether a row of source ``name`` arrived before ``time``; rows without an arrival time did."""
    arrived = F.col(params.ARRIVAL_COLUMNS[name])
    return arrived.isNull() | (arrived < F.lit(time.isoformat(" ")).cast("timestamp_ntz"))


class Tables:
    """The source tables of one data folder, each resolved when it is first used.

    With ``before``, rows that arrived at or after that time are left out.
    """

    def __init__(self, spark: SparkSession, data_dir: str, url: str | None = None,
                 names: dict[str, str] | None = None, before: dt.datetime | None = None):
        self.spark, self.data_dir, self.url, self.names = spark, data_dir, url, names
        self.before = before
        self.origins: dict[str, str] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        source, self.origins[name] = resolve_source(self.spark, name, self.data_dir, self.url,
                                                    self.names)
        if self.before and name in params.ARRIVAL_COLUMNS:
            source = source.filter(arrived_before(name, self.before))
        self.__dict__[name] = source
        return source

    def exists(self, name: str) -> bool:
        """Whether the database or a file has source ``name``."""
        if name not in self.__dict__ and not table_exists(self.spark, self.data_dir, name):
            try:
                getattr(self, name)
            except AnalysisException:  # raised by the missing file, after the database was asked
                return False
        return True
