"""Monthly agent results brought up to date from stored totals and what arrived since.

Effort and sales are sums over rows, so new rows only add to them, however late they are.  An update
reads the rows that arrived since the last one, adds their sums to the stored totals of the same
periods and works out those periods' results anew.  Each update is a run of its own that names the
folder with the latest totals of every period; what earlier runs wrote never changes.  So a failed
update leaves everything as it was, and results as of an earlier time can still be read.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfunnel.functions.dates import window_start_period
from callfunnel.operators import agents, conform
from callfunnel.plans.datasets import Datasets
from callfunnel.plans.jobs import complete_runs, new_run, output_root, write_all, write_dataset

JOB = "agent_totals"
DEFAULT_SINCE = "2026-03-11 00:00:00"
KEY = ("agent", "period", "campaign")
FIGURES = {"effort": ("attempts", "contacts"), "sales": ("units", "amount"),
           "results": ("attempts", "contacts", "units", "amount")}
# Times are kept as text, as JSON would cut them to milliseconds.
STATE = "upto string, first_period int, period int, folder string"


@dataclass(frozen=True)
class Stored:
    """All rows that arrived before ``upto`` are in the totals; which run has each period's."""

    upto: dt.datetime
    first_period: int
    folders: dict[int, str] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str, periods: set[int] | None = None) -> DataFrame:
        """Stored ``effort``, ``sales`` or ``results`` of all periods, or of some."""
        schema = T.StructType([T.StructField(c, T.StringType()) for c in ("agent", "campaign")]
                              + [T.StructField(c, T.LongType()) for c in FIGURES[name]]
                              + [T.StructField("period", T.IntegerType())])
        wanted = {p: f for p, f in self.folders.items() if periods is None or p in periods}
        parts = [spark.read.schema(schema).parquet(os.path.join(folder, name)).filter(
            F.col("period").isin(*(p for p, f in wanted.items() if f == folder)))
            for folder in sorted(set(wanted.values()))]  # at most one folder for each period
        return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def stored_at(spark: SparkSession, root: str, upto: dt.datetime, first_period: int) -> Stored | None:
    """The latest stored totals that hold no row from ``upto`` on and reach back far enough."""
    for run in complete_runs(spark, root, JOB):
        rows = spark.read.schema(STATE).json(os.path.join(run, "_manifest")).collect()
        held = dt.datetime.fromisoformat(rows[0].upto)
        if held <= upto and rows[0].first_period <= first_period:
            return Stored(held, rows[0].first_period,
                          {r.period: r.folder for r in rows if r.folder})
    return None


def _arrived(column: str, start: dt.datetime | None, end: dt.datetime) -> Column:
    """Written on the typed source column, so that the scan skips what was there before."""
    before = F.col(column) < F.lit(str(end)).cast("timestamp_ntz")
    return before if start is None else before & (
        F.col(column) >= F.lit(str(start)).cast("timestamp_ntz"))


def brought_up_to(ds: Datasets, root: str, upto: dt.datetime) -> Stored:
    """Totals and results that hold every row that arrived before ``upto``.

    Stored totals are brought forward from the latest time before that; without any, all rows are
    read.  If they are there already, nothing is read or written.
    """
    spark, first_period = ds.spark, window_start_period(ds.as_of)
    before = stored_at(spark, root, upto, first_period)
    if before and before.upto == upto:
        return before
    start, known = (before.upto, before) if before else (None, Stored(upto, first_period))
    t, run = ds.tables, new_run(root, JOB)
    activity = t.agent_activity.filter(_arrived("loaded_at", start, upto))
    commissions = t.agent_commissions.filter(_arrived("booked_at", start, upto))
    new = {"effort": agents.agent_campaign_activity(conform.activity_clean(
               activity, t.product_work_orders, t.product_groups, ds.as_of)),
           "sales": agents.agent_sales(conform.commissions_clean(commissions, ds.as_of))}
    write_all(new, os.path.join(run, "arrived"))
    new = {name: spark.read.parquet(os.path.join(run, "arrived", name)) for name in new}
    periods = {r.period for r in new["effort"].select("period").union(
        new["sales"].select("period")).distinct().collect()}  # months of the window
    totals = {name: known.table(spark, name, periods).unionByName(rows).groupBy(*KEY).agg(
        *[F.sum(c).alias(c) for c in FIGURES[name]]) for name, rows in new.items()}
    for name, rows in totals.items():
        rows.write.partitionBy("period").parquet(os.path.join(run, name))
    folders = {p: f for p, f in known.folders.items() if p >= first_period}
    stored = Stored(upto, first_period, folders | dict.fromkeys(periods, run))
    results = agents.agent_monthly_fused(*(stored.table(spark, name, periods) for name in totals))
    results.write.partitionBy("period").parquet(os.path.join(run, "results"))
    rows = [(upto.isoformat(), first_period, p, f) for p, f in (stored.folders or {None: None}).items()]
    write_dataset(spark.createDataFrame(rows, STATE).coalesce(1), os.path.join(run, "_manifest"), "json")
    return stored


def _last_arrival(ds: Datasets, since: dt.datetime) -> dt.datetime:
    """Just after the last row that arrived from ``since`` on, or ``since`` itself."""
    end = dt.datetime.max
    times = [table.filter(_arrived(column, since, end)).agg(F.max(column)).first()[0]
             for table, column in ((ds.tables.agent_activity, "loaded_at"),
                                   (ds.tables.agent_commissions, "booked_at"))]
    return max([since, *(time + dt.timedelta(microseconds=1) for time in times if time)])


def agent_results_update(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         as_of=None, since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Bring the monthly agent results up to date, and list every result that changed ``since``.

    Returns the key of each result with its old and new figures, null on the side without it.
    Totals are kept under ``output_dir`` for the next update; without one, they are begun anew.
    Rows that arrive later must carry a later time than those already counted, and the product tables
    must stay as they are: totals that rest on others belong in another folder.
    """
    ds = Datasets(spark, data_dir, as_of)
    root = output_dir or new_run(output_root(spark, data_dir, as_of), "agent_results_update")
    since = since if isinstance(since, dt.datetime) else dt.datetime.fromisoformat(since)
    old = brought_up_to(ds, root, since)
    new = brought_up_to(ds, root, _last_arrival(ds, since))
    periods = {p for p, folder in new.folders.items() if old.folders.get(p) != folder}
    figures = FIGURES["results"]
    before = old.table(spark, "results", periods).select(
        *KEY, *[F.col(c).alias(f"old_{c}") for c in figures])
    both = before.join(new.table(spark, "results", periods), list(KEY), "full_outer")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in figures])
    return both.filter(~same).select(*KEY, *[c for name in figures for c in (f"old_{name}", name)])
