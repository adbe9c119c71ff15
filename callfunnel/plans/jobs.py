"""Refresh jobs: compute dashboard datasets from the sources and write each one.

Each job cleans the shared facts once, writes them to a staging folder and reads them back, so
every dataset of the run starts from the same materialised table instead of re-deriving it
from the raw sources, and a lost executor recomputes from that table rather than from the raw
scan.  Activity is staged as its daily fact (sums per period, day, agent, campaign and work
order), from which every activity dataset follows exactly.

Every run writes to a new folder and becomes the latest one by its manifest, written last.  So
readers see a run as a whole or not at all, a dataset that a run leaves out isn't there, and what
an earlier call returned stays readable.  Row counts are observed while writing, so no dataset is
read twice to count it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callfunnel.functions.dates import as_date
from callfunnel.operators import conform
from callfunnel.operators.audit import failing_rows
from callfunnel.operators.audit import source_audit as audit_counts
from callfunnel.operators.changes import KINDS, row_changes
from callfunnel.operators.feed import time_ordered
from callfunnel.operators.forecast import interval_coverage
from callfunnel.operators.seasonal import model_errors
from callfunnel.plans.datasets import Datasets
from callfunnel.session import shared_root
from callfunnel.sources import stored_workbooks
from callfunnel.sources.resolve import Tables, arrived_before

OUTPUT_CONF = "spark.callfunnel.output.dir"
MAX_CONCURRENT_WRITES = 8

# Each dataset of the dashboard with the columns that tell its rows apart.
DASHBOARD_DATASETS = {
    "funnel_monthly": ("period", "campaign"),
    "funnel_daily": ("day", "campaign"),
    "loads_vs_attempts": ("period",),
    "ledger_monthly": ("month",),
    "ledger_daily": (),
    "agent_monthly": ("agent", "period", "campaign"),
    "top_agents_enriched": ("rank",),
    "headcount_monthly": ("period",),
    "agent_time": ("agent", "period"),
    "billing_reconciliation": ("work_order", "month", "portfolio"),
    "tariff_invoice": ("month",),
    "indexed_fees_monthly": ("month",),
    "billing_nowcast": ("series",),
    "quality_by_cycle": ("period", "cycle", "campaign"),
    "quality_by_campaign": ("period", "campaign"),
    "quality_by_agent": ("agent", "period", "campaign"),
    "dimension_values": ("dimension", "value"),
    "period_labels": ("period",),
    "work_order_dim": ("work_order",),
}
# Times are means and sums of measured fractions in a unit guessed from all rows, so that any new row may
# move them all; what changed in a row of agent_time is told by its counts.
COMPARED_COLUMNS = {"agent_time": ("attempts", "days")}
DEFAULT_SINCE = "2026-03-11 00:00:00"
RATE_DATASETS = ("indexed_fees_monthly", "billing_nowcast")
QUALITY_DATASETS = ("quality_by_cycle", "quality_by_campaign", "quality_by_agent")

RECONCILIATION_COLUMNS = (
    "work_order", "product", "month", "portfolio", "label", "provisioned", "invoiced",
    "attempts", "contacts", "commitments", "amount", "agents", "client_operations",
    "client_amount",
)


def output_root(spark: SparkSession, data_dir: str, as_of=None,
                output_dir: str | None = None) -> str:
    """Where the runs over a data folder and date are kept: the argument, else a folder of their
    own in ``spark.callfunnel.output.dir`` or in ``datasets`` in the shared folder."""
    if output_dir:
        return output_dir
    key = hashlib.sha1(f"{data_dir.rstrip('/')}|{as_of}".encode()).hexdigest()[:16]
    configured = spark.conf.get(OUTPUT_CONF, None)
    return os.path.join(configured or os.path.join(shared_root(spark), "datasets"), key)


def new_run(root: str, job: str) -> str:
    """A new folder for one run of a job; names sort by time."""
    now = dt.datetime.now(dt.timezone.utc)
    return os.path.join(root, job, f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def _files(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def complete_runs(spark: SparkSession, root: str, job: str) -> list[str]:
    """The folders of a job's complete runs, the latest first."""
    files, folder = _files(spark, os.path.join(root, job))
    if not files.exists(folder):
        return []
    runs = sorted((str(run.getPath()) for run in files.listStatus(folder)), reverse=True)
    return [run for run in runs if files.exists(_files(spark, f"{run}/_manifest/_SUCCESS")[1])]


def latest_run(spark: SparkSession, root: str, job: str) -> str:
    """The folder of a job's latest complete run."""
    return complete_runs(spark, root, job)[0]


def write_dataset(df: DataFrame | Callable[[], DataFrame], path: str,
                  fmt: str = "parquet") -> int:
    """Write ``df`` (or the DataFrame it builds) at ``path`` as Parquet or JSON lines (null
    fields kept, so every record has every key), replacing what is there, and return its row
    count, observed during the write."""
    if callable(df):
        df = df()
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)
    return int(obs.get["rows"])


def write_all(frames: dict[str, DataFrame | Callable[[], DataFrame]], root: str,
              fmt: str = "parquet") -> dict[str, int]:
    """Write independent datasets concurrently, one Spark job each, and return row counts.

    The jobs share the cluster: small datasets fill cores left idle by larger ones instead of
    waiting for them in turn.  A dataset given as a function is also planned in its own
    thread, so plan construction overlaps too.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(frames))) as pool:
        futures = {name: pool.submit(write_dataset, df, os.path.join(root, name), fmt)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def _stage(ds: Datasets, root: str, names: tuple[str, ...]) -> None:
    """Materialise shared clean facts under ``root/_staging`` and read them back.

    Staging ``activity_daily`` makes it the base of every activity dataset of the run, and
    the shift value counts are materialised with it, so the raw activity is scanned for the
    daily fact and, column-pruned, for the shift counts only.
    """
    staging = os.path.join(root, "_staging")
    if "activity_daily" in names:
        names = (*names, "shift_value_counts")
    write_all({name: partial(getattr, ds, name) for name in names}, staging)
    _start_from(ds, {name: ds.spark.read.parquet(os.path.join(staging, name)) for name in names})


def _start_from(ds: Datasets, staged: dict[str, DataFrame]) -> None:
    """Let every dataset of the run start from staged facts."""
    ds.__dict__.update(staged)
    if "activity_daily" in staged:
        ds.__dict__["activity_base"] = staged["activity_daily"]
        ds.__dict__["shift_counts"] = staged["shift_value_counts"]


def _stage_activity_versions(before: Datasets, after: Datasets, root: str) -> None:
    """Stage activity for two runs, of which ``before`` leaves out late rows, from one reading.

    Activity known before is summed apart from late activity; the later run takes both.
    """
    tables, staging = after.tables, os.path.join(root, "_staging")
    known = arrived_before("agent_activity", before.tables.before)
    clean = conform.activity_clean(
        tables.agent_activity.withColumn("known", known), tables.product_work_orders,
        tables.product_groups, after.as_of, carry=("known",))
    shifts = (clean.filter(F.col("shift") > 0).groupBy("shift")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if("known").alias("_known")))
    write_all({"activity_daily": conform.activity_daily(clean, "known"),
               "shift_value_counts": shifts}, staging)
    daily, shifts = (after.spark.read.parquet(os.path.join(staging, name))
                     for name in ("activity_daily", "shift_value_counts"))
    _start_from(after, {"activity_daily": daily.drop("known"),
                        "shift_value_counts": shifts.select("shift", "_n")})
    _start_from(before, {
        "activity_daily": daily.filter("known").drop("known"),
        "shift_value_counts": shifts.filter(F.col("_known") > 0).select(
            "shift", F.col("_known").alias("_n"))})


def _unstage(spark: SparkSession, root: str) -> None:
    """Remove what this run staged."""
    files, staging = _files(spark, os.path.join(root, "_staging"))
    files.delete(staging, True)


def _report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "dataset string, row_count bigint")


def write_manifest(spark: SparkSession, root: str, counts: dict[str, int], as_of) -> None:
    """Record the run next to its datasets: generation time, reporting date and the row count
    of every dataset written (one small JSON file)."""
    generated = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = [(name, n, generated, as_date(as_of)) for name, n in counts.items()]
    (spark.createDataFrame(rows, "dataset string, row_count bigint, generated_at timestamp_ntz, "
                                 "as_of date")
     .coalesce(1).write.mode("overwrite").json(os.path.join(root, "_manifest")))


def has_rate(ds: Datasets) -> bool:
    """Whether an index rate resolves for the reporting date."""
    return ds.current_rate.limit(1).count() > 0


def dashboard_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      as_of=None, fmt: str = "parquet") -> DataFrame:
    """Clean every source, compute every dashboard dataset, write each one (Parquet, or JSON
    lines with ``fmt="json"``) and return the row count of each dataset written; the counts
    are also recorded in ``_manifest`` with the generation time.

    The fee datasets are left out when no index rate resolves for ``as_of``, and the quality
    datasets when the quality source is absent.
    """
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "dashboard_refresh")
    return _report(spark, _write_dashboard(Datasets(spark, data_dir, as_of), root, fmt))


def _write_dashboard(ds: Datasets, root: str, fmt: str = "parquet") -> dict[str, int]:
    """Write every dashboard dataset and the manifest under ``root``; the rows of each.

    Facts that ``ds`` has staged already are used as they are.
    """
    with_quality = ds.tables.exists("quality_reviews")
    with_rate = has_rate(ds)
    _stage(ds, root, tuple(name for name in ("activity_daily", "ledger_conform", "commissions_clean")
                           if name not in ds.__dict__))
    ds.__dict__["dimension_values"] = ds.dimension_values_of(with_quality)
    frames = {name: partial(getattr, ds, name) for name in DASHBOARD_DATASETS
              if not (name in RATE_DATASETS and not with_rate)
              and not (name in QUALITY_DATASETS and not with_quality)}
    counts = write_all(frames, root, fmt)
    _unstage(ds.spark, root)
    ordered = {name: counts[name] for name in frames}
    write_manifest(ds.spark, root, ordered, ds.as_of)
    return ordered


def refresh_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    as_of=None, since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """What rows that arrived from ``since`` on changed in each dashboard dataset.

    Refreshes the dashboard twice, without those rows and with them, side by side and from one
    reading of activity, and counts the rows that were added, removed, changed or stayed the same.  Every row that didn't stay the same is written
    under ``changes/<dataset>`` as it was before and as it is after.
    """
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "refresh_changes")
    since = since if isinstance(since, dt.datetime) else dt.datetime.fromisoformat(since)
    versions = {version: Datasets(spark, data_dir, as_of, Tables(spark, data_dir, before=until))
                for version, until in (("before", since), ("after", None))}
    _stage_activity_versions(versions["before"], versions["after"], root)
    with ThreadPoolExecutor(max_workers=len(versions)) as pool:
        written = dict(zip(versions, pool.map(
            lambda version: _write_dashboard(versions[version], f"{root}/{version}"), versions)))
    _unstage(spark, root)
    names = [n for n in DASHBOARD_DATASETS if any(n in datasets for datasets in written.values())]

    def compare(name: str) -> dict[str, int]:
        found = {version: spark.read.parquet(f"{root}/{version}/{name}")
                 for version in versions if name in written[version]}
        for version in versions.keys() - found.keys():  # a run may leave a dataset out
            found[version] = next(iter(found.values())).limit(0)
        return write_changes(row_changes(found["before"], found["after"], DASHBOARD_DATASETS[name],
                                         COMPARED_COLUMNS.get(name)), f"{root}/changes/{name}")

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
        counts = dict(zip(names, pool.map(compare, names)))
    write_manifest(spark, root, {f"changes/{name}": sum(n.values()) - n["same"]
                                 for name, n in counts.items()}, as_of)
    return spark.createDataFrame(
        [(name, *[n[kind] for kind in KINDS]) for name, n in counts.items()],
        "dataset string, " + ", ".join(f"{kind} bigint" for kind in KINDS))


def write_changes(changes: DataFrame, path: str) -> dict[str, int]:
    """Write the rows of ``row_changes`` that didn't stay the same, and count those of each kind."""
    obs = Observation()
    counts = [F.sum(F.when(F.col("change") == kind, F.col("copies"))).alias(kind) for kind in KINDS]
    changes.observe(obs, *counts).filter(F.col("change") != "same").write.parquet(path)
    return {kind: obs.get.get(kind) or 0 for kind in KINDS}


def agent_performance_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              as_of=None) -> DataFrame:
    """Per-agent monthly results with sales split over the agent's campaigns; writes the agent
    datasets and returns the written ``agent_monthly`` rows."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "agent_performance_refresh")
    ds = Datasets(spark, data_dir, as_of)
    _stage(ds, root, ("activity_daily", "commissions_clean"))
    counts = write_all({name: partial(getattr, ds, name) for name in (
        "agent_monthly", "top_agents_enriched", "headcount_monthly", "agent_time")}, root)
    _unstage(spark, root)
    write_manifest(spark, root, counts, ds.as_of)
    return spark.read.parquet(os.path.join(root, "agent_monthly"))


def reconciliation_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           as_of=None) -> DataFrame:
    """Billing crossed with own activity and the bank's ledger by work order and month; writes
    the reconciliation dataset and returns its rows."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "reconciliation_refresh")
    ds = Datasets(spark, data_dir, as_of)
    path = os.path.join(root, "reconciliation")
    rows = write_dataset(ds.billing_reconciliation.select(*RECONCILIATION_COLUMNS), path)
    write_manifest(spark, root, {"reconciliation": rows}, ds.as_of)
    return spark.read.parquet(path)


def nowcast_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    as_of=None) -> DataFrame:
    """Price the ledger at the index rate, nowcast the month-end fees and write the fee,
    tariff and nowcast datasets; returns the nowcast rows (empty without a rate)."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "nowcast_refresh")
    ds = Datasets(spark, data_dir, as_of)
    _stage(ds, root, ("ledger_conform",))
    if not has_rate(ds):
        rows = write_dataset(ds.tariff_invoice, os.path.join(root, "tariff_invoice"))
        schema = ds.billing_nowcast.schema
        _unstage(spark, root)
        write_manifest(spark, root, {"tariff_invoice": rows}, ds.as_of)
        return spark.createDataFrame([], schema)
    _stage(ds, root, ("indexed_fees_daily",))
    counts = write_all({name: partial(getattr, ds, name) for name in (
        "tariff_invoice", "indexed_fees_monthly", "billing_nowcast")}, root)
    _unstage(spark, root)
    write_manifest(spark, root, counts, ds.as_of)
    return spark.read.parquet(os.path.join(root, "billing_nowcast"))


def activity_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   as_of=None) -> DataFrame:
    """Write the clean activity table (the shared fact of every activity dataset) as a new
    run, and return it as written."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "activity_clean")
    path = os.path.join(root, "activity_clean")
    ds = Datasets(spark, data_dir, as_of)
    write_manifest(spark, root, {"activity_clean": write_dataset(ds.activity_clean, path)},
                   ds.as_of)
    return spark.read.parquet(path)


def ledger_conform(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   as_of=None) -> DataFrame:
    """Write the conformed ledger and, beside it, the column each measure role was bound to,
    as a new run; return the conformed ledger as written."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "ledger_conform")
    ds = Datasets(spark, data_dir, as_of)
    counts = write_all({"ledger_column_binding": ds.ledger_column_binding,
                        "ledger_conform": ds.ledger_conform}, root)
    write_manifest(spark, root, counts, ds.as_of)
    return spark.read.parquet(os.path.join(root, "ledger_conform"))


FEED_DATASETS = {"funnel_daily": "day", "loads_vs_attempts": "period", "ledger_monthly": "month",
                 "ledger_daily": "day", "indexed_fees_monthly": "month", "tariff_invoice": "month"}


def dashboard_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   as_of=None) -> DataFrame:
    """Write the dashboard's time series as JSON records in time order, and return them."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "dashboard_feed")
    ds = Datasets(spark, data_dir, as_of)
    feed = time_ordered({name: (getattr(ds, name), time) for name, time in FEED_DATASETS.items()})
    path = os.path.join(root, "dashboard_feed")
    rows = write_dataset(feed.orderBy("dataset", "position"), path)
    write_manifest(spark, root, {"dashboard_feed": rows}, ds.as_of)
    return spark.read.parquet(path)


def source_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 as_of=None) -> DataFrame:
    """Set failing source rows aside for repair, as ``failing_rows`` with their source and
    reason, and return how many there are of each."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "source_audit")
    ds = Datasets(spark, data_dir, as_of)
    path = os.path.join(root, "failing_rows")
    rows = write_dataset(failing_rows(ds.tables), path)
    write_manifest(spark, root, {"failing_rows": rows}, ds.as_of)
    return audit_counts(ds.tables, spark.read.parquet(path))


def offline_reconciliation(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           as_of=None) -> DataFrame:
    """The billing reconciliation from stored ledger and billing workbooks, for when the bank's
    database is away; writes it, and beside it in ``problems`` the files that can't be used."""
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "offline_reconciliation")
    ds = Datasets(spark, data_dir, as_of)
    staging = os.path.join(root, "_staging")
    write_all({"ledger": stored_workbooks.ledger_texts(spark, data_dir),
               "billing": stored_workbooks.billing_texts(spark, data_dir)}, staging)
    ledger, billing = (spark.read.parquet(os.path.join(staging, n)) for n in ("ledger", "billing"))
    ds.__dict__["ledger_conform"] = stored_workbooks.ledger_from(ledger)
    ds.tables.__dict__["billing_lines"] = stored_workbooks.billing_from(billing)
    problems = [cells.filter(F.col("problem").isNotNull()).select("file_name", "problem")
                for cells in (ledger, billing)]
    counts = write_all({"reconciliation": ds.billing_reconciliation,
                        "problems": problems[0].unionByName(problems[1])}, root)
    _unstage(spark, root)
    write_manifest(spark, root, counts, ds.as_of)
    return spark.read.parquet(os.path.join(root, "reconciliation"))


def offline_agent_results(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          as_of=None) -> DataFrame:
    """Monthly agent results with the commissions of stored workbooks, for when the database is away.

    Writes the results, which it returns, and beside them ``agent_sales`` and in ``problems`` the
    files that can't be used.
    """
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "offline_agent_results")
    ds = Datasets(spark, data_dir, as_of)
    staging = os.path.join(root, "_staging", "commissions")
    write_dataset(stored_workbooks.commission_texts(spark, data_dir), staging)
    cells = spark.read.parquet(staging)
    ds.tables.__dict__["agent_commissions"] = stored_workbooks.commissions_from(cells)
    counts = write_all({
        "agent_monthly": ds.agent_monthly, "agent_sales": ds.agent_sales,
        "problems": cells.filter(F.col("problem").isNotNull()).select("file_name", "problem")}, root)
    _unstage(spark, root)
    write_manifest(spark, root, counts, ds.as_of)
    return spark.read.parquet(os.path.join(root, "agent_monthly"))


def active_agents(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  as_of=None) -> DataFrame:
    """Distinct agents at work over rolling weeks, months and quarters.

    Writes them, and beside them ``working_days``, from which ``presence.agents_at_work`` answers any
    other span of days and set of campaigns without reading activity again.
    """
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "active_agents")
    ds = Datasets(spark, data_dir, as_of)
    kept = os.path.join(root, "working_days")
    counts = {"working_days": write_dataset(ds.working_days, kept)}
    ds.__dict__["working_days"] = spark.read.parquet(kept)
    counts |= write_all({"active_agents": ds.active_agents}, root)
    write_manifest(spark, root, counts, ds.as_of)
    return spark.read.parquet(os.path.join(root, "active_agents"))


def nowcast_interval(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     as_of=None) -> DataFrame:
    """Ranges around the month-end fee nowcast, drawn from its past errors.

    Writes them, and beside them in ``coverage`` which share held for each series.
    """
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "nowcast_interval")
    ds = Datasets(spark, data_dir, as_of)
    path = os.path.join(root, "nowcast_interval")
    counts = {"nowcast_interval": write_dataset(ds.nowcast_interval, path)}
    intervals = spark.read.parquet(path)
    counts["coverage"] = write_dataset(interval_coverage(intervals), os.path.join(root, "coverage"))
    write_manifest(spark, root, counts, ds.as_of)
    return intervals


def seasonal_model_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            as_of=None) -> DataFrame:
    """Monthly fees as a model with a yearly season and a changing trend expected them.

    Writes them, and beside them in ``errors`` how far the model and the present trend line were out.
    """
    root = new_run(output_root(spark, data_dir, as_of, output_dir), "seasonal_model_forecast")
    ds = Datasets(spark, data_dir, as_of)
    path = os.path.join(root, "seasonal_model_forecast")
    counts = {"seasonal_model_forecast": write_dataset(ds.seasonal_model_forecast, path)}
    forecasts = spark.read.parquet(path)
    counts["errors"] = write_dataset(model_errors(forecasts), os.path.join(root, "errors"))
    write_manifest(spark, root, counts, ds.as_of)
    return forecasts
