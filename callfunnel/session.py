"""Spark session settings for the dashboard jobs, and shared-folder resolution."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and coalesces small shuffle
# partitions at run time, and skewed join partitions are split.  Timestamps carry no zone, so
# the session zone is pinned to UTC for date arithmetic.  Capturing the Python call site of
# every column expression (for error messages) costs several JVM round trips per call while
# plans are built, so it is off.
DEFAULT_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "callfunnel",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the job defaults; ``master`` and extra ``conf`` are optional."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ship_code(*packages: str) -> None:
    """Send the named packages' functions to Python workers by value.

    Python code that runs inside tasks (pandas batches in workbook parsing) is pickled with
    the task; shipping it by value means executors need no installed copy of the package.
    """
    import importlib

    from pyspark import cloudpickle

    for name in packages or ("callfunnel",):
        cloudpickle.register_pickle_by_value(importlib.import_module(name))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once for each Spark application.

    Tasks import the functions they run, so executors need no installed copy.
    """
    import atexit
    import shutil
    from pathlib import Path

    sc = spark.sparkContext
    package = Path(__file__).parent
    if any(name.startswith(f"{package.name}-code") for name in sc._python_includes):
        return
    folder = tempfile.mkdtemp(prefix="callfunnel-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.addPyFile(shutil.make_archive(f"{folder}/{package.name}-code", "zip", package.parent,
                                     package.name))


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in local mode (one machine, no cluster)."""
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: ``spark.checkpoint.dir``.

    In local mode a fresh temporary folder is used when none is configured; on a cluster the
    setting is required, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        configured = tempfile.mkdtemp(prefix="callfunnel-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder itself, which later applications find again.

    ``shared_dir`` is a folder below it that belongs to one application.
    """
    own = shared_dir(spark)
    return spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(own.rstrip("/"))
