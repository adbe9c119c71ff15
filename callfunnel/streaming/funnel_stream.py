"""Continuous daily funnel: dialler activity read as a stream, kept as a result table.

Activity files are read as they land, with the declared schema, cleaned exactly as in batch
and joined to the static product tables.  The daily funnel by campaign is a streaming
aggregate without a watermark: a row that arrives weeks late still updates its day, and no row
is dropped for lateness.  The state holds one entry per day and campaign, so it is bounded by
the calendar rather than by the data volume.  Each micro-batch rewrites the complete result
table, an idempotent step, and the checkpoint records offsets and state, so a restarted query
resumes where it stopped without counting a file twice or missing one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfunnel.operators.conform import activity_clean
from callfunnel.operators.funnel import funnel_daily
from callfunnel.session import shared_root
from callfunnel.sources.tables import conformed, read_table, table_path


NO_AGE_LIMIT = "36500d"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def activity_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The activity source as a stream of rows, bound by its own headers like a stored table.

    A table without a required column is refused, and a later file without the period column, which is
    never null, stops the stream.  A table stored as a folder is watched for new files, however old
    their time stamps are.  One stored as a single file is read from its folder with a file-name
    filter; it is remembered by its name, so a file that replaces it isn't read.
    """
    path = table_path(data_dir, "agent_activity")
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFileAge", NO_AGE_LIMIT))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        rows = reader.parquet(path)
    else:
        rows = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    period = F.coalesce("period", F.raise_error(F.lit(f"A file of {path} has no periods")).cast("int"))
    return conformed(rows, "agent_activity", path).withColumn("period", period)


def start_funnel_daily_stream(spark: SparkSession, data_dir: str, result_dir: str,
                              checkpoint_dir: str, as_of=None, available_now: bool = True):
    """Start the streaming daily funnel; the result table at ``result_dir`` is replaced by the
    complete aggregate after every micro-batch.  Returns the running query."""
    clean = activity_clean(activity_stream(spark, data_dir),
                           read_table(spark, data_dir, "product_work_orders"),
                           read_table(spark, data_dir, "product_groups"), as_of)
    daily = funnel_daily(clean)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = (daily.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def funnel_daily_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        as_of=None) -> DataFrame:
    """Consume all activity available now through the streaming funnel and return the result
    table.  Progress and state live under ``output_dir`` (default: a folder of the shared
    folder keyed by the data folder and date), so a second call, also from a new application, resumes from the
    saved offsets and only reads files it has not seen."""
    if output_dir is None:
        key = hashlib.sha1(f"{os.path.abspath(data_dir)}|{as_of}".encode()).hexdigest()[:16]
        output_dir = os.path.join(shared_root(spark), "funnel_daily_stream", key)
    root = output_dir
    result_dir = os.path.join(root, "result")
    query = start_funnel_daily_stream(spark, data_dir, result_dir,
                                      os.path.join(root, "checkpoint"), as_of)
    query.awaitTermination()
    return spark.read.parquet(result_dir)
