"""The streaming daily funnel equals the batch funnel, including late files, across restarts."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from callfunnel.plans import queries
from callfunnel.sources.tables import SOURCE_TABLES
from callfunnel.streaming.funnel_stream import funnel_daily_stream, start_funnel_daily_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch(spark, sf001, tmp_path):
    out = funnel_daily_stream(spark, sf001, str(tmp_path / "stream"))
    assert rows(out) == rows(queries.funnel_daily(spark, sf001))


def test_late_files_and_restart(spark, sf001, tmp_path):
    # A data folder whose activity table is a folder of files that arrive over time; the other
    # tables are copies of the small test tables.
    data = tmp_path / "data"
    data.mkdir()
    for t in SOURCE_TABLES:
        if t != "agent_activity":
            shutil.copy(os.path.join(sf001, f"{t}.parquet"), data / f"{t}.parquet")
    table = pq.read_table(os.path.join(sf001, "agent_activity.parquet"))
    late_first = table.sort_by([("loaded_at", "descending")])
    parts = [late_first.slice(i, 1000) for i in range(0, table.num_rows, 1000)]
    folder = data / "agent_activity.parquet"
    folder.mkdir()
    state = tmp_path / "state"
    result = str(state / "result")
    checkpoint = str(state / "checkpoint")
    pq.write_table(parts[0], folder / "part-0.parquet")
    start_funnel_daily_stream(spark, str(data), result, checkpoint).awaitTermination()
    for i, part in enumerate(parts[1:], start=1):
        pq.write_table(part, folder / f"part-{i}.parquet")
        weeks_ago = time.time() - i * 20 * 86400  # files also count when they look old
        os.utime(folder / f"part-{i}.parquet", (weeks_ago, weeks_ago))
    start_funnel_daily_stream(spark, str(data), result, checkpoint).awaitTermination()
    start_funnel_daily_stream(spark, str(data), result, checkpoint).awaitTermination()
    assert rows(spark.read.parquet(result)) == rows(queries.funnel_daily(spark, sf001))


def test_renamed_columns_stop_the_stream(spark, sf001, tmp_path):
    activity = spark.read.parquet(os.path.join(sf001, "agent_activity.parquet"))
    for t in ("product_groups", "product_work_orders"):
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), tmp_path / f"{t}.parquet")
    folder = str(tmp_path / "agent_activity.parquet")
    activity.withColumnRenamed("attempts", "dials").write.parquet(folder)
    with pytest.raises(ValueError, match="attempts"):
        funnel_daily_stream(spark, str(tmp_path), str(tmp_path / "state"))
    activity.write.mode("overwrite").parquet(folder)
    activity.withColumnRenamed("period", "month").write.mode("append").parquet(folder)
    spark.read.schema(activity.schema).parquet(folder).count()
    with pytest.raises(StreamingQueryException, match="no periods"):
        funnel_daily_stream(spark, str(tmp_path), str(tmp_path / "other"))
