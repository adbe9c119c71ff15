"""Rows set aside for repair, and series as ordered records, on rows made up for the tests."""

import datetime as dt
import json

import pytest

from callfunnel.operators.audit import failing_rows, repeated_rows, source_audit
from callfunnel.operators.feed import time_ordered
from callfunnel.plans import jobs
from callfunnel.plans.datasets import Datasets
from callfunnel.sources.tables import SCHEMAS


class Made:
    """Source tables with the given rows; columns that a row leaves out are null."""

    def __init__(self, spark, **rows):
        for name, schema in SCHEMAS.items():
            full = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
            setattr(self, name, spark.createDataFrame(full, schema))


def test_reasons_are_counted_apart(spark):
    now = dt.datetime(2026, 3, 1)
    good = dict(period=202603, day="2026-03-01", agent_code="EJ01", product_id=444, attempts="1",
                contacts="1.5", commitments=" 2 ", amount="0", loaded_at=now)
    tables = Made(
        spark,
        agent_activity=[good, good, good, good | {"day": "01/03/2026"},
                        good | {"agent_code": " \u00a0", "amount": "1,5"},
                        good | {"contacts": None, "product_id": 9}],
        product_work_orders=[dict(product_id=444, work_order=1220056)] * 2,
        agent_commissions=[dict(agent_code="EJ01", units=1, period=202603)],
        lead_loads=[dict(load_id=1, period=0, records=4), dict(load_id=2)],
        client_ledger=[dict(office_code="1", reported_at=now)] * 3,
        billing_lines=[dict(line_id=1, service_month="Marzo", service_year=2026, provisioned=1.0)],
        rate_responses=[
            dict(response_id=1, feed="primary", payload='{"Series":{"Obs":[{"value":"40.8"}]}}'),
            dict(response_id=2, feed="primary", payload="{}"),
            dict(response_id=3, feed="secondary", payload='{"serie":[{"valor":"40,8"}]}')],
        product_groups=[dict(product_id=1, product_name=n) for n in "abc"])
    failing = failing_rows(tables).cache()
    got = {(r.source, r.reason): (r.failed, r.total) for r in source_audit(tables, failing).collect()}
    assert got == {
        ("agent_activity", "bad_day"): (1, 6), ("agent_activity", "no_agent"): (1, 6),
        ("agent_activity", "bad_number"): (2, 6), ("agent_activity", "no_work_order"): (1, 6),
        ("agent_activity", "repeated"): (2, 6),
        ("agent_commissions", "no_agent"): (0, 1), ("agent_commissions", "no_figure"): (1, 1),
        ("agent_commissions", "repeated"): (0, 1),
        ("lead_loads", "bad_period"): (2, 2), ("lead_loads", "no_figure"): (1, 2),
        ("client_ledger", "no_day"): (3, 3), ("client_ledger", "repeated"): (2, 3),
        ("billing_lines", "no_month"): (1, 1), ("billing_lines", "no_figure"): (0, 1),
        ("quality_reviews", "no_time"): (0, 0), ("quality_reviews", "no_figure"): (0, 0),
        ("rate_responses", "no_figure"): (1, 3), ("rate_responses", "implausible"): (1, 3),
        ("product_groups", "repeated_product"): (2, 3)}
    row = failing.where("reason = 'no_work_order'").first()
    assert json.loads(row.record)["product_id"] == 9
    assert list(json.loads(row.record)) == SCHEMAS["agent_activity"].fieldNames()


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_only_rows_that_may_be_repeated_are_counted_whole(spark, max_broadcast):
    rows = [(None, "a", 0.0), (None, "a", -0.0), ("a", None, 0.0), ("b", "b", float("nan")),
            ("b", "b", float("nan")), ("b", "b", None)] + [("c", "c", 1.0)] * 5
    source = spark.createDataFrame(rows + [(str(i), "d", 1.0) for i in range(99)], "`a.b` string, c string, x double")
    found = repeated_rows(source, max_broadcast)
    assert {r[0]: r._rows for r in found.collect()} == {None: 2, "b": 2, "c": 5}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [a.b") < plan.index("Join LeftSemi")


def test_records_are_numbered_by_time(spark):
    days = spark.createDataFrame(
        [(dt.date(2026, 3, d), x) for d, x in ((3, 1.5), (1, None), (2, 2.0), (2, 2.0))],
        "day date, x double")
    months = spark.createDataFrame([("2026-02", [(1, True)])],
                                   "month string, lines array<struct<a int, b boolean>>")
    rows = time_ordered({"days": (days, "day"), "months": (months, "month")}).collect()
    got = {(r.dataset, r.position): (r.time, json.loads(r.record)) for r in rows}
    assert len(rows) == 5 and [got["days", n][0][-1] for n in (1, 2, 3, 4)] == list("1223")
    assert got["days", 1][1] == {"day": "2026-03-01", "x": None}
    assert got["months", 1][1] == {"month": "2026-02", "lines": [{"a": 1, "b": True}]}


def test_feed_holds_every_row_of_its_datasets(spark, sf001, tmp_path):
    feed = jobs.dashboard_feed(spark, sf001, str(tmp_path))
    assert feed.columns == ["dataset", "position", "time", "record"]
    sizes = {r.dataset: (r.n, r.last) for r in feed.groupBy("dataset").agg(
        {"*": "count", "position": "max"}).toDF("dataset", "n", "last").collect()}
    ds = Datasets(spark, sf001)
    assert set(sizes) == set(jobs.FEED_DATASETS)
    assert all(sizes[n] == (getattr(ds, n).count(),) * 2 for n in ("funnel_daily", "ledger_daily"))


def test_audit_writes_failing_rows(spark, odd, tmp_path):
    counts = jobs.source_audit(spark, odd, str(tmp_path)).collect()
    run = jobs.latest_run(spark, str(tmp_path), "source_audit")
    written = spark.read.parquet(f"{run}/failing_rows").agg({"copies": "sum"}).first()[0]
    assert len(counts) == 19 and sum(r.failed for r in counts) == written > 0
