"""Refresh jobs write every dataset, report row counts and replace the previous run."""

import os

from callfunnel.operators import presence
from callfunnel.plans import jobs, queries
from callfunnel.sources import resolve
from callfunnel.sources.tables import SOURCE_TABLES


def latest(spark, root):
    return jobs.latest_run(spark, root, "dashboard_refresh")


def test_dashboard_refresh(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    report = dict(jobs.dashboard_refresh(spark, sf001, out).collect())
    assert set(report) == set(jobs.DASHBOARD_DATASETS)
    for name in ("funnel_monthly", "agent_monthly", "billing_reconciliation", "tariff_invoice"):
        written = spark.read.parquet(os.path.join(latest(spark, out), name))
        assert written.count() == report[name] == getattr(queries, name)(spark, sf001).count()
    manifest = {r.dataset: r.row_count for r in spark.read.json(os.path.join(latest(spark, out), "_manifest")).collect()}
    assert manifest == report
    again = dict(jobs.dashboard_refresh(spark, sf001, out).collect())
    assert again == report
    assert spark.read.parquet(os.path.join(latest(spark, out), "funnel_monthly")).count() == report["funnel_monthly"]


def test_refresh_datasets_equal_queries(spark, sf001, tmp_path):
    out = str(tmp_path / "same")
    jobs.dashboard_refresh(spark, sf001, out)
    for name in jobs.DASHBOARD_DATASETS:
        if name == "work_order_dim":
            continue
        written = sorted(map(str, spark.read.parquet(os.path.join(latest(spark, out), name)).collect()))
        expected = sorted(map(str, getattr(queries, name)(spark, sf001).collect()))
        assert written == expected, name


def test_optional_datasets_left_out(spark, sf001, tmp_path):
    data = tmp_path / "no_quality"
    data.mkdir()
    for t in SOURCE_TABLES:
        if t != "quality_reviews":
            os.symlink(os.path.join(sf001, f"{t}.parquet"), data / f"{t}.parquet")
    out = str(tmp_path / "out")
    before = jobs.agent_performance_refresh(spark, sf001, out)
    assert set(jobs.QUALITY_DATASETS) <= set(dict(jobs.dashboard_refresh(spark, sf001, out)
                                                  .collect()))
    report = dict(jobs.dashboard_refresh(spark, str(data), out, as_of="2031-01-15").collect())
    names = set(os.listdir(latest(spark, out).removeprefix("file:")))
    assert {n for n in names if n[0] not in "._"} == set(report)
    assert before.count()  # a later run doesn't take away what an earlier one returned
    assert not set(report) & set(jobs.QUALITY_DATASETS)
    assert not set(report) & set(jobs.RATE_DATASETS)
    assert "tariff_invoice" in report


def test_optional_datasets_may_come_from_the_database(spark, sf001, tmp_path, monkeypatch):
    from_files = resolve.resolve_source

    def stand_in(spark, name, data_dir, *args):
        if name == "quality_reviews":
            return from_files(spark, name, sf001)[0], "database"
        return from_files(spark, name, data_dir, *args)

    monkeypatch.setattr(resolve, "resolve_source", stand_in)
    for t in SOURCE_TABLES:
        if t != "quality_reviews":
            os.symlink(os.path.join(sf001, f"{t}.parquet"), tmp_path / f"{t}.parquet")
    report = dict(jobs.dashboard_refresh(spark, str(tmp_path), str(tmp_path / "out")).collect())
    assert set(jobs.QUALITY_DATASETS) <= set(report)


def test_active_agents_keep_a_table_for_other_spans(spark, odd, tmp_path):
    got = jobs.active_agents(spark, odd, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, queries.active_agents(spark, odd).collect()))
    run = jobs.latest_run(spark, str(tmp_path), "active_agents")
    some = ["AVANCE", "TDC ADICIONAL"]
    answer = presence.agents_at_work(spark.read.parquet(f"{run}/working_days"), [1, 45],
                                     {"both": presence.campaign_set(some)})
    found = {(r.day, r.span): r.agents for r in answer.collect()}
    worked = {(r.day, r.agent, r.campaign) for r in queries.activity_clean(spark, odd)
              .where("day is not null").select("day", "agent", "campaign").collect()}
    expected = {}
    for day in {day for day, _, _ in worked}:
        for span in (1, 45):
            agents = {a for d, a, c in worked if c in some and 0 <= (day - d).days < span}
            if agents:
                expected[day, span] = len(agents)
    assert found == expected


def test_agent_and_reconciliation_refresh(spark, sf001, tmp_path):
    got = jobs.agent_performance_refresh(spark, sf001, str(tmp_path / "a"))
    assert sorted(map(tuple, got.collect())) == \
        sorted(map(tuple, queries.agent_monthly(spark, sf001).collect()))
    rec = jobs.reconciliation_refresh(spark, sf001, str(tmp_path / "r"))
    assert rec.columns == list(jobs.RECONCILIATION_COLUMNS)
    assert rec.count() == queries.billing_monthly(spark, sf001).count()


def test_nowcast_refresh(spark, sf001, tmp_path):
    got = jobs.nowcast_refresh(spark, sf001, str(tmp_path / "n"))
    assert sorted(map(tuple, got.collect())) == \
        sorted(map(tuple, queries.billing_nowcast(spark, sf001).collect()))
    none = jobs.nowcast_refresh(spark, sf001, str(tmp_path / "m"), as_of="2031-01-15")
    assert none.count() == 0
    run = jobs.latest_run(spark, str(tmp_path / "m"), "nowcast_refresh")
    assert spark.read.parquet(f"{run}/tariff_invoice").count()


def test_clean_tables_are_written(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    got = jobs.activity_clean(spark, sf001, out)
    assert got.count() == queries.activity_clean(spark, sf001).count()
    ledger = jobs.ledger_conform(spark, sf001, out)
    assert ledger.count() == queries.ledger_conform(spark, sf001).count()
    binding = dict(spark.read.parquet(os.path.join(jobs.latest_run(spark, out, "ledger_conform"), "ledger_column_binding")).collect())
    assert binding["av_o"] == "avance_externo_nro_op"


def test_json_export_keeps_null_fields(spark, sf001, tmp_path):
    out = str(tmp_path / "json")
    report = dict(jobs.dashboard_refresh(spark, sf001, out, fmt="json").collect())
    rows = spark.read.json(os.path.join(latest(spark, out), "quality_by_agent"))
    assert rows.count() == report["quality_by_agent"]
    text = spark.read.text(os.path.join(latest(spark, out), "billing_reconciliation")).first()[0]
    assert '"portfolio"' in text and '"client_amount"' in text
