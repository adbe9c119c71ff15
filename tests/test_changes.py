"""What late rows changed in the dashboard, against datasets compared in plain Python."""

import datetime as dt
from collections import Counter

import pytest
from callfunnel.plans import jobs
from callfunnel.plans.datasets import Datasets
from callfunnel.sources.resolve import Tables


@pytest.mark.parametrize("since", ["2026-03-11 00:00:00", "2031-01-01 00:00:00"])
def test_changes_of_the_dashboard(spark, odd, tmp_path, since):
    got = {r.dataset: r for r in jobs.refresh_changes(spark, odd, str(tmp_path), since=since).collect()}
    assert set(got) == set(jobs.DASHBOARD_DATASETS)
    if since > "2030":
        assert not any(r.added or r.removed or r.changed for r in got.values())
        return
    old = Datasets(spark, odd, tables=Tables(spark, odd, before=dt.datetime.fromisoformat(since)))
    new = Datasets(spark, odd)
    for name in ("funnel_daily", "agent_monthly", "billing_reconciliation", "tariff_invoice"):
        key = jobs.DASHBOARD_DATASETS[name]
        a, b = ({tuple(r[k] for k in key): r for r in getattr(ds, name).collect()} for ds in (old, new))
        both = a.keys() & b.keys()
        changed = sum(a[k] != b[k] for k in both)
        assert tuple(got[name])[1:] == (len(b) - len(both), len(a) - len(both), changed,
                                        len(both) - changed), name
    a, b = (Counter(map(tuple, ds.ledger_daily.collect())) for ds in (old, new))
    assert tuple(got["ledger_daily"])[1:] == ((b - a).total(), (a - b).total(), 0, (a & b).total())
    run = jobs.latest_run(spark, str(tmp_path), "refresh_changes")
    rows = spark.read.parquet(f"{run}/changes/funnel_monthly").collect()
    assert rows and all(r.before != r.after for r in rows)


def test_both_versions_come_from_one_reading_of_activity(spark, odd, tmp_path, monkeypatch):
    cleaned, clean = [], jobs.conform.activity_clean

    def counted(*args, **kwargs):
        cleaned.append(kwargs)
        return clean(*args, **kwargs)

    monkeypatch.setattr(jobs.conform, "activity_clean", counted)
    jobs.refresh_changes(spark, odd, str(tmp_path))
    assert len(cleaned) == 1
    run = jobs.latest_run(spark, str(tmp_path), "refresh_changes")
    since = dt.datetime.fromisoformat(jobs.DEFAULT_SINCE)
    for version, before in (("before", since), ("after", None)):
        ds = Datasets(spark, odd, tables=Tables(spark, odd, before=before))
        for name in ("agent_time", "funnel_monthly"):
            written = spark.read.parquet(f"{run}/{version}/{name}")
            assert Counter(map(tuple, written.collect())) == Counter(map(tuple, getattr(ds, name).collect()))
