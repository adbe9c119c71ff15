"""Agent results brought up to date from stored totals equal those worked out anew."""

import os

import pytest

from callfunnel.plans import queries
from callfunnel.plans.agent_results import FIGURES, JOB, agent_results_update
from callfunnel.plans.jobs import complete_runs


def results(spark, folder):
    return {(r.agent, r.period, r.campaign): (r.attempts, r.contacts, r.units, r.amount)
            for r in queries.agent_monthly(spark, folder).collect()}


def until(spark, source, folder, time):
    """The tables as they were at a time."""
    for name, column in (("agent_activity", "loaded_at"), ("agent_commissions", "booked_at")):
        spark.read.parquet(f"{source}/{name}.parquet").where(f"{column} < timestamp_ntz '{time}'") \
            .write.parquet(f"{folder}/{name}.parquet")
    for name in ("product_groups", "product_work_orders"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("since", ["2026-03-11 00:00:00", "2025-11-02 10:00:00"])
def test_changes_lead_from_old_to_new_results(spark, odd, tmp_path, since):
    old = results(spark, until(spark, odd, tmp_path, since))
    new = results(spark, odd)
    changes = agent_results_update(spark, odd, str(tmp_path / "kept"), since=since).collect()
    assert len(changes) == len({(r.agent, r.period, r.campaign) for r in changes}) > 0
    for r in changes:
        key = r.agent, r.period, r.campaign
        assert old.get(key, (None,) * 4) == tuple(r[f"old_{c}"] for c in FIGURES["results"])
        now = tuple(r[c] for c in FIGURES["results"])
        assert now != old.get(key)
        old.pop(key, None)
        if now != (None,) * 4:
            old[key] = now
    assert old == new


def test_updates_read_and_write_only_what_is_new(spark, odd, tmp_path):
    kept, data = str(tmp_path / "kept"), tmp_path / "data"
    data.mkdir()
    early = until(spark, odd, data, "2026-03-11 00:00:00")
    assert agent_results_update(spark, early, kept, since="2026-02-01 00:00:00").count() > 0
    runs = complete_runs(spark, kept, JOB)
    again = agent_results_update(spark, early, kept, since="2026-02-01 00:00:00")
    assert again.count() > 0 and complete_runs(spark, kept, JOB) == runs
    none = agent_results_update(spark, early, kept, since="2026-03-11 00:00:00")
    assert none.count() == 0
    late = agent_results_update(spark, odd, kept, since="2026-03-11 00:00:00")
    fresh = agent_results_update(spark, odd, str(tmp_path / "anew"), since="2026-03-11 00:00:00")
    assert sorted(map(str, late.collect())) == sorted(map(str, fresh.collect()))
    newest = complete_runs(spark, kept, JOB)[0].removeprefix("file:")
    written = {name for name in os.listdir(f"{newest}/results") if name.startswith("period=")}
    assert 0 < len(written) < 13
