"""Plan shape: no Cartesian product, no row-at-a-time or batch Python in the queries, and the
activity window filter pushed into the Parquet scan."""

import inspect

import pytest

from callfunnel.plans import queries

NAMES = [n for n, f in inspect.getmembers(queries, inspect.isfunction)
         if f.__module__ == queries.__name__ and not n.startswith("_")]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf001, name):
    plan = plan_text(getattr(queries, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_activity_filters_reach_the_scan(spark, sf001):
    plan = plan_text(queries.funnel_monthly(spark, sf001))
    scan = next(line for line in plan.splitlines() if "agent_activity" in line)
    assert "GreaterThanOrEqual(period,202503)" in scan and "In(product_id" in scan
    assert "agent_name" not in scan and "loaded_at" not in scan
