"""Every dataset with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from callfunnel.operators.reference_sql import available
from callfunnel.plans import queries
from comparing import duck

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.001": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


def test_every_reference_sql_has_a_query():
    internal = {"ledger_window", "fee_series", "fee_progress", "fee_projections", "fee_weights",
                "funnel_long", "daily_long", "work_order_dim", "reconciliation_refresh",
                "dashboard_refresh", "source_fallback", "activity_with_arrival", "activity_typed"}
    assert set(available()) - set(NAMES) <= internal
