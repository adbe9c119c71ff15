"""Approximate headcount and shift unit stay within their stated bounds."""

from callfunnel.plans import queries


def test_headcount_estimate_within_bounds(spark, sf01):
    exact = {(r.period, r.day): r.agents for r in queries.headcount_daily(spark, sf01).collect()}
    approx = {(r.period, r.day): r.agents
              for r in queries.headcount_daily_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n < 10:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_shift_unit_from_approximate_percentile(spark, sf01, odd):
    for folder in (sf01, odd):
        exact = queries.shift_hours(spark, folder).first()
        approx = queries.shift_hours_approx(spark, folder).first()
        assert approx.divisor == exact.divisor
