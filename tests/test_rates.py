"""Index-rate resolution: the one-day lookup agrees with the per-day table, and the rules hold
on hand-built replies."""

import datetime as dt

from pyspark.sql import functions as F

from callfunnel.operators.rates import rate_as_of, rate_on_day, rates_from_payloads, request_days
from callfunnel.sources.tables import read_table

REPLIES = "response_id bigint, requested_day date, feed string, payload string, received_at timestamp_ntz"


def test_one_day_lookup_matches_table(spark, sf001):
    replies = read_table(spark, sf001, "rate_responses")
    typed = rates_from_payloads(replies)
    table = {r.day: (r.rate, r.rate_day, r.source)
             for r in rate_as_of(typed, request_days(replies)).collect()}
    days = sorted(table)[::37] + [dt.date(2030, 1, 1)]
    for d in days:
        got = [(r.rate, r.rate_day, r.source) for r in rate_on_day(typed, d).collect()]
        assert got == ([table[d]] if d in table else [])


def test_primary_within_a_week_else_secondary(spark):
    t = dt.datetime(2026, 3, 1, 8)
    rows = [
        (1, dt.date(2026, 3, 1), "primary", '{"Series":{"Obs":[{"value":"38.000,50"}]}}', t),
        (2, dt.date(2026, 3, 5), "primary", '{"Series":{"Obs":[{"value":"5"}]}}', t),
        (3, dt.date(2026, 3, 12), "primary", '{"Series":{"Obs":[]}}', t),
        (4, dt.date(2026, 3, 12), "secondary",
         '{"serie":[{"fecha":"2026-03-10T03:00:00.000Z","valor":"38100,25"}]}', t),
    ]
    typed = rates_from_payloads(spark.createDataFrame(rows, REPLIES))
    assert [r.rate for r in typed.orderBy("response_id").collect()] == [38000.5, 5.0, None, 38100.25]
    days = spark.createDataFrame([(dt.date(2026, 3, 5),), (dt.date(2026, 3, 12),)], "day date")
    got = {r.day: (r.rate, r.source) for r in rate_as_of(typed, days).collect()}
    assert got == {dt.date(2026, 3, 5): (38000.5, "primary"),
                   dt.date(2026, 3, 12): (38100.25, "secondary")}
    assert rate_on_day(typed, dt.date(2026, 3, 12)).select(F.col("source")).first()[0] == "secondary"
