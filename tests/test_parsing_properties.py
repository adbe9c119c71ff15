"""Parsers against plain Python versions of the same rules, on generated text with Unicode
spaces, signs, separators and stray characters."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callfunnel.functions.dates import parse_day
from callfunnel.functions.numbers import parse_decimal, truncated_count
from callfunnel.functions.text import normalize_key, normalize_label

SPACES = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
          + "\u2028\u2029\u202f\u205f\u3000")
PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")

pieces = st.sampled_from(list("0123456789") + ["12", ".", ",", "-", "+", "e", "NaN", "a", "ñ"]
                         + list(SPACES))
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))
FAST = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def strip(s):
    return s.strip(SPACES)


def py_truncated(s):
    if s is None:
        return 0
    t = strip(s)
    if not PLAIN.fullmatch(t):
        return 0
    whole = re.match(r"[+-]?[0-9]*", t).group(0)
    digits = whole.lstrip("+-")
    return int(whole) if digits else 0


def py_decimal(s):
    if s is None:
        return None
    t = strip(s)
    return float(t) if PLAIN.fullmatch(t) else None


def py_key(s):
    return "NAN" if s is None else strip(s).upper()


def py_label(s):
    if s is None:
        return None
    return re.sub(f"[{SPACES}]+", " ", strip(s)).upper()


def py_day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


@FAST
@given(st.lists(texts, min_size=200, max_size=200))
def test_text_and_number_parsers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(truncated_count(F.col("v")), parse_decimal(F.col("v")),
                    normalize_key(F.col("v")), normalize_label(F.col("v"))).collect()
    for v, (n, d, k, lab) in zip(values, got):
        assert n == py_truncated(v), v
        assert d == py_decimal(v), v
        assert k == py_key(v), v
        assert lab == py_label(v), v


days = st.one_of(
    st.dates(dt.date(1990, 1, 1), dt.date(2040, 12, 31)).map(str),
    st.tuples(st.integers(1990, 2040), st.integers(0, 14), st.integers(0, 33)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.dates(dt.date(2020, 1, 1), dt.date(2030, 1, 1)).map(lambda d: f"{d} 00:00:00"),
    st.dates(dt.date(2020, 1, 1), dt.date(2030, 1, 1)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.sampled_from(["", "N/D", " 2025-01-01", "2025-1-1", None]))


@FAST
@given(st.lists(days, min_size=200, max_size=200))
def test_day_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_day(F.col("v"))).collect()]
    assert got == [py_day(v) for v in values]
