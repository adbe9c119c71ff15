"""Helpers to compare Spark results with DuckDB results of the reference SQL."""

import math

import duckdb

from callfunnel.sources.tables import SOURCE_TABLES


def duck(data_dir: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def sorted_rows(records):
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, rel=1e-9):
    if a == b:
        return True
    if isinstance(a, int) and isinstance(b, int):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y, rel) for x, y in zip(a, b))
    return False


def assert_same(spark_df, con, sql):
    cols = spark_df.columns
    quoted = ", ".join(f'"{c}"' for c in cols)
    expected = sorted_rows(con.sql(f"SELECT {quoted} FROM ({sql})").fetchall())
    actual = sorted_rows([tuple(r) for r in spark_df.collect()])
    assert len(actual) == len(expected)
    for a, b in zip(actual, expected):
        assert close(a, b), f"{a} != {b}"
