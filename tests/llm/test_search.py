"""Exact vector search compared with all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callfunnel.llm.top_k import top_k

SCHEMA = "vec_id long, embedding array<float>, rank int, block int"


@pytest.mark.parametrize("block_rows", [8192, 70])
def test_top_k(spark, block_rows):
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 1, (400, 48)) * np.linspace(2, 0.1, 48)
    vectors[100:130] = vectors[100]  # ties
    vectors = vectors.astype("float32")
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1, 1), (1020, [float("nan")] * 48, 1, 1), (None, [1.0] * 48, 1, 1),
             (1040, [float("inf")] * 48, 1, 1), (1060, [None] * 48, 1, 1)]
    got = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0,
                block_rows=block_rows)
    whole = np.floor(64 * vectors.astype("float64")).astype("int64")
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:20]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_rows_that_repeat_an_id_fill_one_place(spark, block_rows):
    vectors = [[1.0, n / 64] for n in range(60)]
    rows = [(i, v, 1, 1) for i, v in enumerate(vectors)] + [(59, vectors[59], 1, 1)] * 29
    rows += [(58, [1.0, 58 / 64, float(x)], 1, 1) for x in range(25)]  # equal scores, other vectors
    got = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == [
        (1, n, 60 - n, 64 * 64 + 60 - n) for n in range(1, 21)]


def test_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0], 1, 1), (1, [0.5], 1, 1)], SCHEMA)
    query = F.col("vec_id") == 0
    assert list(map(tuple, top_k(rows, query).collect())) == [(0, 1, 1, 2048)]
    assert top_k(rows.where("vec_id = 0"), query).count() == 0
    assert top_k(rows.where("vec_id = 1"), query).count() == 0
    assert top_k(rows.where("vec_id = 2"), query).count() == 0
