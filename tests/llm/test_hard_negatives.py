"""Hard negatives compared with all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callfunnel.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, bucket int, span string"


def brute_force(vectors, labels, anchors):
    whole = np.floor(256 * np.asarray(vectors, "float64")).astype("int64")
    found = []
    for a in anchors:
        scores = (whole @ whole[a]).tolist()
        order = [i for i in sorted(range(len(scores)), key=lambda i: (-scores[i], i)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a]
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            found += [(a, p, n, i, scores[p], scores[i]) for n, i in enumerate(hard, 1)]
    return sorted(found)


def corpus(seed=4, count=500, width=24):
    """Clusters of vectors of many lengths, some rows labelled wrongly, a fifth of them equal."""
    rng = np.random.default_rng(seed)
    cluster = rng.integers(0, 6, count)
    vectors = rng.normal(0, 1, (6, width))[cluster] + rng.normal(0, 0.5, (count, width))
    vectors *= rng.uniform(0.1, 3, (count, 1))
    vectors[100:200] = vectors[100]
    labels = np.where(rng.random(count) < 0.2, rng.integers(0, 6, count), cluster)
    return vectors.astype("float32"), labels


@pytest.mark.parametrize("bucket_rows", [8192, 60])
def test_same_as_all_products(spark, bucket_rows):
    vectors, labels = corpus()
    rows = [(i, v.tolist(), int(c), 1, 1, "") for i, (v, c) in enumerate(zip(vectors, labels))]
    bad = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + 50 * n, x, 1, 1, 1, "") for n, x in enumerate(bad)]
    rows += [(2000, [1.0] * 24, None, 1, 1, ""), (None, [1.0] * 24, 1, 1, 1, "")] + rows[:80]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3),
                         F.col("vec_id") % 50 == 0, bucket_rows=bucket_rows)
    wanted = brute_force(vectors, labels, range(0, 500, 50))
    assert len(wanted) > 80
    assert sorted(map(tuple, got.collect())) == wanted


def test_few_rows(spark):
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.75], 2), (3, [0.5, 9.0], 2), (4, [0.25], 3),
            (5, [0.0], 1), (6, [-1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    anchor = F.col("vec_id") == 0
    got = sorted(map(tuple, hard_negatives(table, anchor).collect()))
    one = 256 * 256
    assert got == [(0, 1, 1, 2, one, one * 3 // 4), (0, 1, 2, 3, one, one // 2)]
    assert hard_negatives(table.where("vec_id = 0"), anchor).count() == 0
    assert hard_negatives(table.where("vec_id > 2"), anchor).count() == 0
    assert hard_negatives(table.where("vec_id > 9"), anchor).count() == 0
