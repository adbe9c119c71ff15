"""Distributed running totals and ranks against brute-force windows, with a hot group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

import pytest

from callfunnel.operators import agents, quality
from callfunnel.operators.ordering import preceding_total, rank_within


def skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 20)}"
        rows.append((group, f"a{i:05d}", rnd.randint(0, 50), rnd.randint(-5, 500)))
    return spark.createDataFrame(rows, "grp string, agent string, units bigint, amount bigint")


def test_positions_match_row_number(spark):
    df = skewed(spark)
    got = preceding_total(df, ["grp"], [F.col("units").desc(), F.col("agent").asc()], out="pos")
    w = Window.partitionBy("grp").orderBy(F.col("units").desc(), F.col("agent").asc())
    want = df.withColumn("pos", F.row_number().over(w) - 1)
    assert sorted(got.select("agent", "pos").collect()) == \
        sorted(want.select("agent", "pos").collect())


def test_ranks_match_rank(spark):
    df = skewed(spark)
    got = rank_within(df, ["grp"], "amount", "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy("amount")))
    assert sorted(got.select("agent", "r").collect()) == sorted(want.select("agent", "r").collect())


def test_quartiles_match_windows(spark):
    base = skewed(spark).withColumnRenamed("grp", "campaign").withColumn("period", F.lit(202601))
    base = base.withColumn("campaign", F.when(F.col("campaign") == "hot", "TDC TITULAR")
                           .otherwise(F.col("campaign")))
    got = agents.agent_quartiles(base.withColumn("attempts", F.lit(0)).withColumn("contacts", F.lit(0)))
    g = Window.partitionBy("period", "campaign")
    pr_u = F.percent_rank().over(g.orderBy("units"))
    pr_a = F.percent_rank().over(g.orderBy("amount"))
    score = F.when(F.col("campaign") == "TDC TITULAR", pr_u).otherwise((pr_u + pr_a) / 2)
    scored = base.withColumn("score", score)
    want = scored.withColumn("quartile", F.ntile(4).over(
        g.orderBy(F.col("score").desc(), F.col("agent").asc())))
    a = {r.agent: (round(r.score, 12), r.quartile) for r in got.collect()}
    b = {r.agent: (round(r.score, 12), r.quartile) for r in want.collect()}
    assert a == b


def test_repartitioning_changes_nothing(spark):
    df = skewed(spark)
    once = preceding_total(df, ["grp"], [F.col("amount").asc(), F.col("agent").asc()], out="p")
    again = preceding_total(df.repartition(13), ["grp"],
                            [F.col("amount").asc(), F.col("agent").asc()], out="p")
    assert sorted(once.select("agent", "p").collect()) == sorted(again.select("agent", "p").collect())


def test_dense_rank_of_means(spark):
    base = skewed(spark).select(F.col("agent"), F.lit(202601).alias("period"),
                                F.col("grp").alias("campaign"),
                                (F.col("units") / 2.0).alias("mean_score"),
                                F.lit(1).cast("bigint").alias("scored"))
    got = quality.quality_ranking(base)
    w = Window.partitionBy("period", "campaign").orderBy(F.col("mean_score").desc())
    want = base.withColumn("rank", F.dense_rank().over(w))
    assert sorted(got.select("agent", "rank").collect()) == \
        sorted(want.select("agent", "rank").collect())


def test_exact_percentile(spark):
    import numpy as np
    rnd = random.Random(3)
    values = [float(rnd.choice([28800, 30600, rnd.randint(1, 40000)])) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "shift double")
    assert agents.shift_hours(df).first().p95 == pytest.approx(np.percentile(values, 95))
