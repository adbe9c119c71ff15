"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.tables import settled


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller; loops go."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                       F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node on an edge (``a``, ``b``).

    Alternates two kinds of star until nothing moves, which takes a number of rounds that
    grows with the logarithm of the graph.  Minima are aggregated before the shuffle and no
    neighbourhood is gathered in one place.  Nodes without an edge do not appear.
    """
    mark = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges, before = settled(_directed(edges)), None
    while (now := edges.agg(*mark).first()) != before:
        before = now
        edges = settled(_directed(_small_star(_directed(_large_star(edges)))))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
