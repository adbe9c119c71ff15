"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions.

Vectors are rounded down to integers and kept in vertical layout: blocks of many vectors, one
array for each dimension, largest spread first.  A query adds up a few dimensions of all
candidates at a time.  What the rest can still add is at most the product of the remaining
lengths of both vectors, so candidates that can no longer reach the query's k-th best score are
dropped and the survivors compacted before the next block of dimensions.

Queries and candidates meet block against block: every pair of blocks is one small task, whose
size doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfunnel.llm.tables import ship_package, stored

DIMENSIONS = 16  # added up between two rounds of pruning
MOST_TASKS = 10_000
BLOCK = "block int, ids binary, numbers binary, width int"


def search(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
           k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (a row) the ids and scores of its k best candidates (columns).

    A query's own id takes no part; ties go to smaller ids.  Rows of one id with equal scores
    fill one place, so enough rows are kept for ``k`` places if the id with most rows had them all.
    """
    rows = k * int(np.unique(ids, return_counts=True)[1].max(initial=1))
    order = np.argsort(-candidates.astype("float64").var(axis=1), kind="stable")
    candidates, queries = candidates[order], queries[:, order]
    cuts = range(0, len(order), DIMENSIONS)

    def rest(x: np.ndarray) -> list[np.ndarray]:
        """Length of each column without the dimensions before every cut."""
        return [np.sqrt((x[c:].astype("float64") ** 2).sum(axis=0)) for c in cuts]

    candidate_rest, query_rest = rest(candidates), rest(queries.T)
    for n, (query, own) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != own)
        scores = np.zeros(len(alive), "int64")
        for c, start in enumerate(cuts):
            part = slice(start, start + DIMENSIONS)
            block = candidates[part] if len(alive) == len(ids) else candidates[part][:, alive]
            scores = scores + (query[part] @ block).astype("int64")
            if c + 1 == len(cuts) or len(alive) <= rows:
                continue
            slack = query_rest[c + 1][n] * candidate_rest[c + 1][alive] * (1 + 1e-9) + 1e-6
            bound = np.partition(scores - slack, len(alive) - rows)[len(alive) - rows]
            kept = scores + slack >= bound
            alive, scores = alive[kept], scores[kept]
        best = np.lexsort((ids[alive], -scores))[:rows]
        if rows > k:
            places = np.stack([ids[alive][best], scores[best]])
            best = best[np.diff(places, prepend=places[:, :1] - 1).any(axis=0)][:k]
        yield own, ids[alive][best], scores[best]


def _blocks(vectors: DataFrame, count: int, width: int) -> DataFrame:
    """Rows dealt into ``count`` blocks, each a matrix with one row for each dimension."""

    def vertical(rows: pd.DataFrame) -> pd.DataFrame:
        numbers = np.zeros((width, len(rows)), "int64")
        for n, x in enumerate(rows["numbers"]):
            numbers[:len(x), n] = x
        if np.abs(numbers).max(initial=0) < 1 << 15:
            numbers = numbers.astype("int16")
        return pd.DataFrame({"block": [rows["block"].iloc[0]],
                             "ids": [rows["vec_id"].to_numpy("int64").tobytes()],
                             "numbers": [numbers.tobytes()], "width": [numbers.itemsize]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    return dealt.groupBy("block").applyInPandas(vertical, BLOCK)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
          block_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding"
          ) -> DataFrame:
    """The ``k`` highest inner products of each query with every other row, exactly.

    Components count as ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores rank by the smaller id, and a table with fewer rows
    gives fewer.  Vectors that are null or hold a null or non-finite component, and rows without
    an id, take no part; shorter vectors count as padded with zeros.  Of rows that repeat an id,
    each is a candidate and a query, and results are those of the id as a whole.
    """
    ship_package(vectors.sparkSession)
    column = F.col(vector_col)
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = stored(vectors.where(column.isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), is_query.alias("is_query"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("numbers")).distinct())
    sizes = usable.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("numbers"))).first()
    rows, asked, width = sizes[0], sizes[1], sizes[2] or 1
    blocks = -(-rows // block_rows) or 1
    candidates = _blocks(usable, blocks, width)
    queries = _blocks(usable.where("is_query"), -(-asked // block_rows) or 1, width)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, own = np.frombuffer(row.ids), np.frombuffer(row.query_ids)
                ids, own = ids.view("int64"), own.view("int64")
                matrices = [np.frombuffer(x, f"int{8 * size}").reshape(width, -1) for x, size in (
                    (row.numbers, row.width), (row.query_numbers, row.query_width))]
                exact = all(x.itemsize == 2 for x in matrices) and width <= 1 << 20
                matrices = [x.astype("float64" if exact else "int64") for x in matrices]
                found = [pd.DataFrame({"query_id": q, "vec_id": i, "score": s}) for q, i, s in
                         search(np.ascontiguousarray(matrices[1].T), own, matrices[0], ids, k)]
                yield pd.concat(found)

    asked_blocks = queries.select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
        F.col("numbers").alias("query_numbers"), F.col("width").alias("query_width"))
    parts = -(-asked // block_rows) or 1
    pair = F.col("query_block").cast("long") * blocks + F.col("block")
    tasks = min(blocks * parts, MOST_TASKS)
    meeting = candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(
        asked_blocks, "query_block").repartitionById(tasks, F.pmod(pair, F.lit(tasks)).cast("int"))
    scores = meeting.select("ids", "numbers", "width", "query_ids", "query_numbers",
                            "query_width").mapInPandas(
        compare, "query_id long, vec_id long, score long").distinct()
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scores.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
