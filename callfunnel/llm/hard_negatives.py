"""Mining hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors are dealt into buckets of similar length.  A score that an anchor still needs, divided by
its length and the bucket's greatest, is the least cosine that a candidate can have.  That leaves
a feasible range of values for every coordinate, narrow ones where the anchor itself is large.
Sorted lists of those focus coordinates give the candidates within each range; only those in all of
them are scored.

Every anchor first meets its own bucket, which tells what score it needs, then only those others that
can hold such a score.  Buckets and blocks of anchors are bounded, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfunnel.llm.sharding import range_of
from callfunnel.llm.tables import ship_package, stored

FOCUS = 4  # coordinates whose lists are intersected
ANY = 1 << 62
LENGTHS = 64  # ranges of length, at most
FOUND = "anchor_id long, span int, vec_id long, score long"


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate that is asked for."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        lengths = np.sqrt((numbers.astype("float64") ** 2).sum(axis=1))
        self.longest = lengths.max()
        self.directions = numbers / np.maximum(lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Rows whose direction has a value from ``low`` to ``high`` at that coordinate."""
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate])
            self.lists[coordinate] = order, self.directions[order, coordinate]
        order, values = self.lists[coordinate]
        return order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]

    def candidates(self, anchor: np.ndarray, needed: int) -> np.ndarray | slice:
        """Rows that may reach the score ``needed``: all that do are among them."""
        length = np.sqrt((anchor.astype("float64") ** 2).sum())
        reach = length * self.longest
        if needed <= 0 or not reach:
            return slice(None) if needed <= 0 else np.empty(0, int)
        cosine = needed / reach * (1 - 1e-9)
        if cosine > 1:
            return np.empty(0, int)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angles, width = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(cosine)
        lows = np.cos(np.minimum(angles + width, np.pi)) - 1e-7
        highs = np.cos(np.maximum(angles - width, 0)) + 1e-7
        rows = min((self.within(*x) for x in zip(focus.tolist(), lows, highs)), key=len)
        if 4 * len(rows) > len(self.numbers):
            return slice(None)  # no list is telling, and scoring all rows is cheaper
        for coordinate, low, high in zip(focus, lows, highs):
            values = self.directions[rows, coordinate]
            rows = rows[(values >= low) & (values <= high)]
        return rows


def best(bucket: Bucket, ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, anchor_id: int,
         anchor_label: int, lows: np.ndarray, highs: np.ndarray, k: int, alike: bool
         ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each span of scores, from low to high, the ids and scores of its ``k`` best rows."""
    rows = bucket.candidates(anchor, lows.min())
    scores = (bucket.numbers[rows] @ anchor).astype("int64")
    ids, labels = ids[rows], labels[rows]
    fitting = ((labels == anchor_label) == alike) & (ids != anchor_id)
    for span, (low, high) in enumerate(zip(lows, highs)):
        inside = np.flatnonzero(fitting & (scores >= low) & (scores <= high))
        if len(inside) > k:
            least = -np.partition(-scores[inside], k - 1)[k - 1]
            inside = inside[scores[inside] >= least]
        chosen = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
        yield span, ids[chosen], scores[chosen]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row for each vector; shorter ones are padded with zeros."""
    numbers = np.zeros((len(vectors), vectors.map(len).max()), "int64")
    for n, x in enumerate(vectors):
        numbers[n, :len(x)] = x
    return numbers


def _meet(anchors: DataFrame, vectors: DataFrame, parts: int, blocks: int, k: int, alike: bool
          ) -> DataFrame:
    """The ``k`` best rows of every span in the bucket that each row of ``anchors`` names."""

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((4, 0), "int64")]
        if len(asked) and len(rows):
            both = _matrix(pd.concat([asked["numbers"], rows["numbers"]], ignore_index=True))
            if np.abs(both).max(initial=0) ** 2 * float(both.shape[1]) < 1 << 53:
                both = both.astype("float64")  # exact here, and faster
            bucket = Bucket(both[len(asked):])
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, row in zip(both, asked.itertuples()):
                for span, near, scores in best(bucket, ids, labels, anchor, row.vec_id, row.label,
                                               row.lows, row.highs, k, alike):
                    found.append(np.stack([np.full_like(near, row.vec_id),
                                           np.full_like(near, span), near, scores]))
        return pd.DataFrame(np.concatenate(found, axis=1).T,
                            columns=["anchor_id", "span", "vec_id", "score"])

    keys = ["bucket", "block"]
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    copied = vectors.toDF(*vectors.columns).withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return dealt.repartition(parts, *keys).groupBy(*keys).cogroup(
        copied.repartition(parts, *keys).groupBy(*keys)).applyInPandas(compare, FOUND)


def _search(anchors: DataFrame, vectors: DataFrame, buckets: int, blocks: int, k: int, alike: bool
            ) -> DataFrame:
    """The ``k`` best rows in every span of every anchor, with their ``rank``."""
    own = stored(_meet(anchors, vectors, buckets, 1, k, alike))
    enough = own.groupBy("anchor_id", "span").agg(
        F.count("*").alias("found"), F.min("score").alias("score")).where(F.col("found") == k)
    needed = enough.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(
        F.struct("span", "score"))).alias("needed"))  # a few spans for each anchor
    lengths = vectors.groupBy("bucket").agg(F.max("length").alias("longest")).agg(
        F.collect_list(F.struct("bucket", "longest"))).scalar()  # one entry for each bucket
    raised = anchors.join(needed, F.col("vec_id") == F.col("anchor_id"), "left").withColumn(
        "lows", F.transform("lows", lambda low, span: F.greatest(
            low, F.try_element_at("needed", span))))
    least = F.array_min("lows") * (1 - 1e-9)
    others = raised.withColumn("others", lengths).withColumn("other", F.explode(F.filter(
        "others", lambda x: (x["bucket"] != F.col("bucket"))
        & (x["longest"] * F.col("length") >= least))))
    others = others.withColumn("bucket", F.col("other.bucket")).select(anchors.columns)
    found = own.union(_meet(others, vectors, buckets * blocks, blocks, k, alike))
    by_score = Window.partitionBy("anchor_id", "span").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _bucketed(vectors: DataFrame, rows: int, bucket_rows: int) -> DataFrame:
    """Vectors with their ``length`` and ``bucket``: a range of lengths, or a part of a full one."""
    ranges = min(LENGTHS, -(-rows // bucket_rows))
    cuts = [n / ranges for n in range(1, ranges)]
    bounds = vectors.agg(F.percentile_approx("length", cuts)).first()[0] if cuts else []
    ranged = vectors.withColumn("range", range_of(F.col("length"), sorted(set(bounds or []))))
    full = ranged.groupBy("range").agg(F.ceil(F.count("*") / bucket_rows).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col("parts"))
    return ranged.join(F.broadcast(full), "range").withColumn(
        "bucket", F.col("range") + LENGTHS * part).drop("range", "parts")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256, bucket_rows: int = 8192,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
                   ) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives, exactly.

    A row's score is its inner product with the anchor, components counting as
    ``floor(scale * x)``; equal scores go by the smaller id.  The ``positives`` are an anchor's best
    other rows of its label.  Its negatives have another label and ``least`` to ``most`` percent of
    the positive's score; the best ``negatives`` of them are returned as ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null or non-finite component, take no part.  Shorter
    vectors count as padded with zeros.  Of rows that repeat an id, the one with the least label, then
    vector, counts.  An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), is_anchor.alias("is_anchor"),
        F.struct(F.col(label_col).cast("long").alias("label"), numbers.alias("numbers")).alias("row"))
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = stored(usable.groupBy("vec_id").agg(
        F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select(
        "vec_id", "is_anchor", "row.*").withColumn("length", length))
    count, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    rows = stored(_bucketed(rows, count, bucket_rows))
    sizes = {"buckets": rows.select("bucket").distinct().count() or 1,
             "blocks": -(-asked // bucket_rows) or 1}
    everything = rows.drop("is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor")

    def spans(lows: Column, highs: Column) -> list[Column]:
        return [*map(F.col, everything.columns), lows.alias("lows"), highs.alias("highs")]

    alike = stored(_search(anchors.select(spans(F.array(F.lit(-ANY)), F.array(F.lit(ANY)))),
                           everything, k=positives, alike=True, **sizes))
    # A negative score has no span of lower ones, and such positives rank last.
    ranked = alike.where("score >= 0").groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("ranked"))
    low = F.transform("ranked", lambda x: F.ceil(x["score"] * least / 100))
    high = F.transform("ranked", lambda x: F.floor(x["score"] * most / 100))
    unlike = _search(anchors.join(ranked, F.col("vec_id") == F.col("anchor_id")).select(
        spans(low, high)), everything, k=negatives, alike=False, **sizes)
    positive = alike.select("anchor_id", (F.col("rank") - 1).alias("span"),
                            F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return unlike.join(positive, ["anchor_id", "span"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
