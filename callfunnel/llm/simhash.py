"""Near-duplicate documents by SimHash fingerprints.

Documents with equal fingerprints collapse first.  Two fingerprints that differ in at most three
bits agree in one of four 16-bit blocks, and of the other 48 bits again in one of four blocks;
so sixteen keys of 28 bits bring every near pair into one shard at least.  In each shard a
vantage-point tree finds the near ones exactly.  (Over all fingerprints at once such a tree could
prune nothing: most lie 32 bits apart, within a few bits of every boundary.)
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.components import components
from callfunnel.llm.hamming import spanning_links
from callfunnel.llm.tables import settled, texts, whole

SEED = 42
MOST_BITS = 3


def fingerprint(text: bytes, shingle: int) -> int:
    """The bits set in over half the hashes of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    starts = np.concatenate([[0], ends])[:len(last)]
    slices = map(slice, starts.tolist(), (last - 1).tolist())
    counts = np.zeros(64, "int64")
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED)),
                         "uint64", len(last))
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits = np.unpackbits(block.view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="int64")
    chosen = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(chosen.view("int64")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a long) and ``text_hash`` of every row.

    Only A-Z are lower-cased.  A text of fewer words than a shingle is one shingle; a null text
    or one without words has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_ = batch.column("text").cast(pa.binary())
            found = [fingerprint(t.as_py(), shingle) for t in texts_]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64()), batch.column("text_hash")],
                ["doc_id", "fingerprint", "text_hash"])

    rows = texts(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long, text_hash long")


def _shard_keys(value: Column) -> Column:
    """The sixteen keys, two of which are equal only for the same choice of blocks."""
    keys = []
    for i in range(4):
        block = F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF)
        others = [F.shiftrightunsigned(value, 16 * n).bitwiseAND(0xFFFF)
                  for n in range(4) if n != i]
        rest = F.shiftleft(others[2], 32) + F.shiftleft(others[1], 16) + others[0]
        for j in range(4):
            part = F.shiftrightunsigned(rest, 12 * j).bitwiseAND(0xFFF)
            keys.append(F.lit(4 * i + j).cast("long") * (1 << 28) + block * (1 << 12) + part)
    return F.array(*keys)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each shard, from rows in order of shard."""
    rest_keys, rest_points = np.empty(0, "int64"), np.empty(0, "uint64")

    def linked(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        several = ends - starts > 1
        links = [link for a, b in zip(starts[several], ends[several])
                 for link in spanning_links(points[a:b], MOST_BITS)]
        pairs = np.array(links, "uint64").reshape(-1, 2).view("int64")
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                          ["a", "b"])

    for batch in batches:
        keys = np.concatenate([rest_keys, batch.column("shard").to_numpy()])
        points = np.concatenate([rest_points,
                                 batch.column("fingerprint").to_numpy().view("uint64")])
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if whole:
            yield linked(keys[:whole], points[:whole])
        rest_keys, rest_points = keys[whole:], points[whole:]
    if len(rest_keys):
        yield linked(rest_keys, rest_points)


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near copies that each row belongs to.

    Rows are linked when their fingerprints differ in at most three of 64 bits, and links carry
    over.  Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the least id that
    links reach, the row's own included) and ``text_hash``.  Texts without words link like others; null
    ids count only where a group has no other.
    """
    prints = settled(fingerprints(docs, shingle, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = (distinct.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint")))
                             .alias("shard"))
             .repartition("shard").sortWithinPartitions("shard").mapInArrow(_near, "a long, b long"))
    grouped = settled(components(links))
    first = distinct.join(grouped, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = first.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id", "text_hash")


def without_near_copies(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: the first of each group.

    Where a group has no id at all, its different texts can't be told apart by id and all stay.
    """
    first = (near_duplicates(docs, shingle, id_col, text_col)
             .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("_first"), F.col("text_hash").alias("_first_hash"))
             .distinct())
    return (docs.withColumn("_hash", F.xxhash64(whole(text_col)))
            .join(first, (F.col("_hash") == F.col("_first_hash"))
                  & F.col(id_col).cast("long").eqNullSafe(F.col("_first")))
            .dropDuplicates([id_col, "_hash"]).drop("_first", "_first_hash", "_hash"))
