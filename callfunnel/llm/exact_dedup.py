"""Exact deduplication through an extendible-hash index of all distinct texts.

Texts are hashed, and a directory over the leading bits of the hash says which bucket holds
which range of keys.  A bucket with more bytes than it may hold is split, doubling the directory
when it has no bit left to tell the halves apart.  Each bucket belongs to one task, which chains
different texts of equal key and compares them byte by byte.  The index is written to the
cluster's shared folder, so later steps and lost executors read it there.

Copies collapse before anything is shuffled: a task that reads a text repeatedly sends it once,
with the number of copies, so that a text holding a third of all rows weighs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.tables import settled, texts, whole

PREFIX_BITS = 16
BUCKET_BYTES = 32 << 20
ENTRY = "bucket int, key long, digest string, text string, first_id long, copies long"
INDEX = "bucket int, key long, link int, digest string, keep_id long, group_size long"


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def directory(load: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each key prefix, given the bytes under every prefix.

    Starts with one bucket and splits overfull ones, as far as prefixes can tell keys apart.
    """
    most = int(len(load)).bit_length() - 1
    total = np.concatenate([[0], np.cumsum(load)])
    depth, slots, buckets = 0, [(0, 0)], [(0, 0)]  # a bucket: its own depth, leading bits
    while buckets:
        own, bits = buckets.pop()
        width = most - own
        if total[(bits + 1) << width] - total[bits << width] <= capacity or own == most:
            continue
        if own == depth:
            slots = [slot for slot in slots for _ in range(2)]
            depth += 1
        for half in (2 * bits, 2 * bits + 1):
            span = depth - own - 1
            slots[half << span:(half + 1) << span] = [(own + 1, half)] * (1 << span)
            buckets.append((own + 1, half))
    numbers = {slot: n for n, slot in enumerate(dict.fromkeys(slots))}
    return np.repeat([numbers[slot] for slot in slots], len(load) >> depth).astype("int32")


def _collapsed(rows: DataFrame, buckets: np.ndarray, key_bits: int) -> DataFrame:
    """Index entries of each task's texts: the text once, later copies as a count."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later: dict[str, list] = {}

        def entries(found: list[tuple]) -> pa.RecordBatch:
            digests = [f[0] for f in found]
            lead = np.array([int(d[:16], 16) for d in digests], "uint64")
            columns = [buckets[(lead >> np.uint64(64 - PREFIX_BITS)).astype(int)],
                       (lead >> np.uint64(64 - key_bits)).astype("int64"),
                       digests, *(list(x) for x in zip(*(f[1:] for f in found)))]
            kinds = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["bucket", "key", "digest", "text", "first_id", "copies"])

        for batch in batches:
            new = []
            for doc_id, digest, text in zip(batch["doc_id"].to_pylist(),
                                            batch["digest"].to_pylist(), batch["text"]):
                seen = later.get(digest)
                if seen is None:
                    later[digest] = [None, 0]
                    new.append((digest, text.as_py(), doc_id, 1))
                else:
                    seen[0] = doc_id if seen[0] is None else min(
                        seen[0], seen[0] if doc_id is None else doc_id)
                    seen[1] += 1
            if new:
                yield entries(new)
        again = [(digest, None, first, n) for digest, (first, n) in later.items() if n]
        if again:
            yield entries(again)

    return rows.select("doc_id", "digest", "text").mapInArrow(collapse, ENTRY)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index row for each distinct text, from entries in order of key."""
    links: list[list] = []  # of the current key: digest, text, first id, copies
    current = None
    names = ["bucket", "key", "link", "digest", "keep_id", "group_size"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]

    def closed() -> list[tuple]:
        return [(*current, n, x[0], x[2], x[3]) for n, x in enumerate(links)]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        done = []
        for bucket, key, digest, text, first, copies in zip(
                *(c.to_pylist() if n != 3 else c for n, c in enumerate(batch.columns))):
            if (bucket, key) != current:
                done += closed() if links else []
                links, current = [], (bucket, key)
            text = text.as_py()
            same = next((x for x in links
                         if (x[0] == digest if text is None else x[1] == text)), None)
            if same is None:
                links.append([digest, text, first, copies])
            else:
                same[2] = min((i for i in (same[2], first) if i is not None), default=None)
                same[3] += copies
        if done:
            yield batch_of(done)
    if links:
        yield batch_of(closed())


def text_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = 62,
               id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The digest of every row's text, and the index of the distinct texts."""
    text = normalised(whole(text_col))
    rows = (texts(docs, id_col, text_col).withColumn("text", normalised("text"))
            .withColumn("digest", F.sha2("text", 256)))
    digests = settled(rows.select("doc_id", "digest", F.octet_length("text").alias("size")))
    prefix = F.conv(F.substring("digest", 1, PREFIX_BITS // 4), 16, 10).cast("int")
    load = np.zeros(1 << PREFIX_BITS, "int64")
    for row in (digests.select("digest", "size").distinct().groupBy(prefix.alias("prefix"))
                .agg(F.sum("size").alias("bytes")).collect()):  # at most 2 ** PREFIX_BITS rows
        load[row.prefix] = row.bytes
    buckets = directory(load, bucket_bytes)
    entries = _collapsed(rows, buckets, key_bits)
    index = (entries.repartitionById(int(buckets.max()) + 1, "bucket")  # each bucket is a task
             .sortWithinPartitions("bucket", "key", F.col("text").isNull())
             .mapInArrow(_chain, INDEX))
    return digests, settled(index)


def copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = 62,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which of the rows with an equal text stays.

    Texts are equal when identical after replacing each run of ASCII white space by one space;
    null counts as empty.  Returns ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (of the normalised text).  Of rows that
    repeat the kept id with the same text, one is kept.  Null ids come after all others.
    """
    digests, index = text_index(docs, bucket_bytes, key_bits, id_col, text_col)
    repeats = digests.groupBy("doc_id", "digest").agg(F.count("*").alias("times"))
    found = repeats.join(index.select("digest", "keep_id", "group_size"), "digest")
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.posexplode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("nth", "_"),
        F.col("digest").alias("text_sha256"),
    ).select("doc_id", "keep_id", "group_size",
             (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 0)).alias("kept"),
             "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each distinct text."""
    digest = F.sha2(normalised(whole(text_col)), 256)
    stay = copies(docs, id_col=id_col, text_col=text_col).where("kept").select(
        F.col("doc_id").alias("_keep"), F.col("text_sha256").alias("_digest"))
    rows = docs.withColumn("_row_digest", digest)
    return (rows.join(stay, (F.col("_row_digest") == F.col("_digest"))
                      & F.col(id_col).cast("long").eqNullSafe(F.col("_keep")))
            .dropDuplicates(["_row_digest"]).drop("_keep", "_digest", "_row_digest"))
