"""Looking up, for every word sequence of a corpus, what all documents together say of it.

A corpus has about as many word sequences as words, far too many to shuffle as rows.  Documents
are dealt into chunks of a few megabytes.  A chunk asks once for each distinct sequence in it: it
sends the sequences' hashes, sorted and packed, to the bucket that holds that range of hashes,
together with what it knows of them.  A bucket combines what all chunks sent and answers each in
the order of its question.  So frequent sequences weigh no more than others, and all sizes stay
those of a chunk or a bucket however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
BLOCK_BYTES = 1 << 18
WHITE = re.compile(rb"[ \t-\r]")
ASK = "chunk int, bucket int, hashes binary, first binary, last binary"
ANSWER = "chunk int, bucket int, answer binary"
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "uint64")  # odd, so invertible


def chunked(docs: DataFrame, text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
            ) -> tuple[DataFrame, int]:
    """``docs`` with a ``chunk`` number, and how many chunks there are.

    The id counts too, so that copies of one text are dealt out like other documents.
    """
    total = docs.agg(F.sum(F.octet_length(text_col) + 64)).first()[0] or 0
    count = int(total // chunk_bytes) + 1
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", text_col), F.lit(count)).cast("int")), count


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of each range of values: a polynomial that doesn't depend on where it starts."""
    factor = BASES[base]
    powers = np.full(len(values) + 1, factor, "uint64")
    powers[0] = 1
    inverse = np.full(len(values) + 1, pow(int(factor), -1, 1 << 64), "uint64")
    inverse[0] = 1
    sums = np.zeros(len(values) + 1, "uint64")
    np.cumsum(values * np.cumprod(powers)[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts])


def words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (bytes between ASCII white space), and the text that each is in."""
    encoded = [t.as_py().encode() for t in texts]
    data = b"\n".join(encoded) + b"\n"
    offsets = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    hashes, places, at = [np.empty(0, "uint64")], [np.empty(0, "int64")], 0
    while at < len(data):
        cut = WHITE.search(data, at + BLOCK_BYTES)
        end = cut.end() if cut else len(data)
        block = np.frombuffer(data, "uint8", end - at, at)
        inside = np.concatenate([[False], (block != 32) & ((block < 9) | (block > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(_ranges(block.astype("uint64") + np.uint64(1), starts, ends, 0))
        places.append(starts + at)
        at = end
    text = np.searchsorted(offsets, np.concatenate(places), side="right") - 1
    return np.concatenate(hashes), text


def sequences(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the place of each first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    starts = starts[text[starts] == text[starts + length - 1]]
    return _ranges(hashes, starts, starts + length, 1), starts


def pack(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: first all lowest bytes, so that compression finds the zeros."""
    return values.view("uint8").reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "uint8").reshape(8, -1).T).view(kind).ravel()


def questions(chunk: int, buckets: int, hashes: np.ndarray, first: np.ndarray, last: np.ndarray
              ) -> pa.Table:
    """Rows that ask the buckets about distinct, sorted hashes."""
    edges = np.searchsorted(hashes, _edges(buckets))
    rows = []
    for bucket, (a, b) in enumerate(zip(edges, [*edges[1:], len(hashes)])):
        if b > a:
            steps = np.diff(hashes[a:b], prepend=np.uint64(0))
            rows.append((chunk, bucket, pack(steps), pack(first[a:b]), pack(last[a:b])))
    return table(rows, ASK)


def _edges(buckets: int) -> np.ndarray:
    return np.array([(b << 64) // buckets for b in range(buckets)], "uint64")


def table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def answered(asked: DataFrame,
             combine: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The answers to all questions, by chunk and bucket.

    ``combine`` gets what was sent for all hashes (``first``, ``last``) in order of hash, and
    where each hash begins, and returns a whole number for each hash.
    """

    def answer(rows: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack(x.as_py(), "uint64"), dtype="uint64") for x in rows["hashes"]]
        together = np.concatenate(hashes)
        order = np.argsort(together, kind="stable")
        ordered = together[order]
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        sent = [np.concatenate([unpack(x.as_py(), "int64") for x in rows[c]])[order]
                for c in ("first", "last")]
        result = np.empty(len(order), "int64")
        result[order] = np.repeat(combine(*sent, begins), np.diff(np.append(begins, len(order))))
        parts = np.split(result, np.cumsum([len(h) for h in hashes])[:-1])
        return table([(c, b, pack(part)) for c, b, part in
                      zip(rows["chunk"].to_pylist(), rows["bucket"].to_pylist(), parts)], ANSWER)

    return asked.groupBy("bucket").applyInArrow(answer, ANSWER)


def answers(rows: pa.Table) -> np.ndarray:
    """A chunk's answers, in the order of its sorted hashes."""
    parts = sorted(zip(rows["bucket"].to_pylist(), rows["answer"].to_pylist()))
    return np.concatenate([np.empty(0, "int64"), *(unpack(a, "int64") for _, a in parts)])
