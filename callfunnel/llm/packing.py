"""Packing whole documents into as few fixed-length training sequences as best fit finds.

Documents are placed longest first, each into the open sequence with the least room that still
holds it.  Which sequence that is depends on lengths alone, so the placing runs on the number of
documents of each length (never more rows than a sequence has tokens): a segment tree over the
remaining capacities finds the tightest open sequence in logarithmic time, for a run of equal
documents at once.  Spark tokenizes the texts, numbers the pieces of each length and looks up
every piece's place.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfunnel.llm.pieces import WHITE
from callfunnel.llm.tables import settled, texts

# How the byte-level vocabularies split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, "
          "place long")
PLAN = "length long, low long, high long, sequence long, each long, filled long"


# Matching the pattern above takes memory that grows with white space in a row.
LONG_SPACE = re.compile(f"[{re.escape(WHITE)}]{{10000,}}")


class ByteEncoder:
    """A fast encoder with the ids of a byte-level vocabulary file, special strings included."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in content["model"]["vocab"].items() if token not in special}
        self.special = tuple(special)
        self.texts = Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.spaces = Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text.

        White space before a word belongs together but for its last character, and before a special
        string or the end as a whole; so long white space can be encoded by itself.
        """
        found, start = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            found.append(self.texts.encode_to_numpy(text[start:space.start()], allowed_special="all"))
            found.append(self.spaces.encode_to_numpy(text[space.start():end]))
            start = end
        found.append(self.texts.encode_to_numpy(text[start:], allowed_special="all"))
        return np.concatenate(found)


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a vocabulary file, made once in each process."""
    return ByteEncoder(path)


class Capacities:
    """Segment tree over remaining capacities; tells the smallest one in use from a size up."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` have ``room`` tokens left."""
        if room and count:
            self.runs[room].append((first, count))
            self._note(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._note(room, -1)
        return self.runs[room].pop()

    def _note(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node //= 2

    def tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` that an open sequence has."""
        node = self.leaves + size
        if self.open[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.open[2 * node])
                return node - self.leaves
            node //= 2
        return None


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Rows (length, low, high, sequence, each, filled): of the pieces of that length, numbers low
    to high - 1 go into consecutive sequences from ``sequence`` on, ``each`` to a sequence,
    after the ``filled`` tokens that those hold already.
    """
    tree, plan, sequences = Capacities(capacity), [], 0
    for size in sorted(counts, reverse=True):
        done, left = 0, counts[size]
        while left:
            room = tree.tightest(size)
            if room is None:
                opened = -(-left // (capacity // size))
                tree.add(capacity, sequences, opened)
                sequences += opened
                continue
            first, count = tree.take(room)
            each = min(room // size, left)
            used = min(count, left // each)
            plan.append((size, done, done + used * each, first, each, capacity - room))
            tree.add(room, first + used, count - used)
            tree.add(room - each * size, first, used)
            done, left = done + used * each, left - used * each
    return plan


def cut_and_count(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row for each piece of each document's ids (closed by ``end_id``).

    ``place`` numbers the pieces of equal length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = byte_encoder(tokenizer_path), Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    crc = zlib.crc32(ids[start:end].tobytes())
                    rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
                    start = end
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return docs.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a null text is empty and takes one
    token.  Only a document longer than a sequence is cut, and then all its pieces but the first
    fill one.  Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there, without gaps from 0).  Repeated
    rows and null ids are packed like others; an empty table gives no rows.
    """
    pieces = settled(cut_and_count(texts(docs, id_col, text_col), tokenizer_path, capacity,
                                   end_id))
    by_task = settled(pieces.groupBy("task", "length").count())
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("count").alias("n"))
              .collect()}  # at most one row for each length up to the capacity
    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = by_task.select("task", "length",
                            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    plan = docs.sparkSession.createDataFrame(best_fit(counts, capacity), PLAN)
    number = F.col("place") + F.col("before")
    nth = F.col("number") - F.col("low")
    return (pieces.join(before, ["task", "length"]).withColumn("number", number)
            .join(F.broadcast(plan.withColumnRenamed("length", "of_length")),
                  (F.col("length") == F.col("of_length")) & (F.col("number") >= F.col("low"))
                  & (F.col("number") < F.col("high")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("filled") + nth % F.col("each") * F.col("length")).alias("offset")))
