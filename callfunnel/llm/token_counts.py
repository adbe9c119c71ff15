"""Token counts of whole texts, for budgeting a corpus before it is packed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.pieces import Remembered, parts, tokenizer
from callfunnel.llm.tables import texts

BATCH_CHARS = 1 << 20


@cache
def _lengths(path: str) -> Remembered:
    encode = tokenizer(path).encode_batch_fast
    return Remembered(lambda p: map(len, encode(p, add_special_tokens=False)), most=1_000_000)


def _batches(column: pa.Array, size: int) -> Iterator[tuple[list[int], str]]:
    """The column's texts in order with their row numbers, long ones cut at safe places."""
    for row, text in enumerate(column):
        for part in parts(text.as_py(), size):
            yield row, part


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Counts are those of the vocabulary file's own library without added special tokens.  Only
    the lengths leave the Python workers.  A null text counts as empty (0 bytes, 0 tokens);
    repeated rows and null ids are counted like any other; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer_path)
        for batch in batches:
            totals = [0] * batch.num_rows
            for row, part in _batches(batch.column("text"), BATCH_CHARS):
                totals[row] += sum(lengths.of(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = texts(docs, id_col, text_col).withColumn(
        "n_bytes", F.octet_length("text").cast("long"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
