"""Scoring documents by how usual their word pairs are in the whole corpus.

The score is a stupid-backoff bigram model's: a pair counts relative to its first word, or, if it
occurs nowhere else, its second word relative to all words, with a penalty.  Count tables are
partitioned by hash; chunks of documents ask them for each distinct n-gram once, and the answers
are joined to the n-grams in the texts and summed for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callfunnel.llm import chunks
from callfunnel.llm.tables import texts

SCORE = "doc_id long, n_words long, score double"
ALL_WORDS = np.zeros(1, "uint64")  # stands for the empty n-gram, which every word continues


def _ngrams(texts_: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Each word's hash and text, and the hash of each pair with the place of its first word."""
    word, text = chunks.words(texts_)
    return word, text, *chunks.sequences(word, text, 2)


def backoff_scores(docs: DataFrame, penalty: float = 0.4, least: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``: the mean log10 of each word given the one before.

    Counts are those of all rows, repeated ones included.  A pair seen fewer than ``least``
    times backs off: by default one that only this document has.  Words are what stands between
    white space, as written.  A null text or one without words has a null score.
    """
    rows, count = chunks.chunked(texts(docs, id_col, text_col))

    def ask(rows: pa.Table) -> pa.Table:
        word, _, pair, _ = _ngrams(rows["text"])
        grams, times = np.unique(np.concatenate([word, pair]), return_counts=True)
        grams, times = np.append(ALL_WORDS, grams), np.append(len(word), times)
        return chunks.questions(rows["chunk"][0].as_py(), count, grams, times, np.zeros_like(times))

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        word, text, pair, start = _ngrams(rows["text"])
        grams = np.append(ALL_WORDS, np.unique(np.concatenate([word, pair])))
        counts = chunks.answers(found)
        of_word, of_pair = (counts[np.searchsorted(grams, x)] for x in (word, pair))
        chance = of_word / counts[:1]
        follows = np.zeros(len(word), bool)
        follows[start + 1] = True
        chance[follows] *= penalty
        seen = of_pair >= least
        chance[start[seen] + 1] = of_pair[seen] / of_word[start[seen]]
        n_words = np.bincount(text, minlength=rows.num_rows)
        total = np.bincount(text, np.log10(chance), rows.num_rows)
        mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": rows["doc_id"], "n_words": n_words.astype("int64"),
                         "score": mean})

    by_chunk = rows.groupBy("chunk")
    counted = chunks.answered(by_chunk.applyInArrow(ask, chunks.ASK),
                              lambda times, _, begins: np.add.reduceat(times, begins))
    return by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(score, SCORE)
