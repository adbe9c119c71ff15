"""Removing passages that an earlier document holds too.

Comparing all documents with an automaton of all others would take time that grows with the
square of the corpus.  Two lookups narrow it down, without losing a match: a passage can repeat
only where a short sequence in it does, and its first document is known once its own hash has
been looked up.  The repeated passages of first documents are the reference shards.  Each chunk of
documents gets those it needs, builds a suffix automaton of them and streams its documents
through it; the automaton alone decides what is removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.llm import chunks
from callfunnel.llm.automaton import SuffixAutomaton, within_runs
from callfunnel.llm.tables import settled, ship_package, whole

SEED_WORDS = 16
SHARD_WORDS = 100_000  # of reference passages in one automaton
REFERENCE = "reference long, chunk int, words binary"
NO_ID = np.iinfo("int64").max


def _ordered(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's documents by ascending id, and the ids; a missing id comes last."""
    rows = rows.sort_by("doc_id")
    return rows, rows["doc_id"].fill_null(NO_ID).to_numpy()


def _windows(rows: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Words and their texts; the start of each window, and its seed: the least hash in it.

    Least hashes are small, so they are mixed once more to be dealt evenly.
    """
    word, text = chunks.words(rows["text"])
    size = min(SEED_WORDS, window)
    seed, place = chunks.sequences(word, text, size)
    starts = np.arange(max(0, len(word) - window + 1))
    starts = starts[text[starts] == text[starts + window - 1]]
    if not len(starts):
        return word, text, starts, np.empty(0, "uint64")
    by_place = np.zeros(len(word), "uint64")
    by_place[place] = seed
    views = np.lib.stride_tricks.sliding_window_view(by_place, window - size + 1)
    return word, text, starts, chunks.mixed(views.min(axis=1)[starts])


def _extent(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the first and last document of each (ids ascend)."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    ends = np.append(begins[1:], len(ordered))[:len(begins)] - 1
    return ordered[begins], ids[order[begins]], ids[order[ends]]


def _first_if_shared(first: np.ndarray, last: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The first document of what several have; the largest number for what only one has."""
    least = np.minimum.reduceat(first, begins)
    return np.where(least < np.maximum.reduceat(last, begins), least, NO_ID)


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                    text_col: str = "text", chunk_bytes: int = chunks.CHUNK_BYTES) -> DataFrame:
    """Each row with ``kept_text``, its words that no earlier document's passage covers.

    Words stand between ASCII white space.  A word goes if it lies in ``window`` words in a row
    that also start in a document of smaller id, judged on the texts as given.  Returns the
    columns of ``docs`` in a struct ``document``, and ``kept_text`` (joined by single spaces),
    ``n_words`` and ``n_removed``.  A null text has no words.  Rows without an id are neither
    earlier nor later than others and stay whole; rows that repeat an id don't affect each other.
    """
    ship_package(docs.sparkSession)
    rows, count = chunks.chunked(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), whole(text_col).alias("text"),
        F.struct(*(docs[c] for c in docs.columns if c != text_col)).alias("document")),
        chunk_bytes=chunk_bytes)

    def ask_seeds(rows: pa.Table) -> pa.Table:
        rows, ids = _ordered(rows)
        _, text, starts, seeds = _windows(rows, window)
        named = ids[text[starts]]
        new = np.append(True, (seeds[1:] != seeds[:-1]) | (named[1:] != named[:-1]))[:len(seeds)]
        return chunks.questions(rows["chunk"][0].as_py(), count,
                                *_extent(seeds[new], named[new]))

    def candidates(rows: pa.Table, found: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words, texts, starts of windows whose seed other documents have, and their hashes."""
        word, text, starts, seeds = _windows(rows, window)
        shared = found[np.searchsorted(np.unique(seeds), seeds)] < NO_ID
        hashes, places = chunks.sequences(word, text, window)
        return word, text, places[shared], hashes[shared]

    def ask_windows(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows, ids = _ordered(rows)
        _, text, starts, hashes = candidates(rows, chunks.answers(found))
        return chunks.questions(rows["chunk"][0].as_py(), count,
                                *_extent(hashes, ids[text[starts]]))

    def references(rows: pa.Table, found: pa.Table) -> pa.Table:
        """Passages that later documents repeat, and the documents whose passages are needed."""
        rows, ids = _ordered(rows)
        of_seeds = found.filter(pc.less(found["bucket"], count))
        of_windows = found.filter(pc.greater_equal(found["bucket"], count))
        word, text, starts, hashes = candidates(rows, chunks.answers(of_seeds))
        first = chunks.answers(of_windows)[np.searchsorted(np.unique(hashes), hashes)]
        own = ids[text[starts]]
        needed = np.unique(first[first < own])
        found_rows = [(int(f), rows["chunk"][0].as_py(), None) for f in needed]
        begins = np.zeros(len(word) + 1, bool)
        begins[starts[(first == own) & (own < NO_ID)]] = True
        for low, high in within_runs(begins, 1):
            for n in np.unique(text[low:high]):
                a, b = (low + np.searchsorted(text[low:high], n, side) for side in ("left", "right"))
                found_rows += [(int(ids[n]), -1, word[at:min(b, at + SHARD_WORDS) + window - 1]
                                .tobytes()) for at in range(a, b, SHARD_WORDS)]
        return chunks.table(found_rows, REFERENCE)

    def removed(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows, ids = _ordered(rows)
        word, text = chunks.words(rows["text"])
        gone = _repeated(word, text, ids, found.sort_by("reference"), window)
        ends = np.searchsorted(text, np.arange(rows.num_rows + 1))
        kept = []
        for n, value in enumerate(rows["text"]):
            own = value.as_py().encode().split()
            if gone[ends[n]:ends[n + 1]].any():
                own = compress(own, ~gone[ends[n]:ends[n + 1]])
            kept.append(b" ".join(own).decode())
        total = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"document": rows["document"], "kept_text": pa.array(kept, pa.string()),
                         "n_words": np.diff(ends).astype("int64"),
                         "n_removed": np.diff(total[ends]).astype("int64")})

    by_chunk = rows.groupBy("chunk")
    seeds = chunks.answered(by_chunk.applyInArrow(ask_seeds, chunks.ASK), _first_if_shared)
    windows = chunks.answered(by_chunk.cogroup(seeds.groupBy("chunk"))
                              .applyInArrow(ask_windows, chunks.ASK), _first_if_shared)
    both = seeds.union(windows.withColumn("bucket", F.col("bucket") + count))
    found = settled(by_chunk.cogroup(both.groupBy("chunk")).applyInArrow(references, REFERENCE))
    passages = found.where("chunk < 0").select("reference", "words").distinct()
    needed = found.where("chunk >= 0").select("reference", "chunk").join(passages, "reference")
    kind = rows.schema["document"].dataType.simpleString()
    return by_chunk.cogroup(needed.groupBy("chunk")).applyInArrow(
        removed, f"document {kind}, kept_text string, n_words long, n_removed long")


def _repeated(word: np.ndarray, text: np.ndarray, ids: np.ndarray, found: pa.Table, window: int
              ) -> np.ndarray:
    """Which words lie in a window that the reference passages have from an earlier document."""
    change = np.zeros(len(word) + 1, "int64")
    passages = [(d, np.frombuffer(w.as_py(), "uint64"))
                for d, w in zip(found["reference"].to_pylist(), found["words"])]
    sizes = np.cumsum([len(words) for _, words in passages])
    for shard in range(int(sizes[-1] // SHARD_WORDS) + 1 if passages else 0):
        own = [p for p, end in zip(passages, sizes) if end // SHARD_WORDS == shard]
        if not own:
            continue
        automaton = SuffixAutomaton()
        for document, words in own:
            automaton.add(words.tolist(), document)
        known = np.isin(word, np.concatenate([words for _, words in own]))
        for low, high in within_runs(known, window):
            for n in np.unique(text[low:high]):
                a, b = (low + np.searchsorted(text[low:high], n, side) for side in ("left", "right"))
                if b - a < window or ids[n] == NO_ID:
                    continue
                ends = a + np.array(automaton.earlier(word[a:b].tolist(), int(ids[n]), window), int)
                np.add.at(change, ends - window + 1, 1)
                np.add.at(change, ends + 1, -1)
    return np.cumsum(change)[:-1] > 0
