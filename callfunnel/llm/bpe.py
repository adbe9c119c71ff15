"""Encoding whole texts with a word-level BPE vocabulary, and decoding the ids again.

A stretch of text without white space can be of any length, and merging it as one word is
slow.  It is cut in halves down to short leaves that are encoded in parallel threads.  Two
neighbours are then joined by encoding a window around the seam again, wider each time, until
its tokens agree with both sides; a BPE encoding is right when each two adjacent tokens are, so
the spliced tokens are those of the whole word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callfunnel.llm.pieces import WHITE, Remembered, parts, tokenizer
from callfunnel.llm.tables import texts

LEAF_CHARS = 2048
BATCH_CHARS = 1 << 20

Tokens = list[tuple[int, int]]  # (start in the word, id)


class LongWords:
    """Encodes text without white space piecewise, as the vocabulary's library does whole."""

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        from tokenizers import Tokenizer

        self.whole, self.leaf = tokenizer(path), leaf
        self.merging = Tokenizer(self.whole.model)
        self.special = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}

    def encode(self, text: str) -> list[int]:
        """Ids of the text: special strings first, then each word that the vocabulary splits."""
        ids: list[int] = []
        marks = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        for part in re.split(f"({marks})", text) if marks else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                if self.whole.normalizer:
                    part = self.whole.normalizer.normalize_str(part)
                for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(part):
                    ids += [i for _, i in self._tree(word)]
        return ids

    def _merged(self, word: str, start: int, end: int) -> Tokens:
        found = self.merging.encode(word[start:end], add_special_tokens=False)
        return [(start + a, i) for i, (a, _) in zip(found.ids, found.offsets)]

    def _tree(self, word: str) -> Tokens:
        cuts = [*range(0, len(word), self.leaf), len(word)]
        if len(cuts) < 3:
            return self._merged(word, 0, len(word))
        with ThreadPoolExecutor(max_workers=4) as pool:
            level = list(pool.map(lambda ends: self._merged(word, *ends), zip(cuts, cuts[1:])))
        seams = cuts[1:-1]
        while seams:
            joined = [self._join(word, level[i], level[i + 1], seams[i],
                                 seams[i + 1] if i + 1 < len(seams) else len(word))
                      for i in range(0, len(level) - 1, 2)]
            level = joined + level[2 * len(joined):]
            seams = seams[1::2]
        return level[0]

    def _join(self, word: str, left: Tokens, right: Tokens, seam: int, end: int) -> Tokens:
        """Tokens of two neighbours as one text.

        The last token of an encoding that stops inside the word counts as unsettled, as the
        vocabulary marks word ends.
        """
        begin, width = left[0][0], 32
        while True:
            low, high = max(begin, seam - width), min(end, seam + width)
            low = max(start for start, _ in left if start <= low)
            window = self._merged(word, low, high)
            settled = window if high == len(word) else window[:-1]
            ahead = set(left[:-1])
            behind = set(right if end == len(word) else right[:-1])
            first = 0 if low == begin else next(
                (n for n, t in enumerate(settled) if t[0] < seam and t in ahead), None)
            last = next((n for n, t in enumerate(settled) if t in behind), None)
            if first is not None and last is not None and first <= last:
                head = [t for t in left if t[0] < window[first][0]]
                tail = [t for t in right if t[0] > window[last][0]]
                return head + window[first:last + 1] + tail
            if low == begin and high == end:
                return window
            width *= 2


@cache
def _encoder(path: str) -> Remembered:
    """Remembers the packed ids of short pieces.

    Splitting and normalising leave a lower-case ASCII word as it is, so those are only merged.
    """
    whole, words = tokenizer(path), LongWords(path)

    def encode(pieces: list[str]) -> list[bytes]:
        found: dict[str, bytes] = {}
        plain = {p: w.lower() for p in pieces
                 if len(p) <= LEAF_CHARS and (w := p.strip(WHITE)).isascii() and w.isalpha()}
        other = [p for p in pieces if len(p) <= LEAF_CHARS and p not in plain]
        for library, keys, words_ in ((words.merging, plain, list(plain.values())),
                                      (whole, other, other)):
            encoded = library.encode_batch_fast(words_, add_special_tokens=False)
            found.update((p, array("i", e.ids).tobytes()) for p, e in zip(keys, encoded))
        return [found[p] if p in found else array("i", words.encode(p)).tobytes()
                for p in pieces]

    return Remembered(encode)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, the whole text's ``ids``, and ``decoded``, the text that those ids give back.

    Both are what the vocabulary file's own library returns without added special tokens.  A
    null text counts as empty (no ids, empty text); repeated rows and null ids are handled like
    any other; other columns are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, whole = _encoder(tokenizer_path), tokenizer(tokenizer_path)

        def converted(doc_ids: list, found: list[np.ndarray]) -> pa.RecordBatch:
            decoded = whole.decode_batch([x.tolist() for x in found], skip_special_tokens=False)
            ends = np.cumsum([0, *map(len, found)]).astype("int32")
            flat = pa.array(np.concatenate([np.empty(0, "int32"), *found]))
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat),
                 pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

        for batch in batches:
            doc_ids, found, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                ids = b"".join(x for part in parts(text) for x in encoder.of(part))
                doc_ids.append(doc_id)
                found.append(np.frombuffer(ids, "int32"))
                size += len(text)
                if size > BATCH_CHARS:
                    yield converted(doc_ids, found)
                    doc_ids, found, size = [], [], 0
            yield converted(doc_ids, found)

    return texts(docs, id_col, text_col).mapInArrow(
        convert, "doc_id long, ids array<int>, decoded string")
