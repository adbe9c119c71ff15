"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two random places between its units and written with the middle last: after prefix
and suffix, or after suffix and prefix.  Cuts are ranks among the units, but slicing needs places in
the text.  An indexable skip list leads from one to the other: each step of an express lane carries
its width in units and in characters, and descending by added widths reaches any rank exactly.  Its
lowest lane is the text itself, of which only the last few units are read again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.tables import texts

UNIT = r"[A-Za-z]+|[^A-Za-z]"
STRIDE = 64  # steps of a lane that one step of the lane above passes over
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
          "output string")


class SkipList:
    """The units of a text, found by rank."""

    unit = re.compile(UNIT)
    stretch = re.compile(rf"(?:[A-Za-z]++|[^A-Za-z]){{1,{STRIDE}}}+")

    def __init__(self, text: str):
        self.text = text
        chars = [m.end() - m.start() for m in self.stretch.finditer(text)]
        units = [STRIDE] * len(chars)
        if chars:
            last = self.unit.finditer(text, len(text) - chars[-1])
            units[-1] = sum(1 for _ in last)
        self.lanes = [(units, chars)]  # the widths of every step, the lowest lane first
        while len(chars) > STRIDE:
            starts = range(0, len(chars), STRIDE)
            units = [sum(units[s:s + STRIDE]) for s in starts]
            chars = [sum(chars[s:s + STRIDE]) for s in starts]
            self.lanes.append((units, chars))
        self.units, self.chars = sum(units), sum(chars)

    def place(self, rank: int) -> int:
        """Where in the text its unit number ``rank`` (from 0) starts, or the text's end."""
        if rank >= self.units:
            return self.chars
        step = passed = place = 0
        for units, chars in reversed(self.lanes):
            while passed + units[step] <= rank:
                passed, place, step = passed + units[step], place + chars[step], step + 1
            step *= STRIDE
        rest = islice(self.unit.finditer(self.text, place), rank - passed, None)
        return next(rest).start()


def rearrange(doc_id: int | None, text: str, plain: int, suffix_first: int, seed: int) -> tuple:
    """Units, form, prefix and middle length, and output of one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = SkipList(text)
    n = units.units
    if not text or form % 100 >= 100 - plain or any(
            mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (units.place(r) for r in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return n, form, start, end - start, output


def fill_in_middle(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its middle moved to the end, for most of them.

    ``plain`` percent of the documents stay as they are, as do empty texts (a null is one) and
    texts that hold a marker.  Of the others, ``suffix_first`` percent have form ``spm``, the rest
    ``psm``.  Cuts and form depend on ``seed`` and id only, so a repeated row gives the same result
    again.  Returns ``doc_id``, ``n`` (units: a run of ASCII letters or any other character),
    ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            for part in _by_bytes(batch):
                ids, whole = part.column(0), part.column(1)
                rows = [rearrange(i.as_py(), t.as_py(), plain, suffix_first, seed)
                        for i, t in zip(ids, whole)]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    return texts(docs, id_col, text_col).mapInArrow(convert, RESULT)


def _by_bytes(batch: pa.RecordBatch, most: int = 1 << 26) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text, one row each at least."""
    start = size = 0
    for n, text in enumerate(batch.column(1)):
        size += text.as_buffer().size
        if size >= most:
            yield batch.slice(start, n + 1 - start)
            start, size = n + 1, 0
    if start < len(batch):
        yield batch.slice(start)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)  # the first part is empty
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
