"""Cutting texts where no token can span, and remembering what each short piece encodes to.

Both supported vocabularies split a text before every white-space character that follows a
non-space one, and treat the parts alone.  Encoding each part by itself therefore gives the
library's own result for the whole text, and as words repeat, most parts are encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

# White space as the vocabularies' library has it: Python's also takes in U+001C to U+001F.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
SAFE_CUT = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")


@cache
def tokenizer(path: str):
    """The vocabulary file, loaded once in each process; tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in order, in parts of about ``size`` characters, cut at safe places only."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Remembered:
    """What ``describe`` says of each piece's encoding, for a bounded number of short pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], most: int = 600_000,
                 longest: int = 64):
        self.encode, self.most, self.longest = encode, most, longest
        self.known: dict[str, Any] = {}

    def of(self, text: str) -> list[Any]:
        """One value for each piece of the text, in order."""
        found = PIECE.findall(text)
        known = self.known
        missing = list({p for p in found if p not in known})
        if missing:
            if len(known) + len(missing) > self.most:
                known.clear()
                missing = list(set(found))
            known.update(zip(missing, self.encode(missing)))
        values = [known[p] for p in found]
        for p in missing:
            if len(p) > self.longest:
                del known[p]
        return values
