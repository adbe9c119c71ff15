"""Token counts, encoding and packing, compared with the vocabulary's own library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callfunnel.llm.bpe import encode_and_decode
from callfunnel.llm.packing import byte_encoder, pack
from callfunnel.llm.pieces import parts
from callfunnel.llm.token_counts import token_counts
from small_corpus import documents, odd_texts, sentence


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def corpus():
    rnd = random.Random(5)
    letters = "".join(rnd.choice("etaoinshrdlu") for _ in range(6000))
    texts = odd_texts(rnd) + [
        letters, letters.upper() + "é" + letters, "12345 " * 50, "a" * 999 + "!" * 999 + "b",
        "<|endoftext|> stays <|startoftext|>text<|endoftext|>", "it's we'll  I'M\r\n\r\n  x ",
        "é ﬁ Ǆ ​　.", "don't</w> <unk> </s>", "🙂" * 500]
    texts += [sentence(rnd, rnd.randint(1, 900)) for _ in range(40)]
    return list(enumerate(texts))


def library(name):
    loaded = Tokenizer.from_file(vocabulary(name))
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def test_counts(spark):
    rows, own = corpus(), library(BYTES)
    got = token_counts(documents(spark, rows), vocabulary(BYTES)).collect()
    assert sorted(map(tuple, got)) == [
        (i, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids))
        for i, t in rows]


def test_white_space_of_any_length(spark):
    own, ends = library(BYTES), ["", "b", "\nb", "<|endoftext|>b", " !", "\x1c"]
    encoder = byte_encoder(vocabulary(BYTES))
    for space in (" ", "\n", "\n \t", "\u3000"):
        for end in ends:
            text = f"a{space * 10_000}{end}{space * 12_000}{end}"
            assert encoder.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids
    packed = pack(documents(spark, [(1, " " * 2_000_000), (2, "a" + "\n" * 2_000_000 + "b")]),
                  vocabulary(BYTES)).groupBy("doc_id").sum("length").collect()
    lines = len(own.encode("a" + "\n" * 1_999_999 + "\nb", add_special_tokens=False).ids)
    assert dict(map(tuple, packed)) == {1: 2_000_001, 2: lines + 1}


def test_long_texts_are_cut_where_no_token_spans():
    own = library(BYTES)
    for _, text in corpus():
        cut = list(parts(text or "", 20))
        assert "".join(cut) == (text or "")
        ids = [i for p in cut for i in own.encode(p, add_special_tokens=False).ids]
        assert ids == own.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding(spark):
    rows, own = corpus(), library(WORDS)
    got = {r.doc_id: r for r in encode_and_decode(documents(spark, rows),
                                                  vocabulary(WORDS)).collect()}
    for i, text in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == own.decode(ids, skip_special_tokens=False)


def best_fit(lengths, capacity):
    """How many sequences plain best-fit decreasing opens."""
    room = []
    for size in sorted(lengths, reverse=True):
        fits = [n for n, left in enumerate(room) if left >= size]
        if not fits:
            room.append(capacity - size)
        else:
            room[min(fits, key=room.__getitem__)] -= size
    return len(room)


@pytest.mark.parametrize("capacity", [2048, 100])
def test_packing(spark, capacity):
    rows, own = corpus(), library(BYTES)
    got = pack(documents(spark, rows), vocabulary(BYTES), capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own_pieces = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own_pieces] == list(range(-(-len(ids) // capacity)))
        assert sum(r.length for r in own_pieces) == len(ids)
        assert all(r.length == capacity for r in own_pieces[1:])
        for r in own_pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for held in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(sequences) == best_fit([r.length for r in got], capacity)


def test_repeated_rows_and_empty_tables(spark):
    rows = documents(spark, [(1, "twice"), (1, "twice"), (None, None)])
    none = rows.where("doc_id > 1")
    for name, run in ((BYTES, token_counts), (WORDS, encode_and_decode), (BYTES, pack)):
        assert run(rows, vocabulary(name)).count() == 3
        assert run(none, vocabulary(name)).count() == 0
