"""Removal of repeated passages, and backoff scores, compared with plain loops."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callfunnel.llm.language_model import backoff_scores
from callfunnel.llm.passages import _windows, without_repeats
from small_corpus import documents, odd_texts, sentence


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def corpus():
    rnd = random.Random(3)
    shared = [sentence(rnd, n) for n in (49, 50, 51, 120)]
    texts = odd_texts(rnd) + [" ".join(
        [sentence(rnd, rnd.randint(0, 40)), rnd.choice(shared), sentence(rnd, rnd.randint(0, 40))])
        for _ in range(60)]
    texts += [shared[3] + " " + shared[3], "round and round " * 60, "round and round " * 45]
    return list(zip(rnd.sample(range(1000), len(texts)), texts))


def plain(rows, window):
    first = {}
    for i, text in rows:
        words = words_of(text)
        for n in range(len(words) - window + 1):
            key = tuple(words[n:n + window])
            first[key] = min(i, first.get(key, i))
    for i, text in rows:
        words, gone = words_of(text), set()
        for n in range(len(words) - window + 1):
            if first[tuple(words[n:n + window])] < i:
                gone.update(range(n, n + window))
        yield i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 4000])
def test_repeated_passages(spark, chunk_bytes):
    rows = corpus()
    got = without_repeats(documents(spark, rows), chunk_bytes=chunk_bytes).select(
        "document.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 50))


def test_rows_without_id_and_empty_tables(spark):
    text = sentence(random.Random(4), 80)
    rows = documents(spark, [(None, text), (None, text), (3, text), (3, text)])
    assert {r.n_removed for r in without_repeats(rows).collect()} == {0}
    assert without_repeats(rows.where("doc_id > 3")).count() == 0
    assert backoff_scores(rows.where("doc_id > 3")).count() == 0


def test_backoff_scores(spark):
    rows = corpus()
    single, pairs = Counter(), Counter()
    for _, text in rows:
        words = words_of(text)
        single.update(words)
        pairs.update(zip(words, words[1:]))
    total = sum(single.values())
    got = {r.doc_id: r for r in backoff_scores(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = words_of(text)
        chances = [single[w] / total for w in words[:1]]
        chances += [pairs[p] / single[p[0]] if pairs[p] >= 2 else 0.4 * single[p[1]] / total
                    for p in zip(words, words[1:])]
        assert got[i].n_words == len(words)
        if words:
            assert got[i].score == pytest.approx(sum(map(math.log10, chances)) / len(words))
        else:
            assert got[i].score is None


def test_seeds_are_dealt_evenly():
    rnd = random.Random(12)
    rows = pa.table({"text": [sentence(rnd, 400) + f" {n} " + sentence(rnd, 400) for n in range(300)]})
    seeds = np.unique(_windows(rows, 50)[3])
    dealt = np.bincount((seeds >> np.uint64(57)).astype(int), minlength=128)
    assert len(seeds) > 5000 and dealt.max() < 2 * dealt.mean()
