"""Sharding by bytes: complete, gapless, balanced and in the order of the key."""

import random
import zlib

import pytest

from callfunnel.llm.sharding import shard
from small_corpus import documents, odd_texts, sentence


def check(got, rows, shards):
    sizes = [8 + len((t or "").encode()) for _, t in rows]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted(
        (i, 8 + len((t or "").encode()), zlib.crc32((t or "").encode())) for i, t in rows)
    loads = [0] * shards
    for n in range(shards):
        mine = [r for r in got if r["shard"] == n]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        loads[n] = sum(r["size"] for r in mine)
    assert max(abs(load - sum(sizes) / shards) for load in loads) <= max(sizes)


@pytest.mark.parametrize("part_rows", [1_000_000, 20])
def test_every_document_has_one_place(spark, part_rows):
    rnd = random.Random(3)
    texts = odd_texts(rnd) + [sentence(rnd, rnd.randint(1, 300)) for _ in range(400)]
    rows = list(enumerate(texts)) + [(7, "a repeated id")] * 150
    got = shard(documents(spark, rows), 6, part_rows=part_rows).collect()
    check(got, rows, 6)
    if part_rows > len(rows):
        in_order = [r.doc_id for r in sorted(got, key=lambda r: (r["shard"], r.slot))]
        assert in_order == sorted(in_order)


def test_one_key_may_hold_all_rows(spark):
    rows = [(n, "text " * (n % 9)) for n in range(300)]
    got = shard(documents(spark, rows), 4, key_col="document", part_rows=25)
    check(got.collect(), rows, 4)


def test_keys_of_other_types_and_nulls(spark):
    rows = [(n, "x" * n) for n in range(60)]
    docs = documents(spark, rows).selectExpr("doc_id", "text", "if(doc_id < 9, null, text) as name")
    got = shard(docs, 3, key_col="name").collect()
    check(got, rows, 3)
    assert {r.doc_id for r in got if r["shard"] == 0} >= set(range(9))


def test_empty_table(spark):
    assert shard(documents(spark, [(1, "a")]).where("doc_id > 1"), 5).count() == 0
