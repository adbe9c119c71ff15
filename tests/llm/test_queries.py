"""The columns that queries derive from an operator's results, worked out plainly."""

import hashlib
import os

from tokenizers import Tokenizer

from callfunnel.llm import queries
from small_corpus import documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_and_counts(spark, tmp_path):
    passage = " ".join(f"word{n}" for n in range(60))
    rows = [(1, f"first  {passage}"), (2, f"{passage} last"), (3, None), (4, "é " * 700)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert (got[2].n_words, got[2].n_removed, got[2].kept_sha256) == (61, 60, sha("last"))
    assert got[1].kept_sha256 == sha(f"first {passage}") and got[3].kept_sha256 == sha("")
    long = {r.doc_id: r.over_limit for r in queries.token_budget(spark, str(tmp_path)).collect()}
    assert long == {1: False, 2: False, 3: False, 4: True}
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own.no_truncation()
    own.no_padding()
    for r in queries.encoded_texts(spark, str(tmp_path)).collect():
        ids = own.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids))), sha(own.decode(ids, skip_special_tokens=False)))
    for r in queries.infilled_texts(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == sha(dict(rows)[r.doc_id] or "")
    shards = queries.balanced_shards(spark, str(tmp_path)).collect()
    assert {(r.law, r.grown_shard) for r in shards} == {("bytes", None)} and len(shards) == 4
