"""Fill-in-middle compared with plain slicing of the list of units."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from callfunnel.llm.infilling import SkipList, fill_in_middle, restored
from small_corpus import documents, odd_texts, sentence

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def test_skip_list_finds_every_rank():
    rnd = random.Random(8)
    for size in (0, 1, 2, 63, 64, 65, 500, 5000, 20_000):
        text = "".join(rnd.choice("ab Zé.\n🙂") for _ in range(size)) + "word" * (size % 2)
        units, found = UNIT.findall(text), SkipList(text)
        assert (found.units, found.chars) == (len(units), len(text))
        for rank in {0, len(units), *(rnd.randint(0, len(units)) for _ in range(200))}:
            assert found.place(rank) == len("".join(units[:rank]))


def expected(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, other, form, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or form % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    start, end = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, start), (start, end), (end, n)))
    if order % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_documents(spark):
    rnd = random.Random(9)
    texts = odd_texts(rnd) + ["has <S> inside", "<<S<P <M", "<", "S>", "a<<P<S" * 40, "$1 \\$2"]
    texts += [sentence(rnd, rnd.randint(1, 400)) for _ in range(300)]
    rows = list(enumerate(texts))
    got = fill_in_middle(documents(spark, rows + rows[:20]))
    got = got.withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    wanted = [expected(i, t or "") for i, t in rows + rows[:20]]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_null_id_and_empty_table(spark):
    docs = documents(spark, [(None, "some text"), (None, None)])
    assert {r.doc_id for r in fill_in_middle(docs).collect()} == {None}
    assert fill_in_middle(docs.where("doc_id = 1")).count() == 0
