"""The toxicity model and the whole pipeline, on labelled texts that the test makes up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from callfunnel.llm import toxicity
from small_corpus import documents, sentence

INSULTS = ["idiot", "moron", "pathetic", "worthless", "stupid"]  # made up for the test


def corpus():
    rnd, rows, labels = random.Random(8), [], []
    for i in range(500):
        toxic = i % 4 == 0
        words = sentence(rnd, rnd.randint(30, 90)).split()
        for _ in range(6 if toxic else 0):
            words.insert(rnd.randint(0, len(words)), rnd.choice(INSULTS))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = corpus()
    docs = documents(spark, rows + [(900, None), (901, ""), (902, "idiott morron patheticc")])
    model = toxicity.fit(docs, spark.createDataFrame(labels[:350], "doc_id long, toxic int"))
    got = {r.doc_id: r.toxicity for r in toxicity.scored(docs, model, name="toxicity").collect()}
    assert len(got) == 503 and all(0 <= s <= 1 for s in got.values())
    wrong = [i for i, toxic in labels[350:] if (got[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 3
    assert got[900] == got[901] < 0.5 <= got[902]


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, corpus()[0][:5])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.scored(docs.drop("score"), model).collect())


def test_labels_without_documents(spark):
    rows, labels = corpus()
    docs, labels = documents(spark, rows[:9]), spark.createDataFrame(labels, "doc_id long, toxic int")
    for known in (docs.where("doc_id < 0"), docs.withColumn("doc_id", F.lit(-1))):
        model = toxicity.fit(known, labels)
        assert all(r.score < 0.01 for r in toxicity.scored(docs, model).collect())
        assert toxicity.scored(docs.where("doc_id < 0"), model).count() == 0


def test_repeated_rows_score_alike(spark):
    rows, labels = corpus()
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.union(labels))
    got = toxicity.scored(docs.union(docs), model).select("doc_id", "score").collect()
    assert len(got) == 2 * len(set(map(tuple, got))) == 2 * len(rows)


def test_pipeline_of_no_documents(spark, tmp_path):
    rows, labels = corpus()
    documents(spark, rows).where("doc_id < 0").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline(spark, tmp_path):
    rows, labels = corpus()
    rnd = random.Random(9)
    passage, base = sentence(rnd, 60), sentence(rnd, 200)
    rows += [(1000, base), (1001, base), (1002, base + " "), (1003, None)]
    rows += [(1010 + n, f"{sentence(rnd, 70)} {passage} {sentence(rnd, 70)}") for n in range(3)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert not {1001, 1002} & kept and {1000, 1003, 1010, 1011, 1012} <= kept
    toxic = {i for i, label in labels if label}
    assert len(toxic & kept) <= 3 and len(kept & set(range(500)) - toxic) >= 370
    lengths = {r.doc_id: r.length for r in packed}
    assert max(lengths[1011], lengths[1012]) < lengths[1010]
