"""The quality classifier on made-up texts: half plain, half spoilt in one of three ways."""

import random

import pytest
from pyspark.sql import functions as F

from requestmart.llm import text_quality


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = [rng.choice("the water of a river runs down to sea and hills were green in early light".split()) for _ in range(rng.randint(20, 80))]
        good = i % 2
        if not good:
            words = [[w.upper() + "!!" for w in words], [w + "%%%" for w in words], [f"{rng.random():.5f}"] * len(words)][i % 3]
        rows.append((i, " ".join(words), good, "x"))
    rows += [(1000, None, None, "x"), (1001, "", None, "x"), (1002, "river " * 30_000, None, "x"), (None, "sea", 1, "x"), (5, rows[5][1], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, mark int, score string").repartition(3)


def test_held_out_accuracy(docs):
    labels = docs.select("doc_id", F.col("mark").alias("quality")).where("doc_id < 300")
    model = text_quality.train(docs.select("doc_id", "text", "score"), labels)
    scored = docs.withColumn("score", model.score(F.col("text"))).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in scored)
    held = [(r["score"] >= 0.5) == bool(r["mark"]) for r in scored if r["doc_id"] is not None and 300 <= r["doc_id"] < 400]
    assert len(held) == 100 and sum(held) >= 97
    by_id = {r["doc_id"]: r["score"] for r in scored}
    assert by_id[1000] == by_id[1001]


def test_without_both_labels(docs):
    labels = docs.select("doc_id", F.col("mark").alias("quality"))
    score = lambda labels: docs.select(text_quality.train(docs, labels).score(F.col("text"))).first()[0]
    assert score(labels.where("quality = 1")) == 1.0
    assert score(labels.limit(0)) == 0.0


def test_empty_table(docs):
    labels = docs.select("doc_id", F.col("mark").alias("quality"))
    model = text_quality.train(docs.limit(0), labels)
    assert docs.limit(0).select(model.score(F.col("text"))).collect() == []
