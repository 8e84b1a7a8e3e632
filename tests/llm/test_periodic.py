"""Periodic runs against a version that tries every period at every word."""

import random

import pytest
from pyspark.sql import functions as F

from requestmart.llm import periodic, queries

CLASHING = "n_words string, runs int, start long"


def brute_runs(words, least=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            part = words[begin:begin + length]
            shorter = any(part[d:] == part[:-d] for d in range(1, period))
            if end > begin and length >= max(least, 2 * period) and not shorter:
                found.append((begin, length, period))
            begin = max(end, begin) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = {0: None, 1: "", 2: " \n", 3: "one", 4: "a " * 11, 5: "a " * 12, 6: "é x " * 2000, 7: "x" * 3000}
    for i in range(10, 160):
        words = [f"w{rng.randrange(rng.choice([2, 3, 60]))}" for _ in range(rng.choice([12, 40, 90]))]
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        if i % 3:
            words[start:] = [words[start + k % period] if start + k % period < len(words) else "z" for k in range(len(words) - start)]
        out[i] = "\t".join(words) + "\n"
    return out | {200: out[20], 201: out[20]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, 2) for i, t in texts.items()], f"doc_id long, text string, {CLASHING}").repartition(3)


def test_runs_and_collapsed_texts(docs, texts):
    found = docs.withColumn("found", periodic.collapse_runs(F.col("text")))
    assert found.columns == [*docs.columns, "found"]
    rows = {r["doc_id"]: r["found"] for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        words = (text or "").split()
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in rows[i]["runs"]] == runs, text
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["text"] == (collapsed(words, runs) if runs else text)


def test_run_digests(docs, texts):
    row = queries.collapse_periodic_runs(docs.where("doc_id = 6")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 4000, 2, 2_000_000)
    row = queries.collapse_periodic_runs(docs.where("doc_id = 0")).first()
    assert (row["n_runs"], row["start"], row["length"]) == (0, None, None)
    assert row["runs_sha256"] == row["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(docs):
    assert queries.collapse_periodic_runs(docs.limit(0)).collect() == []
