"""Labelled texts are found by their ids; other texts aren't moved."""

from requestmart.llm.labelled import labelled_texts


def test_only_labelled_texts_are_moved(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i else None, 1) for i in range(200)] + [(None, "x", 1), (3, "again", 1)], "id long, text string, label int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(2, 1), (4, None), (5, 7), (None, 1), (999, 1)], "id long, mark int")
    found = labelled_texts(docs, labels, "id", "text", "mark", 1000)
    rows = {(r["id"], r["text"]): r["label"] for r in found.collect()}
    assert rows == {(i, f"text {i}" if i else ""): 1 if i == 2 else i % 2 for i in range(100)} | {(3, "again"): 1}
    assert 10 < labelled_texts(docs, labels, "id", "text", "mark", 30).count() < 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert labelled_texts(docs, labels.limit(0), "id", "text", "mark", 30).collect() == []
