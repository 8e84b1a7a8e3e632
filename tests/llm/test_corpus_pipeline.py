"""Stages of the corpus pipeline on small and odd rows built here."""

import corpus_pipeline


def test_near_duplicates_leave_one_row_of_each_group(spark):
    copied, repeated, nameless = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(5, copied), (3, copied), (5, "a text of its own that stays"), (7, repeated), (7, repeated),
            (None, nameless), (None, nameless), (None, "v w x y z"), (9, nameless), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    want = [(3, copied), (5, "a text of its own that stays"), (7, repeated), (9, nameless), (None, "v w x y z"), (8, None), (8, "")]
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, want))


def test_labels_of_one_kind_drop_nothing(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    spark.range(10).selectExpr("id as doc_id", "1 as toxic").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 20
