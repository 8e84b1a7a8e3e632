"""Turn a table of documents into packed training sequences.

Each stage is written to the shared checkpoint folder and read again by the
next one, so a later stage never repeats the work of an earlier one. ``sf_dir``
holds ``documents``, ``labels`` and ``benchmark`` as Parquet.

Every stage takes empty tables, null and empty texts and rows that repeat an
id. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestmart.llm import decontaminate, jaccard, packing, repeats, toxicity
from requestmart.llm.labelled import labelled_texts
from requestmart.session import new_run_folder

TOXIC = 0.5
END_OF_TEXT = 1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score, learned from the labelled ones, is 0.5 or more.

    With too few labelled documents of either kind to learn from, all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(labelled_texts(docs, labels, "doc_id", "text", "toxic", toxicity.LABELLED_ROWS), label_column="label")
    if model.trees is None:
        return docs
    return model.score(docs, into="_toxicity").where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group linked by 80 % equal five-word shingles: that with the smallest id.

    Ids may repeat or be missing, so rows are told apart by a number of their own.
    """
    path = new_run_folder(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    linked = jaccard.link_by_shingles(numbered, id_column="_row").select("_row", "component_id")
    linked = linked.join(numbered.select("_row", "doc_id"), "_row").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = linked.groupBy("component_id").agg(first.alias("first")).select("first._row")
    copies = linked.select("_row").join(kept, "_row", "left_anti")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has; the character count follows."""
    cleaned = repeats.remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", cut.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item, also with some words replaced."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_items(docs, benchmark, into="_benchmark_items")
    return found.where(F.size("_benchmark_items") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens, one row for each piece."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
