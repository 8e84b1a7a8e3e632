"""The text operators applied to whole tables: one function of ``(spark, data_dir)`` each.

``data_dir`` holds ``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels`` and ``conversations`` as Parquet. The functions return digests of
what the operators produce, so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestmart.llm import (decontaminate, jaccard, kneser_ney, lattice, packing, periodic, repeats, sharding,
                             text_quality, toxicity, warc)
from requestmart.llm.labelled import labelled_texts

SHARDS = 40
ROW_BYTES = 16  # what a row takes besides its text
END_OF_TEXT = 1
SPACES = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _words_joined(text: Column) -> Column:
    """The text's words with one space between them."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), F.lit(" "))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of 50 words that an earlier one has, as counts and a digest."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(_words_joined(F.col("text")), 256).alias("kept_sha256"))


def _fold(id_column: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id's text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold("doc_id", 10) == 0)
    model = kneser_ney.train(docs.where(~F.col("held_out")))
    return model.score(docs).drop("text")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, copies of a text next to each other."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copy"))
    placed = sharding.shard_by_bytes(docs, SHARDS, "size", "copy", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment names it in TOKENIZER_DIR.
    """
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer, END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the smallest id among those it is linked to by 80 % equal five-word shingles."""
    return jaccard.link_by_shingles(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives written from all pages hold for each; a revisit's payload is that of its response."""
    records = warc.archive_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("own_bytes"),
        F.sha2("payload", 256).alias("own_digest")).checkpoint()
    targets = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.first("own_bytes").alias("target_bytes"), F.first("own_digest").alias("target_digest"))
    return records.join(targets, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "target_bytes").alias("payload_bytes"),
        F.coalesce("own_digest", "target_digest").alias("payload_digest"), "record_type", "refers_to")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with the number of near-equal ones of its label and the smallest id it is linked to."""
    return lattice.link_by_cosine(_table(spark, data_dir, "embeddings"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items, with these items; one row for each such document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_items(docs, _table(spark, data_dir, "benchmark"))
    return found.where(F.size("benchmark_items") > 0).select("doc_id", "benchmark_items")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0)
    model = toxicity.train(labelled_texts(docs, labels, "doc_id", "text", "toxic", toxicity.LABELLED_ROWS), label_column="label")
    scored = model.score(docs, keep_text=False)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's stretches of words that come round again, and a digest of its text without the repetitions."""
    found = docs.select("doc_id", periodic.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    runs = F.coalesce("runs", F.array())
    # The longest run; of equal ones the first, then that with the smallest period.
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(F.transform(runs, line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(_words_joined(F.col("text")), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
             F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2)
    model = text_quality.train(docs, labels, "doc_id", "text", "quality")
    return docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
