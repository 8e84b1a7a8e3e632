"""Stream landing and the stream session job.

Landing is a Structured Streaming job: deliveries are decoded on the
executors and appended to the stream staging table by Spark's file sink,
whose commit log makes every micro-batch land exactly once, however often
the job is stopped and restarted from its checkpoint. Each payload is parsed
once: the one sink is split into decodable deliveries and quarantined ones, so
a bad payload never blocks good ones. There is no watermark: late deliveries
are kept and compete in the merge like any other version.

A session lands what has arrived, then merges the whole staging history
into the fact once. Merging per micro-batch would let arrival order beat
version order, so the merge never runs inside the stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart import schema as S
from requestmart.operators.messages import staging_columns, with_decode_flag
from requestmart.plans.merges import merge_source
from requestmart.session import checkpoint_root
from requestmart.sources.warehouse import (
    ADOPTED, LANDED, Warehouse, ensure_fact_table, ensure_stream_staging, persist_upsert, table_exists)


LANDED_SCHEMA = T.StructType([*S.RAW_SCHEMA.fields, *S.MESSAGE_SCHEMA.fields, T.StructField("session", T.LongType()),
                              T.StructField("decodable", T.BooleanType())])


@dataclass
class SessionReport:
    updated_rows: int
    inserted_rows: int
    affected_rows: int
    merge: dict


def land_messages(
    messages: DataFrame,
    staging_path: str,
    checkpoint_path: str,
    dataset_id: str = S.DEFAULT_DATASET_ID,
    received_at: datetime | None = None,
    timeout_seconds: float | None = None,
    available_now: bool = True,
    session: int = 0,
) -> None:
    """Land a stream of deliveries: decodable ones as staging rows, the others unchanged in quarantine.

    With ``available_now`` the session processes what has arrived and stops;
    otherwise it runs until ``timeout_seconds`` and is then stopped. Either
    way the next session resumes from the checkpoint. ``session`` is a number
    kept with the landed rows, for jobs that read only what is new.
    """
    flagged = with_decode_flag(messages)
    bad = [F.when(~F.col("__decodable"), F.col(c)).alias(c) for c in S.MESSAGE_SCHEMA.names]
    landed = flagged.select(*staging_columns(dataset_id, received_at), *bad, F.lit(session).cast("long").alias("session"),
                            F.col("__decodable").alias("decodable"))
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("session", "decodable")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    query = writer.start(f"{staging_path}/{LANDED}")
    try:
        query.awaitTermination(timeout_seconds) if timeout_seconds is not None else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream landing failed: {query.exception()}")


def read_landed(spark: SparkSession, staging_path: str, decodable: bool = True, after_session: int = -1) -> DataFrame:
    """What the stream landed: staging rows, or with ``decodable=False`` the quarantined deliveries."""
    columns = S.RAW_COLUMNS if decodable else S.MESSAGE_SCHEMA.names
    path = f"{staging_path}/{LANDED}"
    if not table_exists(spark, path):
        return spark.createDataFrame([], S.RAW_SCHEMA if decodable else S.MESSAGE_SCHEMA)
    rows = spark.read.schema(LANDED_SCHEMA).parquet(path)
    return rows.where((F.col("decodable") == decodable) & (F.col("session") > after_session)).select(*columns)


def read_stream_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The whole staging history: rows adopted from an older table and all rows landed since."""
    landed, adopted = read_landed(spark, staging_path), f"{staging_path}/{ADOPTED}"
    # Read one by one: Spark takes the stream's log into account only for a folder read alone.
    return spark.read.schema(S.RAW_SCHEMA).parquet(adopted).unionByName(landed) if table_exists(spark, adopted) else landed


def stream_merge_source(staging: DataFrame, loaded_at: datetime) -> DataFrame:
    """Typed, keyed, newest-version rows of the staging history, tagged as the stream feed."""
    return merge_source(staging, S.STREAMING, loaded_at)


def run_stream_session(
    spark: SparkSession,
    messages: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    received_at: datetime | None = None,
    dataset_id: str = S.DEFAULT_DATASET_ID,
    earlier_staging: DataFrame | None = None,
    existing_fact: DataFrame | None = None,
    timeout_seconds: float | None = None,
    only_if_newer: bool = False,
) -> SessionReport:
    """Land new deliveries, then merge the whole staging history into the fact once.

    ``earlier_staging`` holds rows of an older staging table; the first session adopts them.
    """
    checkpoint_root(spark)
    ensure_stream_staging(spark, warehouse.stream_staging, earlier_staging)
    land_messages(
        messages, warehouse.stream_staging, f"{warehouse.checkpoints}/landing", dataset_id, received_at, timeout_seconds,
    )
    ensure_fact_table(spark, warehouse.fact, existing_fact)
    staging = read_stream_staging(spark, warehouse.stream_staging)
    source = stream_merge_source(staging, loaded_at)
    merge = persist_upsert(spark, warehouse.fact, source, only_if_newer=only_if_newer, with_counts=True)
    return SessionReport(merge["updated_rows"], merge["inserted_rows"], merge["affected_rows"], merge)
