"""The newest version of every streamed request, kept from session to session.

A merge needs only the newest version of each request, and the newest of all is
the newest of "newest so far" and "just delivered". So each session reads the
stored table and what has landed since, not the whole history.

The table lies in two folders that take turns. A session writes the one that
isn't current, with its number; the folder with the highest number whose write
ended is the table. A session that is stopped leaves the table as it was, and
the next one takes up what it had landed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart import schema as S
from requestmart.operators.conform import typed_projection
from requestmart.operators.dedup import latest_per_key
from requestmart.sources.warehouse import Warehouse, folder_names, table_exists
from requestmart.streaming.landing import land_messages, read_landed

TURNS = ("even", "odd")
TYPED_SCHEMA = T.StructType([f for f in S.FACT_SCHEMA.fields if f.name in S.TYPED_COLUMNS])


def _last_session(spark: SparkSession, folder: str) -> int | None:
    """The session that a folder was written by, or None if its write didn't end. Sessions without any request count as -1."""
    if not table_exists(spark, folder, complete=True):
        return None
    return max((int(n.removeprefix("session=")) for n in folder_names(spark, folder) if n.startswith("session=")), default=-1)


def read_latest_versions(spark: SparkSession, path: str) -> tuple[DataFrame | None, int, str]:
    """The stored table (None before the first session), its last session, and the folder to write next."""
    sessions = {turn: _last_session(spark, f"{path}/{turn}") for turn in TURNS}
    current = max((t for t in TURNS if sessions[t] is not None), key=lambda t: sessions[t], default=None)
    if current is None:
        return None, -1, f"{path}/{TURNS[0]}"
    table = spark.read.schema(TYPED_SCHEMA).parquet(f"{path}/{current}").select(*S.TYPED_COLUMNS)
    return table, sessions[current], f"{path}/{TURNS[1 - TURNS.index(current)]}"


def keep_latest_versions(spark: SparkSession, messages: DataFrame, warehouse: Warehouse, dataset_id: str = S.DEFAULT_DATASET_ID,
                         received_at: datetime | None = None, earlier_staging: DataFrame | None = None) -> DataFrame:
    """Land new deliveries and bring the stored table up to date with them; returns the table.

    ``earlier_staging`` holds the history before the first session, which starts the table. Redeliveries, and
    deliveries that arrive in another order or over other sessions, give the same table.
    """
    path = warehouse.latest_versions
    table, done, free = read_latest_versions(spark, path)
    land_messages(messages, warehouse.stream_staging, f"{warehouse.checkpoints}/landing", dataset_id, received_at, session=done + 1)
    if table is None:
        table = typed_projection(earlier_staging if earlier_staging is not None else spark.createDataFrame([], S.RAW_SCHEMA))
    new = typed_projection(read_landed(spark, warehouse.stream_staging, after_session=done))
    latest = latest_per_key(table.unionByName(new))
    latest.withColumn("session", F.lit(done + 1)).write.mode("overwrite").partitionBy("session").parquet(free)
    return read_latest_versions(spark, path)[0]
