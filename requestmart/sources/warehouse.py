"""Warehouse tables on plain Parquet: daily staging, stream staging and the fact.

The fact is stored partitioned by the date of ``created_at`` (NULL in its own
partition) and range-clustered by borough, agency, complaint type and status,
so filters on those columns skip files through Parquet statistics.

Plain Parquet has no ``MERGE``. An upsert is persisted by rewriting only the
days it touches: the days of the source rows and the days of the target rows
it matches. The merged rows are first stored whole beside the fact, together
with the days they replace; then the days are rewritten from there. Whoever
merges next finishes a rewrite that was stopped, so a merge takes effect whole
or not at all. Stored in the fact's own layout, they are shuffled and sorted once;
putting them in place is a copy. Days that end up empty are overwritten with an
empty frame so no stale copy of a moved request survives. One writer at a time
must own a fact location.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart import schema as S
from requestmart.operators.sizing import DEFAULT_BROADCAST_LIMIT_BYTES, HASHED_KEY_BYTES, row_bytes
from requestmart.operators.upsert import replace_rows, upsert
from requestmart.session import new_run_folder, short_methods, small_scans

DAY = S.FACT_PARTITION_COLUMN
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STORED_FACT_SCHEMA = T.StructType(list(S.FACT_SCHEMA.fields) + [T.StructField(DAY, T.DateType(), True)])
MAX_RECORDS_PER_FILE = 2_000_000
# Folders of the stream staging table: rows of an older table, and rows the stream landed.
ADOPTED, LANDED = "adopted", "landed"
# What is recorded about a rewrite that hasn't ended.
STATE = "days array<string>, first_load boolean"


@dataclass(frozen=True)
class Warehouse:
    """Locations of one warehouse, all below one root folder."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_service_requests"

    @property
    def daily_staging(self) -> str:
        return f"{self.root}/stg_daily"

    @property
    def stream_staging(self) -> str:
        return f"{self.root}/stg_stream"

    @property
    def latest_versions(self) -> str:
        return f"{self.root}/stream_latest"

    @property
    def fact_quarantine(self) -> str:
        return f"{self.root}/fact_quarantine"

    @property
    def refresh_plan(self) -> str:
        return f"{self.root}/refresh_plan"

    @property
    def lake(self) -> str:
        return f"{self.root}/raw_lake"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    @property
    def batch_reports(self) -> str:
        return f"{self.root}/batch_day_reports"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder: files, or one folder a day."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def table_exists(spark: SparkSession, path: str, complete: bool = False) -> bool:
    """Whether a table is stored at ``path``; what a stopped first write left behind doesn't count.

    With ``complete`` the last write must have marked its end.
    """
    names = folder_names(spark, path)
    return "_SUCCESS" in names or not complete and any(n[0] not in "._" for n in names)


def conform_fact(df: DataFrame) -> DataFrame:
    """The 24 fact columns in order and type; a missing column becomes NULL.

    This is how an older fact without ``ingestion_source`` gains the column.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in S.FACT_SCHEMA.fields
        ]
    )


def layout_fact(df: DataFrame) -> DataFrame:
    """Add the day column and range-cluster rows for writing.

    The key is the last range column, so even a day dominated by one
    borough, agency, type and status splits over several tasks.
    """
    order = [DAY, *S.FACT_CLUSTER_COLUMNS, S.KEY]
    with_day = conform_fact(df).withColumn(DAY, F.to_date(F.col("created_at")))
    return with_day.repartitionByRange(*order).sortWithinPartitions(*order)


def write_fact(df: DataFrame, path: str, replace_days_only: bool = True) -> None:
    """Write fact rows laid out by created day; by default only their days are replaced."""
    _write_days(layout_fact(df), path, replace_days_only)


def _write_days(laid_out: DataFrame, path: str, replace_days_only: bool) -> None:
    writer = laid_out.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DAY).parquet(path)


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its ``created_day`` partition column."""
    return spark.read.schema(STORED_FACT_SCHEMA).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact as its 24 columns."""
    return read_stored_fact(spark, path).select(*S.FACT_COLUMNS)


def ensure_fact_table(spark: SparkSession, path: str, existing: DataFrame | None = None) -> bool:
    """Create the fact at ``path`` if absent; returns True when it was created.

    ``existing`` is an older fact kept elsewhere (any layout, possibly without
    ``ingestion_source``); it is laid out here by created day. Without it the
    table is created empty. An existing table is left as it is: reading it
    with the declared schema yields NULL for a column its files lack.
    """
    if not _pending_rewrite(spark, path)["first_load"]:
        finish_rewrite(spark, path)
        if table_exists(spark, path):
            return False
    # Rows of a load that was stopped are overwritten by the next one.
    _note_rewrite(spark, path, [], True)
    write_fact(existing if existing is not None else spark.createDataFrame([], S.FACT_SCHEMA), path, replace_days_only=False)
    if not _stored_days(spark, path):
        _empty_day(spark, path, None)  # one file that tells the columns to whoever reads the table without naming them
    _note_rewrite(spark, path, None)
    return True


def replace_fact(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Put ``rows``, which may come from the fact itself, in place of the whole stored fact.

    The fact stays as it is until all rows are stored beside it. A replacement
    that was stopped after that is finished by the next writer.
    """
    if ensure_fact_table(spark, path, rows):
        return
    _rewrite_days(spark, path, rows, _stored_days(spark, path))


def ensure_stream_staging(spark: SparkSession, path: str, existing: DataFrame | None = None) -> bool:
    """Create the stream staging table (22 text columns) if absent, with the rows of an older one if given.

    Adopted rows and those the stream lands lie in folders of their own below
    ``path``, because Spark reads a folder its stream writes to by the stream's log alone.
    """
    adopted = f"{path}/{ADOPTED}"
    if table_exists(spark, adopted, complete=True):
        return False
    rows = existing if existing is not None else spark.createDataFrame([], S.RAW_SCHEMA)
    rows.select(*S.RAW_COLUMNS).write.mode("overwrite").parquet(adopted)
    return True


def replace_table(rows: DataFrame, path: str) -> None:
    """Rebuild a table at ``path`` from a query result (used for the calendar dimension)."""
    rows.write.mode("overwrite").parquet(path)


def load_staging(rows: DataFrame, path: str) -> None:
    """Replace the daily staging table with ``rows`` (created if absent)."""
    rows.select(*S.RAW_COLUMNS).write.mode("overwrite").parquet(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.RAW_SCHEMA).parquet(path)


def _day_filter(days: list):
    known = [d for d in days if d is not None]
    cond = F.col(DAY).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(DAY).isNull()
    return cond


def _partition_folder(path: str, day: date | None) -> str:
    return f"{path}/{DAY}={NULL_PARTITION if day is None else day.isoformat()}"


def _stored_days(spark: SparkSession, path: str) -> set:
    """The days that have a folder."""
    names = (n.removeprefix(f"{DAY}=") for n in folder_names(spark, path) if n.startswith(f"{DAY}="))
    return {None if n == NULL_PARTITION else date.fromisoformat(n) for n in names}


def _empty_day(spark: SparkSession, path: str, day: date | None) -> None:
    spark.createDataFrame([], S.FACT_SCHEMA).write.mode("overwrite").parquet(_partition_folder(path, day))


def _rewrite_days(spark: SparkSession, path: str, rows: DataFrame, replaced: set) -> list:
    """Put ``rows`` in place of all stored rows of their days and of the ``replaced`` days; returns the emptied days."""
    _write_days(layout_fact(rows), f"{path}_pending/rows", replace_days_only=False)
    _note_rewrite(spark, path, [None if d is None else d.isoformat() for d in replaced])
    return finish_rewrite(spark, path)


def _note_rewrite(spark: SparkSession, path: str, days: list | None, first_load: bool = False) -> None:
    """Record which days the pending rows replace, or that nothing is pending. Without a whole record nothing is."""
    state = spark.createDataFrame([(days, first_load)], STATE).coalesce(1)
    state.write.mode("overwrite").parquet(f"{path}_pending/state")


def _pending_rewrite(spark: SparkSession, path: str) -> dict:
    """What was recorded last: the ``days`` to replace, and whether the table's first load hasn't ended."""
    state = f"{path}_pending/state"
    if not table_exists(spark, state, complete=True):
        return {"days": None, "first_load": False}
    return spark.read.schema(STATE).parquet(state).first().asDict()


def _publish_days(spark: SparkSession, path: str) -> None:
    """Copy the pending rows over their days. They are in order already, so nothing is shuffled."""
    with small_scans(spark):
        _write_days(read_stored_fact(spark, f"{path}_pending/rows"), path, replace_days_only=True)


def finish_rewrite(spark: SparkSession, path: str) -> list:
    """Publish the pending rows of a merge, if any; running it again changes nothing."""
    state = _pending_rewrite(spark, path)
    if state["first_load"]:
        raise RuntimeError(f"the first load of {path} didn't end; run ensure_fact_table with its rows again")
    if state["days"] is None:
        return []
    pending = f"{path}_pending/rows"
    written = _stored_days(spark, pending)
    if written:
        _publish_days(spark, path)
    left = [d for d in (None if d is None else date.fromisoformat(d) for d in state["days"]) if d not in written]
    emptied = [r[0] for r in read_stored_fact(spark, path).where(_day_filter(left)).select(DAY).distinct().collect()] if left else []
    for day in emptied:
        _empty_day(spark, path, day)
    _note_rewrite(spark, path, None)
    spark.createDataFrame([], S.FACT_SCHEMA).write.mode("overwrite").parquet(pending)  # frees the space
    return _sorted_days(emptied)


def persist_upsert(spark: SparkSession, path: str, source: DataFrame, only_if_newer: bool = False,
                   broadcast_source: bool | None = None, with_counts: bool = False) -> dict:
    """Upsert ``source`` into the stored fact, rewriting only the touched days.

    The source is stored once in the shared checkpoint folder, as Parquet, so
    its typing and deduplication run once and each step reads only the columns
    it needs. Returns the touched and emptied days and, with ``with_counts``,
    the rows the merge updates and inserts (measured before it is applied).
    """
    finish_rewrite(spark, path)
    copy = new_run_folder(spark, "merge-source")
    with small_scans(spark), short_methods(spark):
        conform_fact(source).write.parquet(copy)
    result = _merge_stored(spark, path, spark.read.schema(S.FACT_SCHEMA).parquet(copy), only_if_newer, broadcast_source, with_counts)
    spark.createDataFrame([], S.FACT_SCHEMA).write.mode("overwrite").parquet(copy)  # frees the space
    return result


def _merge_stored(spark: SparkSession, path: str, source: DataFrame, only_if_newer: bool, broadcast_source: bool | None,
                  with_counts: bool) -> dict:
    """Upsert a source that is cheap to read several times."""
    src_day = F.to_date(F.col("created_at"))
    stats = source.agg(
        F.count(F.lit(1)).alias("rows"),
        # Whole rows are joined only if versions are compared; otherwise no more than key and creation time is read.
        F.sum(row_bytes(source) if only_if_newer else F.lit(0)).alias("bytes"),
        F.sum(F.octet_length(S.KEY) + HASHED_KEY_BYTES).alias("key_bytes"),
        # One entry per distinct calendar day: bounded by the span of time.
        F.collect_set(F.coalesce(src_day.cast("string"), F.lit(NULL_PARTITION))).alias("days"),
    ).first()

    def fits(size: int | None) -> bool:
        return broadcast_source if broadcast_source is not None else (size or 0) <= DEFAULT_BROADCAST_LIMIT_BYTES

    small = fits(stats["key_bytes"])
    source_days = {None if d == NULL_PARTITION else date.fromisoformat(d) for d in stats["days"]}

    stored = read_stored_fact(spark, path)
    keys = source.select(S.KEY)
    hit = stored.select(S.KEY, DAY).join(F.broadcast(keys) if small else keys, S.KEY, "left_semi")
    # One job gives the days of the matched rows and the merge counts: per key
    # first (rows and days), then one summary row; the day set is bounded by
    # the calendar, the per-key rows never reach the driver.
    day_text = F.coalesce(F.col(DAY).cast("string"), F.lit(NULL_PARTITION))
    per_key = hit.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("n"), F.collect_set(day_text).alias("days"))
    exploded = per_key.select("n", F.posexplode("days").alias("pos", "day"))
    summary = exploded.agg(
        F.coalesce(F.sum(F.when(F.col("pos") == 0, F.col("n"))), F.lit(0)).alias("updated_rows"),
        F.count_if(F.col("pos") == 0).alias("matched_keys"),
        F.count_if((F.col("pos") == 0) & (F.col("n") > 1)).alias("repeated_keys"),
        F.collect_set("day").alias("days"),
    ).first()
    hit_days = {None if d == NULL_PARTITION else date.fromisoformat(d) for d in summary["days"]}
    touched = source_days | hit_days
    result = {"touched_days": _sorted_days(touched), "emptied_days": []}
    if with_counts:
        inserted = int(stats["rows"]) - int(summary["matched_keys"])
        updated = int(summary["updated_rows"])
        result.update(updated_rows=updated, inserted_rows=inserted, affected_rows=updated + inserted)
    if not touched:
        return result

    affected = stored.where(_day_filter(list(touched))).select(*S.FACT_COLUMNS)
    if only_if_newer:
        merged = upsert(affected, source, only_if_newer=True, broadcast_source=fits(stats["bytes"]))
    else:
        repeats = summary["repeated_keys"]
        repeated = per_key.where("n > 1").select(S.KEY, F.col("n").alias("target_rows")) if repeats else None
        others = None
        if not small and fits((affected.count() - summary["updated_rows"]) * 2 * HASHED_KEY_BYTES):
            # Often a merge replaces nearly all rows of its days; then the few others' keys tell which rows stay.
            others = affected.select(S.KEY).join(keys, S.KEY, "left_anti").distinct()
        merged = replace_rows(affected, source, repeated, broadcast_keys=small,
                              broadcast_repeated=small or fits(repeats * 2 * HASHED_KEY_BYTES), unmatched=others)
    result["emptied_days"] = _rewrite_days(spark, path, merged, touched)
    return result


def _sorted_days(days) -> list:
    return sorted(days, key=lambda d: (d is None, d))
