"""Jobs that put the stored fact right: rebuild it from everything kept, repair its grain, catch up on closures."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart import schema as S
from requestmart.functions.parsing import parse_wallclock
from requestmart.operators.conform import created_day, typed_projection
from requestmart.operators.dedup import latest_per_key
from requestmart.plans.batch import BatchReport, DayInstant, fixed_instant, run_days, stamp_days
from requestmart.plans.reports import days_to_rerun
from requestmart.sources.lake import read_lake, write_raw_lake
from requestmart.sources.warehouse import Warehouse, ensure_fact_table, read_fact, replace_fact, table_exists
from requestmart.streaming.landing import read_stream_staging

PLAN = "days array<date>, extracted_at timestamp, loaded_at timestamp, done boolean"


def land_all_days(source: DataFrame, warehouse: Warehouse, dataset_id: str, extracted_at: DayInstant) -> None:
    """Land every upstream record with a readable creation time in the raw lake, whatever its day."""
    dated = source.withColumn("window_day", created_day()).where("window_day is not null")
    write_raw_lake(stamp_days(dated, dataset_id, extracted_at), warehouse.lake, allow_empty=True)


def rebuild_fact(spark: SparkSession, warehouse: Warehouse, loaded_at: datetime) -> None:
    """Build the fact anew from the raw lake and the stream staging history; the old fact plays no part.

    The newest version of each request wins, whichever feed brought it. If both brought the same one, it counts as
    batch. The stored fact is replaced once the new one is complete.
    """
    feeds = [(read_stream_staging(spark, warehouse.stream_staging), False)]
    if table_exists(spark, warehouse.lake):
        feeds.append((read_lake(spark, warehouse.lake).select(*S.RAW_COLUMNS), True))
    typed = [typed_projection(rows).withColumn("from_lake", F.lit(lake)) for rows, lake in feeds]
    # The last column decides between versions that are equal in all others.
    latest = latest_per_key(typed[0].unionByName(typed[1]) if len(typed) > 1 else typed[0])
    feed = F.when(F.col("from_lake"), S.BATCH).otherwise(S.STREAMING)
    replace_fact(spark, warehouse.fact, latest.withColumns({"etl_loaded_at": F.lit(loaded_at).cast("timestamp"), "ingestion_source": feed}))


def split_repairable(fact: DataFrame, source: DataFrame, key: str = S.KEY) -> tuple[DataFrame, DataFrame]:
    """One row per request with a creation time, and the rows without a key or a known creation time.

    A missing creation time is taken from upstream, the earliest one of the request. Of several rows, the newest
    version stays. Both sides are reduced to a row or two per request before they meet.
    """
    created = source.select(key, parse_wallclock(F.col("created_date")).alias("first_created")).where(
        F.col("first_created").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min("first_created").alias("first_created"))
    undated = fact.where("created_at is null")
    unknown = undated.join(created, key, "left_anti").unionByName(fact.where(F.col("created_at").isNotNull() & F.col(key).isNull()))
    best = lambda rows: latest_per_key(rows.select(*S.FACT_COLUMNS))
    dated = best(undated).join(created, key).withColumn("created_at", F.col("first_created"))
    return best(best(fact.where("created_at is not null")).unionByName(dated.select(*S.FACT_COLUMNS))), unknown.select(*S.FACT_COLUMNS)


def repair_fact(spark: SparkSession, warehouse: Warehouse, source: DataFrame, repaired_at: datetime | None = None) -> None:
    """Give the stored fact its grain back: one row per request, each with a creation time.

    Rows without a key or a known creation time go to quarantine unchanged, in a folder of this repair; one that was stopped
    and runs again with the same ``repaired_at`` writes the same folder. The fact is replaced once the repaired one
    is complete. Repairing again changes nothing.
    """
    repair = (repaired_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    kept, unknown = split_repairable(read_fact(spark, warehouse.fact), source)
    unknown.withColumn("repair", F.lit(repair)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "repair").parquet(warehouse.fact_quarantine)
    replace_fact(spark, warehouse.fact, kept)


def read_fact_quarantine(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The quarantined fact rows of all repairs, with the repair's name."""
    return spark.read.schema(T.StructType([*S.FACT_SCHEMA, T.StructField("repair", T.StringType())])).parquet(warehouse.fact_quarantine)


def _open_plan(spark: SparkSession, path: str):
    if not table_exists(spark, path, complete=True):
        return None
    plan = spark.read.schema(PLAN).parquet(path).first()
    return None if plan["done"] else plan


def _save_plan(spark: SparkSession, path: str, days: list[date], extracted_at: datetime, loaded_at: datetime, done: bool) -> None:
    spark.createDataFrame([(days, extracted_at, loaded_at, done)], PLAN).coalesce(1).write.mode("overwrite").parquet(path)


def refresh_missed_days(spark: SparkSession, source: DataFrame, warehouse: Warehouse, extracted_at: datetime, loaded_at: datetime,
                        dataset_id: str = S.DEFAULT_DATASET_ID, existing_fact: DataFrame | None = None) -> BatchReport:
    """Run the daily batch again for every created day with closures that the fact misses.

    The days and both instants are stored before anything else happens. A job that was stopped goes on with them,
    so it ends with the fact of an uninterrupted one. Days that fail their staging gate are reported and left out.
    """
    ensure_fact_table(spark, warehouse.fact, existing_fact)
    plan = _open_plan(spark, warehouse.refresh_plan)
    if plan is None:
        missed = days_to_rerun(read_fact(spark, warehouse.fact), source).select("day").collect()  # one row a day
        _save_plan(spark, warehouse.refresh_plan, sorted(r["day"] for r in missed), extracted_at, loaded_at, False)
        plan = _open_plan(spark, warehouse.refresh_plan)
    days, instants = plan["days"], [plan["extracted_at"].astimezone(timezone.utc), plan["loaded_at"].astimezone(timezone.utc)]
    report = BatchReport()
    if days:
        report = run_days(spark, source, warehouse, days[0], days[-1], dataset_id, *map(fixed_instant, instants), only_days=days)
    _save_plan(spark, warehouse.refresh_plan, days, *instants, True)
    return report
