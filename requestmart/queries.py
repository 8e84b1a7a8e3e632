"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``request_source``,
``request_messages``, ``stream_staging`` and ``request_fact`` (one Parquet
file each) and returns a DataFrame. Jobs that persist tables (lake, staging,
fact) run in a fresh folder below the session's shared checkpoint folder and
return what they stored, read back.

Parameters not given by the caller take the defaults below.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.functions.timecalc import iso_utc_literal
from requestmart.operators import conform, dedup, messages, paging, quality, upsert as up
from requestmart.plans import batch, calendar, dashboard, merges, rebuild, recurrence, reports
from requestmart.session import new_run_folder
from requestmart.sources import lake, tables, warehouse as wh
from requestmart.streaming import landing

UTC = timezone.utc

# Default parameters of the named queries.
DAY = date(2024, 3, 1)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 6, 30)
EXTRACTED_AT = datetime(2024, 3, 2, 5, 0, tzinfo=UTC)
LOADED_AT = datetime(2024, 3, 2, 6, 0, tzinfo=UTC)
STREAMED_AT = datetime(2024, 7, 1, 0, 0, tzinfo=UTC)
RECEIVED_AT = datetime(2024, 7, 7, 23, 0, tzinfo=UTC)
STREAM_LOADED_AT = datetime(2024, 7, 8, 0, 0, tzinfo=UTC)
# Jobs that put the fact right.
KEPT_RECEIVED_AT = datetime(2024, 7, 8, 0, 0, tzinfo=UTC)
REBUILT_AT = datetime(2024, 7, 8, 1, 0, tzinfo=UTC)
REFRESH_EXTRACTED_AT = datetime(2024, 7, 2, 5, 0, tzinfo=UTC)
REFRESH_LOADED_AT = datetime(2024, 7, 2, 6, 0, tzinfo=UTC)
BACKLOG_AS_OF = datetime(2024, 6, 1)
RESOLVED_AS_OF = datetime(2024, 7, 1)
PAGE_SIZE = 50_000
RECENT_RECORDS = 100
TOP_K = 10
HEAVY_HITTER_SHARE = 0.05
RECURRENCE_DAYS = 30


# ---------------------------------------------------------------- inputs

def source(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "request_source")


def messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "request_messages")


def stream_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "stream_staging")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.conform_fact(tables.read_table(spark, data_dir, "request_fact"))


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_view(fact(spark, data_dir))


def stream_source(spark: SparkSession, data_dir: str, loaded_at: datetime = STREAM_LOADED_AT) -> DataFrame:
    return landing.stream_merge_source(stream_staging_table(spark, data_dir), loaded_at)


def calendar_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = calendar.calendar_dimension(spark)
    small = calendar.calendar_days(calendar.DEFAULT_FIRST_DAY, calendar.DEFAULT_LAST_DAY) <= 1_000_000
    return dashboard.join_calendar(view(spark, data_dir), cal, broadcast_calendar=small)


def messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The braces make a pattern of the name, which matches a file as well as a folder of part files.
    return tables.read_messages_stream(spark, f"{data_dir.rstrip('/')}/{{request_messages.parquet}}")


# ---------------------------------------------------------------- conforming

def typed_projection(spark, data_dir):
    return conform.typed_projection(stream_staging_table(spark, data_dir))


def drop_null_keys(spark, data_dir):
    return conform.drop_null_keys(stream_staging_table(spark, data_dir))


def latest_per_key(spark, data_dir):
    return dedup.latest_per_key(conform.typed_projection(stream_staging_table(spark, data_dir)))


def stamp_load(spark, data_dir):
    return stream_source(spark, data_dir)


def day_window_scan(spark, data_dir, day: date = DAY):
    return conform.day_window_scan(source(spark, data_dir), day)


def stamp_lineage(spark, data_dir, day: date = DAY, dataset_id: str = S.DEFAULT_DATASET_ID,
                  extracted_at: datetime = EXTRACTED_AT):
    return conform.stamp_lineage(day_window_scan(spark, data_dir, day), dataset_id, day, extracted_at)


def partition_slice(spark, data_dir, day: date = DAY):
    return conform.partition_slice(fact(spark, data_dir), day)


def dashboard_view(spark, data_dir):
    return view(spark, data_dir)


# ---------------------------------------------------------------- merges

def merge_stream_feed(spark, data_dir, loaded_at: datetime = STREAM_LOADED_AT):
    return merges.merge_stream(fact(spark, data_dir), stream_staging_table(spark, data_dir), loaded_at)


def upsert_if_newer(spark, data_dir):
    return up.upsert(fact(spark, data_dir), stream_source(spark, data_dir), only_if_newer=True)


def merge_counts(spark, data_dir):
    return up.merge_counts(fact(spark, data_dir), stream_source(spark, data_dir))


def stale_stream_overwrites(spark, data_dir):
    return up.stale_overwrites(fact(spark, data_dir), stream_source(spark, data_dir))


def merge_batch_feed(spark, data_dir, day: date = DAY, dataset_id: str = S.DEFAULT_DATASET_ID,
                     extracted_at: datetime = EXTRACTED_AT, loaded_at: datetime = LOADED_AT):
    staged = stamp_lineage(spark, data_dir, day, dataset_id, extracted_at)
    return merges.merge_batch(fact(spark, data_dir), staged, loaded_at)


# ---------------------------------------------------------------- quality

def key_profile(spark, data_dir):
    return quality.key_profile(fact(spark, data_dir))


def validate_daily_staging(spark, data_dir, day: date = DAY):
    return quality.validate_staging(day_window_scan(spark, data_dir, day))


def staging_gate_by_day(spark, data_dir, first: date = FIRST_DAY, last: date = LAST_DAY):
    return quality.staging_gate_by_day(source(spark, data_dir), first, last)


def extract_counts_by_day(spark, data_dir, first: date = FIRST_DAY, last: date = LAST_DAY):
    return quality.extract_counts_by_day(source(spark, data_dir), first, last)


def validate_warehouse_day(spark, data_dir, day: date = DAY):
    return quality.validate_warehouse(day_window_scan(spark, data_dir, day), fact(spark, data_dir), day)


def stream_staging_profile(spark, data_dir):
    return quality.stream_staging_profile(stream_staging_table(spark, data_dir))


def typing_failure_counts(spark, data_dir):
    return quality.typing_failure_counts(source(spark, data_dir))


# ---------------------------------------------------------------- paging and messages

def ordered_page(spark, data_dir, day: date = DAY, offset: int = 0, limit: int = PAGE_SIZE):
    return paging.ordered_page(day_window_scan(spark, data_dir, day), offset, limit)


def most_recent_records(spark, data_dir, n: int = RECENT_RECORDS):
    return paging.most_recent(source(spark, data_dir), n)


def encode_messages(spark, data_dir, dataset_id: str = S.DEFAULT_DATASET_ID, streamed_at: datetime = STREAMED_AT):
    return messages.encode_messages(source(spark, data_dir), dataset_id, streamed_at)


def decode_request_messages(spark, data_dir, dataset_id: str = S.DEFAULT_DATASET_ID,
                            received_at: datetime = RECEIVED_AT):
    return messages.decode_messages(messages_table(spark, data_dir), dataset_id, received_at)


def quarantine_bad_messages(spark, data_dir):
    return messages.quarantine_messages(messages_table(spark, data_dir))


def payload_field_profile(spark, data_dir):
    return messages.payload_field_profile(messages_table(spark, data_dir))


# ---------------------------------------------------------------- reports

def top_complaint_types(spark, data_dir, k: int = TOP_K):
    return reports.top_complaint_types(view(spark, data_dir), k)


def agency_resolution(spark, data_dir):
    return reports.agency_resolution(view(spark, data_dir))


def complaint_type_resolution(spark, data_dir):
    return reports.complaint_type_resolution(view(spark, data_dir))


def agency_monthly_resolution(spark, data_dir):
    return reports.agency_monthly_resolution(view(spark, data_dir))


def borough_complaint_counts(spark, data_dir):
    return reports.borough_complaint_counts(view(spark, data_dir))


def open_backlog_by_agency(spark, data_dir):
    return reports.open_backlog_by_agency(view(spark, data_dir))


def negative_resolution_requests(spark, data_dir):
    return reports.negative_resolution_requests(view(spark, data_dir))


def daily_volume(spark, data_dir):
    return reports.daily_volume(view(spark, data_dir))


def status_counts(spark, data_dir):
    return reports.status_counts(view(spark, data_dir))


def count_by_ingestion_source(spark, data_dir):
    return reports.count_by_ingestion_source(fact(spark, data_dir))


def ingestion_source_by_day(spark, data_dir):
    return reports.ingestion_source_by_day(fact(spark, data_dir))


def resolution_hours_quantiles(spark, data_dir):
    return reports.resolution_hours_quantiles(view(spark, data_dir))


def approx_distinct_keys_by_day(spark, data_dir):
    return reports.approx_distinct_keys_by_day(fact(spark, data_dir))


def approx_top_complaint_types(spark, data_dir, share: float = HEAVY_HITTER_SHARE):
    return reports.approx_top_complaint_types(source(spark, data_dir), share)


def closures_missed_by_batch(spark, data_dir):
    return reports.closures_missed_by_batch(fact(spark, data_dir), source(spark, data_dir))


def days_to_rerun(spark, data_dir):
    return reports.days_to_rerun(fact(spark, data_dir), source(spark, data_dir))


def open_backlog_age_buckets(spark, data_dir, as_of: datetime = BACKLOG_AS_OF):
    return reports.open_backlog_age_buckets(view(spark, data_dir), as_of)


def request_status_history(spark, data_dir):
    return reports.request_status_history(conform.typed_projection(stream_staging_table(spark, data_dir)))


def latest_upstream(spark, data_dir):
    """One typed row per upstream request."""
    return dedup.latest_per_key(conform.typed_projection(source(spark, data_dir)))


def agency_time_to_resolve(spark, data_dir, as_of: datetime = RESOLVED_AS_OF):
    return reports.agency_time_to_resolve(latest_upstream(spark, data_dir), as_of)


def recurring_complaints_by_agency(spark, data_dir, days: int = RECURRENCE_DAYS):
    return recurrence.recurring_complaints_by_agency(source(spark, data_dir), days)


def reconcile_fact_with_source(spark, data_dir):
    """Every request that the fact and upstream don't agree on, with the columns that differ."""
    names = [c.fact for c in S.COLUMNS if c.fact != S.KEY]
    business = names[:names.index("longitude") + 1]
    stored = dedup.latest_per_key(fact(spark, data_dir).select(*(c.fact for c in S.COLUMNS)))
    return reports.reconcile_fact_with_source(stored, latest_upstream(spark, data_dir), business)


def quarantine_rate_by_day(spark, data_dir):
    return reports.quarantine_rate_by_day(messages_table(spark, data_dir))


def due_date_compliance_by_agency(spark, data_dir):
    return reports.due_date_compliance_by_agency(fact(spark, data_dir))


def join_calendar(spark, data_dir):
    return calendar_joined(spark, data_dir)


def weekday_vs_weekend(spark, data_dir):
    return reports.weekday_vs_weekend(calendar_joined(spark, data_dir))


def volume_by_month(spark, data_dir):
    return reports.volume_by_month(calendar_joined(spark, data_dir))


def volume_by_iso_week(spark, data_dir):
    return reports.volume_by_iso_week(calendar_joined(spark, data_dir))


# ---------------------------------------------------------------- stored tables and jobs

def _warehouse(spark: SparkSession, label: str) -> wh.Warehouse:
    return wh.Warehouse(new_run_folder(spark, label))


def write_raw_lake(spark, data_dir, first: date = FIRST_DAY, last: date = LAST_DAY,
                   dataset_id: str = S.DEFAULT_DATASET_ID, extracted_at: datetime = EXTRACTED_AT):
    """Land every day of the range, extracted at one instant, with one partitioned write; read the lake back."""
    w = _warehouse(spark, "write_raw_lake")
    window = conform.range_window_scan(source(spark, data_dir), first, last)
    stamped = window.withColumns(
        {
            "source_dataset_id": F.lit(dataset_id),
            "source_partition_date": F.date_format(F.col("window_day"), "yyyy-MM-dd"),
            "etl_extracted_at_utc": F.lit(iso_utc_literal(extracted_at)),
        }
    ).select(*S.SOURCE_COLUMNS, *S.LINEAGE_COLUMNS)
    lake.write_raw_lake(stamped, w.lake)
    return lake.read_lake(spark, w.lake).select(*S.SOURCE_COLUMNS, *S.LINEAGE_COLUMNS)


def _land_day(spark, data_dir, day: date, label: str) -> wh.Warehouse:
    w = _warehouse(spark, label)
    stamped = stamp_lineage(spark, data_dir, day)
    lake.write_raw_lake(stamped, w.lake)
    return w


def read_raw_lake(spark, data_dir, day: date = DAY):
    w = _land_day(spark, data_dir, day, "read_raw_lake")
    return lake.read_raw_lake(spark, w.lake, day)


def load_daily_staging(spark, data_dir, day: date = DAY):
    w = _land_day(spark, data_dir, day, "load_daily_staging")
    wh.load_staging(lake.read_raw_lake(spark, w.lake, day), w.daily_staging)
    return wh.read_staging(spark, w.daily_staging)


def write_fact_partitioned(spark, data_dir):
    w = _warehouse(spark, "write_fact_partitioned")
    wh.write_fact(fact(spark, data_dir), w.fact, replace_days_only=False)
    return wh.read_fact(spark, w.fact)


def ensure_fact_tables(spark, data_dir):
    """Adopt the existing fact, in the day-partitioned layout, and the existing stream staging table."""
    w = _warehouse(spark, "ensure_fact_tables")
    wh.ensure_fact_table(spark, w.fact, tables.read_table(spark, data_dir, "request_fact"))
    wh.ensure_stream_staging(spark, w.stream_staging, stream_staging_table(spark, data_dir))
    return wh.read_fact(spark, w.fact)


def publish_dashboard_view(spark, data_dir, name: str = "request_dashboard"):
    w = _warehouse(spark, "publish_dashboard_view")
    wh.ensure_fact_table(spark, w.fact, tables.read_table(spark, data_dir, "request_fact"))
    return dashboard.publish_view(spark, w.fact, name)


def daily_batch_run(spark, data_dir, day: date = DAY, extracted_at: datetime = EXTRACTED_AT,
                    loaded_at: datetime = LOADED_AT):
    w = _warehouse(spark, "daily_batch_run")
    wh.ensure_fact_table(spark, w.fact, tables.read_table(spark, data_dir, "request_fact"))
    try:
        batch.run_daily_batch(spark, source(spark, data_dir), w, day, extracted_at, loaded_at)
    except batch.BatchStopped:
        pass  # the run stopped before its merge; the fact is as it was
    return wh.read_fact(spark, w.fact)


def daily_batch_backfill(spark, data_dir, first: date = FIRST_DAY, last: date = LAST_DAY):
    w = _warehouse(spark, "daily_batch_backfill")
    batch.run_backfill(spark, source(spark, data_dir), w, first, last,
                       existing_fact=tables.read_table(spark, data_dir, "request_fact"))
    return wh.read_fact(spark, w.fact)


def stream_land_messages(spark, data_dir, dataset_id: str = S.DEFAULT_DATASET_ID,
                         received_at: datetime = RECEIVED_AT):
    """Append all deliveries to the staging table of earlier sessions; returns the rows that came in."""
    w = _warehouse(spark, "stream_land_messages")
    wh.ensure_stream_staging(spark, w.stream_staging, stream_staging_table(spark, data_dir))
    landing.land_messages(messages_stream(spark, data_dir), w.stream_staging, f"{w.checkpoints}/landing", dataset_id, received_at)
    return landing.read_landed(spark, w.stream_staging)


def stream_session(spark, data_dir, received_at: datetime = RECEIVED_AT, loaded_at: datetime = STREAM_LOADED_AT):
    w = _warehouse(spark, "stream_session")
    landing.run_stream_session(
        spark, messages_stream(spark, data_dir), w, loaded_at, received_at,
        earlier_staging=stream_staging_table(spark, data_dir),
        existing_fact=tables.read_table(spark, data_dir, "request_fact"),
    )
    return wh.read_fact(spark, w.fact)


def load_both_feeds(spark, data_dir, first: date = FIRST_DAY, last: date = LAST_DAY,
                    received_at: datetime = RECEIVED_AT, loaded_at: datetime = STREAM_LOADED_AT):
    """Backfill the batch feed over the range, then one stream session over all deliveries."""
    w = _warehouse(spark, "load_both_feeds")
    batch.run_backfill(spark, source(spark, data_dir), w, first, last,
                       existing_fact=tables.read_table(spark, data_dir, "request_fact"))
    landing.run_stream_session(
        spark, messages_stream(spark, data_dir), w, loaded_at, received_at,
        earlier_staging=stream_staging_table(spark, data_dir),
    )
    return wh.read_fact(spark, w.fact)


def backfill_day_report(spark, data_dir, first: date = FIRST_DAY, last: date = LAST_DAY):
    """Run the backfill and return its per-day outcome: status, reason and gate figures."""
    w = _warehouse(spark, "backfill_day_report")
    report = batch.run_backfill(spark, source(spark, data_dir), w, first, last,
                                existing_fact=tables.read_table(spark, data_dir, "request_fact"))
    return batch.read_reports(spark, w).where(F.col("run_id") == report.run_id).drop("run_id", "recorded_at")


def rebuild_fact(spark, data_dir, dataset_id: str = S.DEFAULT_DATASET_ID, received_at: datetime = KEPT_RECEIVED_AT,
                 loaded_at: datetime = REBUILT_AT):
    """Land both feeds whole, then rebuild the fact from what was landed."""
    w = _warehouse(spark, "rebuild_fact")
    rebuild.land_all_days(source(spark, data_dir), w, dataset_id, batch.instant_after_day(batch.DEFAULT_EXTRACT_AFTER))
    wh.ensure_stream_staging(spark, w.stream_staging, stream_staging_table(spark, data_dir))
    landing.land_messages(messages_stream(spark, data_dir), w.stream_staging, f"{w.checkpoints}/landing", dataset_id, received_at)
    rebuild.rebuild_fact(spark, w, loaded_at)
    return wh.read_fact(spark, w.fact)


def repair_fact(spark, data_dir):
    """The fact with one row per request, each with a creation time."""
    w = _warehouse(spark, "repair_fact")
    wh.ensure_fact_table(spark, w.fact, tables.read_table(spark, data_dir, "request_fact"))
    rebuild.repair_fact(spark, w, source(spark, data_dir))
    return wh.read_fact(spark, w.fact)


def refresh_missed_days(spark, data_dir, extracted_at: datetime = REFRESH_EXTRACTED_AT, loaded_at: datetime = REFRESH_LOADED_AT,
                        dataset_id: str = S.DEFAULT_DATASET_ID):
    """The fact after every day with missed closures was run again."""
    w = _warehouse(spark, "refresh_missed_days")
    rebuild.refresh_missed_days(spark, source(spark, data_dir), w, extracted_at, loaded_at, dataset_id,
                                existing_fact=tables.read_table(spark, data_dir, "request_fact"))
    return wh.read_fact(spark, w.fact)
