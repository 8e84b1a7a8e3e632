"""Column specification shared by every stage of the pipeline.

One list of (raw name, fact name, kind) drives the raw staging schema, the
typed fact schema, the typed projection and the message decoder, so the three
never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Dataset identifier of the upstream service-request feed; stamped on every
# batch record and on every decoded stream message.
DEFAULT_DATASET_ID = "sr7k-q2vd"

# Feed tags written to fact.ingestion_source.
BATCH = "batch"
STREAMING = "streaming"

KEY = "unique_key"


@dataclass(frozen=True)
class Column:
    raw: str
    fact: str
    kind: str  # text | wallclock | number | day | instant


# The 22 staging columns in table order, with their fact names and how each is typed.
COLUMNS: tuple[Column, ...] = (
    Column("unique_key", "unique_key", "text"),
    Column("created_date", "created_at", "wallclock"),
    Column("closed_date", "closed_at", "wallclock"),
    Column("agency", "agency", "text"),
    Column("agency_name", "agency_name", "text"),
    Column("complaint_type", "complaint_type", "text"),
    Column("descriptor", "descriptor", "text"),
    Column("location_type", "location_type", "text"),
    Column("incident_zip", "incident_zip", "text"),
    Column("city", "city", "text"),
    Column("status", "status", "text"),
    Column("due_date", "due_at", "wallclock"),
    Column("resolution_description", "resolution_description", "text"),
    Column("resolution_action_updated_date", "resolution_updated_at", "wallclock"),
    Column("community_board", "community_board", "text"),
    Column("borough", "borough", "text"),
    Column("open_data_channel_type", "open_data_channel_type", "text"),
    Column("latitude", "latitude", "number"),
    Column("longitude", "longitude", "number"),
    Column("source_dataset_id", "source_dataset_id", "text"),
    Column("source_partition_date", "source_partition_date", "day"),
    Column("etl_extracted_at_utc", "etl_extracted_at", "instant"),
)

RAW_COLUMNS: tuple[str, ...] = tuple(c.raw for c in COLUMNS)
TYPED_COLUMNS: tuple[str, ...] = tuple(c.fact for c in COLUMNS)
LINEAGE_COLUMNS: tuple[str, ...] = ("source_dataset_id", "source_partition_date", "etl_extracted_at_utc")
# The 19 business fields a message or upstream record carries.
BUSINESS_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if c not in LINEAGE_COLUMNS)
FACT_COLUMNS: tuple[str, ...] = TYPED_COLUMNS + ("etl_loaded_at", "ingestion_source")

_FACT_TYPES = {
    "text": T.StringType(),
    "wallclock": T.TimestampNTZType(),
    "number": T.DoubleType(),
    "day": T.DateType(),
    "instant": T.TimestampType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TYPED_SCHEMA = T.StructType([T.StructField(c.fact, _FACT_TYPES[c.kind], True) for c in COLUMNS])

FACT_SCHEMA = T.StructType(
    list(TYPED_SCHEMA.fields)
    + [
        T.StructField("etl_loaded_at", T.TimestampType(), True),
        T.StructField("ingestion_source", T.StringType(), True),
    ]
)

LOCATION_TYPE = T.StructType(
    [
        T.StructField("latitude", T.StringType(), True),
        T.StructField("longitude", T.StringType(), True),
        T.StructField("human_address", T.StringType(), True),
    ]
)

# Upstream record as the source serves it: the 19 business fields as text,
# plus the address and the nested location copy, in source order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "city",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "borough",
    "open_data_channel_type",
    "latitude",
    "longitude",
    "location",
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField(c, LOCATION_TYPE if c == "location" else T.StringType(), True)
        for c in SOURCE_COLUMNS
    ]
)

# A lake record: the upstream record plus the three lineage columns as text.
LAKE_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields) + [T.StructField(c, T.StringType(), True) for c in LINEAGE_COLUMNS]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

VIEW_COLUMNS: tuple[str, ...] = (
    "unique_key",
    "complaint_type",
    "agency",
    "agency_name",
    "borough",
    "status",
    "created_at",
    "closed_at",
    "resolution_hours",
    "source_partition_date",
)

# Fact layout: one folder per date of created_at; rows clustered by these.
FACT_PARTITION_COLUMN = "created_day"
FACT_CLUSTER_COLUMNS: tuple[str, ...] = ("borough", "agency", "complaint_type", "status")

# Column types of the 31-column calendar dimension, in table order.
CALENDAR_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("dt_id", T.LongType()),
    ("dt_y_m_d", T.DateType()),
    ("dt_year", T.LongType()),
    ("dt_month", T.LongType()),
    ("dt_day", T.LongType()),
    ("dt_days_in_year", T.LongType()),
    ("dt_day_of_year", T.LongType()),
    ("dt_days_left_in_year", T.LongType()),
    ("dt_year_start_dt", T.DateType()),
    ("dt_year_end_dt", T.DateType()),
    ("dt_year_month", T.StringType()),
    ("dt_month_start_dt", T.DateType()),
    ("dt_month_end_dt", T.DateType()),
    ("dt_days_in_month", T.LongType()),
    ("dt_month_name", T.StringType()),
    ("dt_month_name_short", T.StringType()),
    ("dt_year_id", T.LongType()),
    ("dt_month_id", T.LongType()),
    ("dt_iso_weekday", T.LongType()),
    ("dt_iso_dow_full", T.StringType()),
    ("dt_iso_dow_short", T.StringType()),
    ("dt_is_weekday", T.LongType()),
    ("dt_is_weekend", T.LongType()),
    ("dt_week_start_dt", T.DateType()),
    ("dt_week_end_dt", T.DateType()),
    ("dt_iso_weeknumber", T.StringType()),
    ("dt_iso_week_id", T.LongType()),
    ("dt_pct_of_year", T.DoubleType()),
    ("dt_viz_pct_year_radians", T.DoubleType()),
    ("dt_viz_pct_x_pos", T.DoubleType()),
    ("dt_viz_pct_y_pos", T.DoubleType()),
)
CALENDAR_COLUMNS: tuple[str, ...] = tuple(n for n, _ in CALENDAR_TYPES)
