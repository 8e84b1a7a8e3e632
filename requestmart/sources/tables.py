"""Readers for the pipeline's input tables, with declared schemas.

Declaring the schema means no inference pass and stable types: request times
are zone-less timestamps, ETL times are instants, and every raw field is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestmart import schema as S

TABLE_SCHEMAS = {
    "request_source": S.SOURCE_SCHEMA,
    "request_messages": S.MESSAGE_SCHEMA,
    "stream_staging": S.RAW_SCHEMA,
    "request_fact": None,  # read as stored; conformed by the warehouse module
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_messages_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker deliveries arriving as Parquet files in ``folder``, as a stream.

    Any other streaming source with ``message_id``, ``publish_time`` and
    ``data`` columns can take its place. ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
