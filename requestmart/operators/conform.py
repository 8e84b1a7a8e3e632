"""Row-wise conforming steps: windows, lineage, typing and load stamps.

All of them are narrow transformations (no shuffle) made of built-in column
expressions, so Catalyst can push their filters into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.functions.parsing import PARSERS, parse_wallclock
from requestmart.functions.timecalc import iso_utc_literal


def day_bounds(day: date) -> tuple[Column, Column]:
    """Half-open wall-clock bounds ``[day 00:00, next day 00:00)``."""
    lo = datetime(day.year, day.month, day.day)
    hi = lo + timedelta(days=1)
    return (
        F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"),
        F.lit(hi.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"),
    )


def day_window_scan(df: DataFrame, day: date, ts_text: str = "created_date") -> DataFrame:
    """Rows whose creation text, read as a wall-clock time, falls on ``day``.

    Unreadable, empty and NULL creation texts belong to no day. All columns
    are kept unchanged, repeated rows included.
    """
    lo, hi = day_bounds(day)
    text = F.col(ts_text)
    t = parse_wallclock(text)
    # Every accepted spelling starts with the date, so the prefix test is exact
    # for readable rows and can be pushed into the Parquet scan.
    return df.where(text.startswith(day.isoformat()) & (t >= lo) & (t < hi))


def created_day(ts_text: str = "created_date") -> Column:
    """The creation day of a raw record, NULL when its text is unreadable."""
    return F.to_date(parse_wallclock(F.col(ts_text)))


def range_window_scan(df: DataFrame, first: date, last: date, ts_text: str = "created_date") -> DataFrame:
    """Rows created on any day of ``[first, last]``, with that day as ``window_day``."""
    lo, _ = day_bounds(first)
    _, hi = day_bounds(last)
    text = F.col(ts_text)
    t = parse_wallclock(text)
    # A text range on the raw column (pushed into the scan) before the exact test.
    after_last = (last + timedelta(days=1)).isoformat()
    pushed = (text >= F.lit(first.isoformat())) & (text < F.lit(after_last))
    return df.where(pushed & (t >= lo) & (t < hi)).withColumn("window_day", F.to_date(t))


def stamp_lineage(df: DataFrame, dataset_id: str, day: date | Column, extracted_at: datetime) -> DataFrame:
    """Add dataset id, partition day and extract instant, all as text."""
    day_col = F.date_format(day, "yyyy-MM-dd") if isinstance(day, Column) else F.lit(day.isoformat())
    return df.withColumns(
        {
            "source_dataset_id": F.lit(dataset_id),
            "source_partition_date": day_col,
            "etl_extracted_at_utc": F.lit(iso_utc_literal(extracted_at)),
        }
    )


def typed_projection(df: DataFrame) -> DataFrame:
    """Type the 22 raw text columns into fact types, renaming five.

    Text columns are copied exactly. Unreadable datetimes, numbers and days
    become NULL; no row is dropped. Columns absent from ``df`` are typed NULLs,
    so a day on which a field never occurs still conforms.
    """
    present = set(df.columns)
    cols = []
    for c in S.COLUMNS:
        raw = F.col(c.raw).cast("string") if c.raw in present else F.lit(None).cast("string")
        if c.kind == "text":
            cols.append(raw.alias(c.fact))
        else:
            cols.append(PARSERS[c.kind](raw).alias(c.fact))
    return df.select(*cols)


def drop_null_keys(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Drop rows with a NULL key; empty and blank keys are valid."""
    return df.where(F.col(key).isNotNull())


def stamp_load(df: DataFrame, feed: str, loaded_at: datetime | Column) -> DataFrame:
    """Set the load instant and the feed tag on every row."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    return df.withColumns({"etl_loaded_at": loaded, "ingestion_source": F.lit(feed)})


def partition_slice(fact: DataFrame, day: date) -> DataFrame:
    """Fact rows loaded for ``day``; NULL partition days never match."""
    return fact.where(F.col("source_partition_date") == F.lit(day))
