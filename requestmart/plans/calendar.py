"""Calendar dimension: one row per day with 31 attributes.

The day rows are generated with ``spark.range`` so they are spread over tasks
from the start. The period ids (year, month, ISO week, day) are dense ranks
over a contiguous range of days, which equal simple arithmetic offsets from
the first day, so no unpartitioned window is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.sources.warehouse import replace_table

DEFAULT_FIRST_DAY = date(2020, 1, 1)
DEFAULT_LAST_DAY = date(2030, 12, 31)


def date_spine(spark: SparkSession, first: date, last: date, name: str = "dt_y_m_d") -> DataFrame:
    """Every day from ``first`` to ``last``, both included."""
    if first > last:
        raise ValueError(f"calendar range is reversed: {first} > {last}")
    days = (last - first).days + 1
    return spark.range(0, days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def calendar_days(first: date, last: date) -> int:
    return (last - first).days + 1


def long(c):
    return c.cast("long")


def calendar_dimension(spark: SparkSession, first: date = DEFAULT_FIRST_DAY,
                       last: date = DEFAULT_LAST_DAY) -> DataFrame:
    """The calendar for ``[first, last]``, ordered by date."""
    d = F.col("dt_y_m_d")
    y = F.year(d)
    leap = ((y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0)))
    days_in_year = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    week_start = F.trunc(d, "week")
    weekday = F.dayofweek(d) - 1  # Sunday is 0, Saturday is 6
    weekend = weekday.isin(0, 6)
    pct = F.round(F.dayofyear(d) / days_in_year, 2)
    radians = F.pi() / 2 - 2 * F.pi() * pct
    first_week = F.trunc(F.lit(first), "week")

    cols = {
        "dt_id": long(F.datediff(d, F.lit(first)) + 1),
        "dt_y_m_d": d,
        "dt_year": long(y),
        "dt_month": long(F.month(d)),
        "dt_day": long(F.dayofmonth(d)),
        "dt_days_in_year": long(days_in_year),
        "dt_day_of_year": long(F.dayofyear(d)),
        "dt_days_left_in_year": long(days_in_year - F.dayofyear(d)),
        "dt_year_start_dt": F.make_date(y, F.lit(1), F.lit(1)),
        "dt_year_end_dt": F.make_date(y, F.lit(12), F.lit(31)),
        "dt_year_month": F.date_format(d, "yyyyMM"),
        "dt_month_start_dt": F.trunc(d, "month"),
        "dt_month_end_dt": F.last_day(d),
        "dt_days_in_month": long(F.dayofmonth(F.last_day(d))),
        "dt_month_name": F.date_format(d, "MMMM"),
        "dt_month_name_short": F.date_format(d, "MMM"),
        "dt_year_id": long(y - F.lit(first.year) + 1),
        "dt_month_id": long(y * 12 + F.month(d) - F.lit(first.year * 12 + first.month) + 1),
        "dt_iso_weekday": long(weekday),
        "dt_iso_dow_full": F.date_format(d, "EEEE"),
        "dt_iso_dow_short": F.date_format(d, "EEE"),
        "dt_is_weekday": long(F.when(weekend, 0).otherwise(1)),
        "dt_is_weekend": long(F.when(weekend, 1).otherwise(0)),
        "dt_week_start_dt": week_start,
        "dt_week_end_dt": F.date_add(week_start, 6),
        "dt_iso_weeknumber": F.concat(
            F.date_part(F.lit("YEAROFWEEK"), d).cast("string"),
            F.lit("W"),
            F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
        ),
        "dt_iso_week_id": long(F.datediff(week_start, first_week) / 7 + 1),
        "dt_pct_of_year": pct,
        "dt_viz_pct_year_radians": radians,
        "dt_viz_pct_x_pos": F.cos(radians),
        "dt_viz_pct_y_pos": F.sin(radians),
    }
    spine = date_spine(spark, first, last)
    out = spine.select(*[cols[name].alias(name) for name in S.CALENDAR_COLUMNS])
    return out.orderBy("dt_y_m_d")


def publish_calendar(spark: SparkSession, path: str, first: date = DEFAULT_FIRST_DAY,
                     last: date = DEFAULT_LAST_DAY) -> DataFrame:
    """Rebuild the stored calendar table at ``path`` and return it as stored.

    Rebuilding replaces the whole table, so a changed range never leaves
    stale days behind.
    """
    replace_table(calendar_dimension(spark, first, last).coalesce(1), path)
    return spark.read.parquet(path).orderBy("dt_y_m_d")
