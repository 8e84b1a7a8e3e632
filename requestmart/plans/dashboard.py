"""The reporting view over the fact and its calendar join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.functions.timecalc import hour_boundaries
from requestmart.operators.sizing import fits_broadcast


def dashboard_view(fact: DataFrame) -> DataFrame:
    """One row per fact row with a creation time, plus whole resolution hours.

    Open requests (NULL hours) and negative durations stay in the view.
    """
    return fact.where(F.col("created_at").isNotNull()).select(
        "unique_key",
        "complaint_type",
        "agency",
        "agency_name",
        "borough",
        "status",
        "created_at",
        "closed_at",
        hour_boundaries(F.col("closed_at"), F.col("created_at")).alias("resolution_hours"),
        "source_partition_date",
    )


# The view as stored SQL over the fact's location; it is resolved again each
# time it is queried, so later loads into the fact show without a rebuild.
DASHBOARD_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {name} AS
SELECT
    unique_key, complaint_type, agency, agency_name, borough, status, created_at, closed_at,
    CAST(24 * datediff(to_date(closed_at), to_date(created_at))
         + hour(closed_at) - hour(created_at) AS BIGINT) AS resolution_hours,
    source_partition_date
FROM parquet.`{path}`
WHERE created_at IS NOT NULL
"""


def publish_view(spark: SparkSession, fact_path: str, name: str = "request_dashboard") -> DataFrame:
    """Create or replace the named, unmaterialized reporting view over a stored fact."""
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain view name: {name!r}")
    spark.sql(DASHBOARD_VIEW_SQL.format(name=name, path=fact_path.replace("`", "``")))
    return spark.table(name)


def join_calendar(view: DataFrame, calendar: DataFrame, broadcast_calendar: bool | None = None) -> DataFrame:
    """Attach calendar attributes by partition day, keeping rows outside the calendar.

    The calendar has one row per day of a bounded range; it is broadcast once
    its measured size is known to fit, so the view is never shuffled.
    """
    if broadcast_calendar is None:
        broadcast_calendar = fits_broadcast(calendar)
    cal = F.broadcast(calendar) if broadcast_calendar else calendar
    joined = view.join(cal, view["source_partition_date"] == cal["dt_y_m_d"], "left")
    cal_cols = [c for c in S.CALENDAR_COLUMNS if c != "dt_y_m_d"] + ["dt_y_m_d"]
    return joined.select(*[view[c] for c in view.columns], *[cal[c] for c in cal_cols])
