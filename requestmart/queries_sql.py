"""Expected results of the named queries, stated as DuckDB SQL.

Each constant states, over the same four input tables registered as views,
what one query of :mod:`requestmart.queries` must return with its default
parameters. The SQL is written the straightforward way (window ranks, plain
joins), independently of the Spark plans, so comparing the two checks the
Spark implementation. Queries whose result SQL cannot state exactly (the
sketch-based estimates, and encoded payloads that compare as JSON rather
than as text) have no constant here.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from requestmart import queries as Q
from requestmart import schema as S

# ---------------------------------------------------------------- expression builders

_HMS = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_DATETIME_TEXT = rf"\d{{4}}-\d{{2}}-\d{{2}}(?:[T ]{_HMS}(?:\.\d+)?{_OFFSET}?)?"
_NUMBER_TEXT = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def _wall_text(c: str) -> str:
    return (
        f"substr({c}, 1, 10) || ' ' || CASE WHEN length({c}) >= 19 THEN substr({c}, 12, 8) ELSE '00:00:00' END"
        f" || coalesce(substr(nullif(regexp_extract({c}, '^.{{19}}(\\.\\d+)', 1), ''), 1, 7), '')"
    )


def wallclock_sql(c: str) -> str:
    """Readable date-time text as a zone-less timestamp, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{_DATETIME_TEXT}') THEN TRY_CAST({_wall_text(c)} AS TIMESTAMP) END)"


def instant_sql(c: str) -> str:
    """ISO 8601 text as an instant (no offset means UTC), else NULL."""
    offset = (
        f"CASE WHEN length({c}) > 19 THEN nullif(regexp_extract({c}, '({_OFFSET})$', 1), '') END"
    )
    text = f"{_wall_text(c)} || coalesce(nullif({offset}, 'Z'), '+00:00')"
    return f"(CASE WHEN regexp_full_match({c}, '{_DATETIME_TEXT}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def number_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_NUMBER_TEXT}') AND NOT isinf(TRY_CAST({c} AS DOUBLE))"
        f" THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def day_sql(c: str) -> str:
    return rf"(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({c} AS DATE) END)"


_TYPERS = {"wallclock": wallclock_sql, "instant": instant_sql, "number": number_sql, "day": day_sql}


def typed_select(alias: str = "") -> str:
    """The 22 typed columns from raw staging text columns."""
    p = f"{alias}." if alias else ""
    parts = []
    for c in S.COLUMNS:
        expr = f"{p}{c.raw}" if c.kind == "text" else _TYPERS[c.kind](f"{p}{c.raw}")
        parts.append(f"{expr} AS {c.fact}")
    return ",\n    ".join(parts)


def hours_sql(closed: str, created: str) -> str:
    return f"(24 * date_diff('day', CAST({created} AS DATE), CAST({closed} AS DATE)) + hour({closed}) - hour({created}))::BIGINT"


def _date(d: date) -> str:
    return f"DATE '{d.isoformat()}'"


def _instant(t: datetime) -> str:
    return f"TIMESTAMPTZ '{t.astimezone(timezone.utc).strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def _text(t: datetime) -> str:
    return "'" + t.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00") + "'"


FACT_COLS = ", ".join(S.FACT_COLUMNS)
TYPED_COLS = ", ".join(S.TYPED_COLUMNS)
SOURCE_COLS = ", ".join(S.SOURCE_COLUMNS)
RAW_COLS = ", ".join(S.RAW_COLUMNS)
_DEDUP_ORDER = ", ".join(
    ["etl_extracted_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in S.TYPED_COLUMNS[1:-1]]
)


def _latest(typed_sql: str, order: str = _DEDUP_ORDER) -> str:
    return f"""
    SELECT {TYPED_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {order}) AS rn
        FROM ({typed_sql}) WHERE unique_key IS NOT NULL
    ) WHERE rn = 1"""


def _merge(source_sql: str, only_if_newer: bool = False, target_sql: str = "SELECT * FROM request_fact") -> str:
    cond = "TRUE"
    if only_if_newer:
        cond = "s.etl_extracted_at IS NOT NULL AND (t.etl_extracted_at IS NULL OR s.etl_extracted_at > t.etl_extracted_at)"
    picks = ", ".join(f"CASE WHEN s.unique_key IS NOT NULL AND {cond} THEN s.{c} ELSE t.{c} END AS {c}"
                      for c in S.FACT_COLUMNS)
    return f"""
WITH src AS ({source_sql}),
tgt AS (SELECT {FACT_COLS} FROM ({target_sql}))
SELECT {picks} FROM tgt t LEFT JOIN src s ON t.unique_key = s.unique_key
UNION ALL
SELECT {FACT_COLS} FROM src s WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.unique_key = s.unique_key)
"""


# ---------------------------------------------------------------- shared pieces

STAGING_TYPED = f"SELECT {typed_select()} FROM stream_staging"
STAGING_LATEST = _latest(STAGING_TYPED)
STREAM_SOURCE = (
    f"SELECT *, {_instant(Q.STREAM_LOADED_AT)} AS etl_loaded_at, 'streaming' AS ingestion_source "
    f"FROM ({STAGING_LATEST})"
)
VIEW = f"""SELECT unique_key, complaint_type, agency, agency_name, borough, status, created_at, closed_at,
    {hours_sql('closed_at', 'created_at')} AS resolution_hours, source_partition_date
FROM request_fact WHERE created_at IS NOT NULL"""


def _window(day: date) -> str:
    lo, hi = day, day + timedelta(days=1)
    t = wallclock_sql("created_date")
    return f"SELECT {SOURCE_COLS} FROM request_source WHERE {t} >= {_date(lo)} AND {t} < {_date(hi)}"


def _stamped(day: date, extracted_at: datetime) -> str:
    return (
        f"SELECT {SOURCE_COLS}, '{S.DEFAULT_DATASET_ID}' AS source_dataset_id, "
        f"'{day.isoformat()}' AS source_partition_date, {_text(extracted_at)} AS etl_extracted_at_utc "
        f"FROM ({_window(day)})"
    )


def _batch_source(day: date, extracted_at: datetime, loaded_at: datetime) -> str:
    typed = f"SELECT {typed_select()} FROM ({_stamped(day, extracted_at)})"
    return (
        f"SELECT *, {_instant(loaded_at)} AS etl_loaded_at, 'batch' AS ingestion_source "
        f"FROM ({_latest(typed)})"
    )


# ---------------------------------------------------------------- conforming

TYPED_PROJECTION_SQL = STAGING_TYPED
DROP_NULL_KEYS_SQL = f"SELECT {RAW_COLS} FROM stream_staging WHERE unique_key IS NOT NULL"
LATEST_PER_KEY_SQL = STAGING_LATEST
STAMP_LOAD_SQL = STREAM_SOURCE
DAY_WINDOW_SCAN_SQL = _window(Q.DAY)
STAMP_LINEAGE_SQL = _stamped(Q.DAY, Q.EXTRACTED_AT)
PARTITION_SLICE_SQL = f"SELECT {FACT_COLS} FROM request_fact WHERE source_partition_date = {_date(Q.DAY)}"
DASHBOARD_VIEW_SQL = VIEW

# ---------------------------------------------------------------- merges

MERGE_STREAM_FEED_SQL = _merge(STREAM_SOURCE)
UPSERT_IF_NEWER_SQL = _merge(STREAM_SOURCE, only_if_newer=True)
MERGE_BATCH_FEED_SQL = _merge(_batch_source(Q.DAY, Q.EXTRACTED_AT, Q.LOADED_AT))
MERGE_COUNTS_SQL = f"""
WITH src AS ({STREAM_SOURCE}),
c AS (SELECT
    (SELECT count(*) FROM request_fact t WHERE t.unique_key IN (SELECT unique_key FROM src))::BIGINT AS updated_rows,
    (SELECT count(*) FROM src s WHERE s.unique_key NOT IN
        (SELECT unique_key FROM request_fact WHERE unique_key IS NOT NULL))::BIGINT AS inserted_rows)
SELECT updated_rows, inserted_rows, updated_rows + inserted_rows AS affected_rows FROM c
"""
STALE_STREAM_OVERWRITES_SQL = f"""
WITH src AS ({STAGING_LATEST})
SELECT t.unique_key, t.etl_extracted_at AS fact_extracted_at, s.etl_extracted_at AS staged_extracted_at,
       t.status AS fact_status, s.status AS staged_status
FROM request_fact t JOIN src s ON t.unique_key = s.unique_key
WHERE t.etl_extracted_at > s.etl_extracted_at
"""

# ---------------------------------------------------------------- quality

KEY_PROFILE_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT unique_key)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE unique_key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS null_created_at
FROM request_fact
"""

VALIDATE_DAILY_STAGING_SQL = f"""
WITH s AS ({_window(Q.DAY)}),
c AS (SELECT count(*)::BIGINT AS total_rows, count(DISTINCT unique_key)::BIGINT AS distinct_keys,
             count(*) FILTER (WHERE unique_key IS NULL)::BIGINT AS null_keys FROM s)
SELECT total_rows, distinct_keys, null_keys, total_rows AS expected_rows,
       total_rows > 0 AS is_non_empty, TRUE AS count_matches, null_keys = 0 AS no_null_keys,
       total_rows = distinct_keys AS keys_unique,
       total_rows > 0 AND null_keys = 0 AND total_rows = distinct_keys AS passed
FROM c
"""


def _days(first: date, last: date) -> str:
    return (
        f"SELECT CAST(range AS DATE) AS day FROM range({_date(first)}, "
        f"{_date(last + timedelta(days=1))}, INTERVAL 1 DAY)"
    )


def _per_day(first: date, last: date) -> str:
    t = wallclock_sql("created_date")
    return f"""
    SELECT d.day, count(r.day)::BIGINT AS total_rows,
           count(DISTINCT r.unique_key)::BIGINT AS distinct_keys,
           count(r.day) FILTER (WHERE r.unique_key IS NULL)::BIGINT AS null_keys
    FROM ({_days(first, last)}) d
    LEFT JOIN (SELECT CAST({t} AS DATE) AS day, unique_key FROM request_source) r ON r.day = d.day
    GROUP BY d.day"""


EXTRACT_COUNTS_BY_DAY_SQL = f"""
SELECT day, total_rows AS row_count, total_rows = 0 AS is_empty FROM ({_per_day(Q.FIRST_DAY, Q.LAST_DAY)})
"""

STAGING_GATE_BY_DAY_SQL = f"""
SELECT day, total_rows, distinct_keys, null_keys, total_rows AS expected_rows,
       total_rows > 0 AS is_non_empty, TRUE AS count_matches, null_keys = 0 AS no_null_keys,
       total_rows = distinct_keys AS keys_unique,
       total_rows > 0 AND null_keys = 0 AND total_rows = distinct_keys AS passed
FROM ({_per_day(Q.FIRST_DAY, Q.LAST_DAY)})
"""

VALIDATE_WAREHOUSE_DAY_SQL = f"""
WITH c AS (SELECT
    (SELECT count(DISTINCT unique_key) FROM ({_window(Q.DAY)}))::BIGINT AS staging_keys,
    (SELECT count(*) FROM request_fact WHERE source_partition_date = {_date(Q.DAY)})::BIGINT AS fact_day_rows,
    (SELECT count(*) FROM request_fact)::BIGINT AS fact_rows,
    (SELECT count(DISTINCT unique_key) FROM request_fact)::BIGINT AS fact_distinct_keys,
    (SELECT count(*) FROM request_fact WHERE unique_key IS NULL)::BIGINT AS fact_null_keys,
    (SELECT count(*) FROM request_fact WHERE created_at IS NULL)::BIGINT AS fact_null_created_at)
SELECT *, staging_keys > 0 AS has_keys, staging_keys = fact_day_rows AS day_count_matches,
       fact_rows = fact_distinct_keys AS fact_keys_unique, fact_null_keys = 0 AS no_null_keys,
       fact_null_created_at = 0 AS no_null_created_at,
       staging_keys > 0 AND staging_keys = fact_day_rows AND fact_rows = fact_distinct_keys
         AND fact_null_keys = 0 AND fact_null_created_at = 0 AS passed
FROM c
"""

STREAM_STAGING_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE unique_key IS NULL)::BIGINT AS null_keys,
       count(DISTINCT unique_key)::BIGINT AS distinct_keys,
       (count(*) - count(*) FILTER (WHERE unique_key IS NULL) - count(DISTINCT unique_key))::BIGINT
           AS repeated_key_rows,
       count(*) FILTER (WHERE {instant_sql('etl_extracted_at_utc')} IS NULL)::BIGINT AS null_extracted_at
FROM stream_staging
"""


def _failure_row(col: str, typer) -> str:
    return (
        f"SELECT '{col}' AS column_name, count({col})::BIGINT AS present, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND {typer(col)} IS NULL)::BIGINT AS failed "
        f"FROM request_source"
    )


TYPING_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(
    _failure_row(c, wallclock_sql if c.endswith("date") else number_sql)
    for c in ("created_date", "closed_date", "due_date", "resolution_action_updated_date", "latitude", "longitude")
)

# ---------------------------------------------------------------- paging

_TEXT_SOURCE_COLS = [c for c in S.SOURCE_COLUMNS if c not in ("unique_key", "created_date", "location")]
ORDERED_PAGE_SQL = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY {wallclock_sql('created_date')}, unique_key ASC NULLS LAST,
        {", ".join(f"{c} ASC NULLS FIRST" for c in _TEXT_SOURCE_COLS)})::BIGINT AS row_position,
        {SOURCE_COLS}
    FROM ({_window(Q.DAY)})
) WHERE row_position > 0 AND row_position <= {Q.PAGE_SIZE}
"""

MOST_RECENT_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT {SOURCE_COLS} FROM request_source WHERE {wallclock_sql('created_date')} IS NOT NULL)
SELECT {SOURCE_COLS} FROM (
    SELECT *, rank() OVER (ORDER BY {wallclock_sql('created_date')} DESC, unique_key ASC NULLS LAST) AS rk FROM r
) WHERE rk <= {Q.RECENT_RECORDS}
"""

# ---------------------------------------------------------------- reports


def _resolution(by: str, select_by: str | None = None) -> str:
    return f"""
SELECT {select_by or by}, count(*)::BIGINT AS requests, count(resolution_hours)::BIGINT AS with_duration,
       sum(resolution_hours)::BIGINT AS sum_hours,
       round(sum(resolution_hours)::DOUBLE / nullif(count(resolution_hours), 0), 6) AS mean_hours,
       min(resolution_hours)::BIGINT AS min_hours, max(resolution_hours)::BIGINT AS max_hours
FROM (SELECT *, strftime(source_partition_date, '%Y%m') AS month FROM ({VIEW})) GROUP BY {by}
"""


AGENCY_RESOLUTION_SQL = _resolution("agency")
COMPLAINT_TYPE_RESOLUTION_SQL = _resolution("complaint_type")
AGENCY_MONTHLY_RESOLUTION_SQL = _resolution("agency, month")

TOP_COMPLAINT_TYPES_SQL = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY requests DESC, complaint_type ASC NULLS LAST)::BIGINT AS rank,
           complaint_type, requests
    FROM (SELECT complaint_type, count(*)::BIGINT AS requests FROM ({VIEW}) GROUP BY complaint_type)
) WHERE rank <= {Q.TOP_K}
"""

BOROUGH_COMPLAINT_COUNTS_SQL = f"""
SELECT borough, complaint_type, count(*)::BIGINT AS requests, count(closed_at)::BIGINT AS requests_closed
FROM ({VIEW}) GROUP BY borough, complaint_type
"""

OPEN_BACKLOG_BY_AGENCY_SQL = f"""
SELECT agency, count(*)::BIGINT AS open_requests, min(created_at) AS oldest_created_at,
       count(*) FILTER (WHERE status = 'Closed')::BIGINT AS open_with_closed_status
FROM ({VIEW}) WHERE closed_at IS NULL GROUP BY agency
"""

NEGATIVE_RESOLUTION_REQUESTS_SQL = f"""
SELECT unique_key, agency, complaint_type, created_at, closed_at, resolution_hours
FROM ({VIEW}) WHERE resolution_hours < 0
"""

DAILY_VOLUME_SQL = f"""
SELECT source_partition_date, count(*)::BIGINT AS requests, count(closed_at)::BIGINT AS closed
FROM ({VIEW}) GROUP BY source_partition_date
"""

STATUS_COUNTS_SQL = f"SELECT status, count(*)::BIGINT AS requests FROM ({VIEW}) GROUP BY status"

COUNT_BY_INGESTION_SOURCE_SQL = (
    "SELECT ingestion_source, count(*)::BIGINT AS total_rows FROM request_fact GROUP BY ingestion_source"
)

INGESTION_SOURCE_BY_DAY_SQL = """
SELECT source_partition_date, ingestion_source, count(*)::BIGINT AS total_rows
FROM request_fact GROUP BY source_partition_date, ingestion_source
"""

CLOSURES_MISSED_BY_BATCH_SQL = f"""
WITH up AS (
    SELECT unique_key, max({wallclock_sql('closed_date')}) AS upstream_closed_at
    FROM request_source WHERE {wallclock_sql('closed_date')} IS NOT NULL GROUP BY unique_key
)
SELECT f.unique_key, f.status AS fact_status, f.created_at, up.upstream_closed_at
FROM request_fact f JOIN up ON f.unique_key = up.unique_key
WHERE f.closed_at IS NULL
"""

# ---------------------------------------------------------------- calendar

# Requests by attributes of their partition day; days outside the calendar's years have none.
_DAY = "CASE WHEN year(source_partition_date) BETWEEN 2020 AND 2030 THEN source_partition_date END"


def _volume(attribute: str, name: str) -> str:
    return f"SELECT {attribute} AS {name}, count(*)::BIGINT AS requests FROM (SELECT {_DAY} AS day FROM ({VIEW})) GROUP BY 1"


WEEKDAY_VS_WEEKEND_SQL = _volume("(isodow(day) > 5)::BIGINT", "dt_is_weekend")
VOLUME_BY_MONTH_SQL = _volume("strftime(day, '%Y%m')", "dt_year_month")
VOLUME_BY_ISO_WEEK_SQL = _volume("strftime(day, '%GW%V')", "dt_iso_weeknumber")

# ---------------------------------------------------------------- stored tables and jobs


def _lake_range(first: date, last: date, extracted_at: str | None = None) -> str:
    t = wallclock_sql("created_date")
    x = extracted_at or "(CAST(day AS TIMESTAMP) + INTERVAL 29 HOUR)"
    return f"""
SELECT {SOURCE_COLS}, '{S.DEFAULT_DATASET_ID}' AS source_dataset_id,
       strftime(day, '%Y-%m-%d') AS source_partition_date,
       strftime({x}, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS etl_extracted_at_utc
FROM (SELECT *, CAST({t} AS DATE) AS day FROM request_source
      WHERE {t} >= {_date(first)} AND {t} < {_date(last + timedelta(days=1))})
"""


WRITE_RAW_LAKE_SQL = _lake_range(Q.FIRST_DAY, Q.LAST_DAY, f"TIMESTAMP '{Q.EXTRACTED_AT:%Y-%m-%d %H:%M:%S}'")
READ_RAW_LAKE_SQL = f"SELECT {RAW_COLS} FROM ({_stamped(Q.DAY, Q.EXTRACTED_AT)})"
LOAD_DAILY_STAGING_SQL = READ_RAW_LAKE_SQL
WRITE_FACT_PARTITIONED_SQL = f"SELECT {FACT_COLS} FROM request_fact"
ENSURE_FACT_TABLES_SQL = WRITE_FACT_PARTITIONED_SQL
PUBLISH_DASHBOARD_VIEW_SQL = VIEW

DAILY_BATCH_RUN_SQL = f"""
WITH s AS ({_window(Q.DAY)}),
g AS (SELECT count(*) > 0 AND count(*) FILTER (WHERE unique_key IS NULL) = 0
             AND count(*) = count(DISTINCT unique_key) AS passed FROM s),
merged AS ({_merge(_batch_source(Q.DAY, Q.EXTRACTED_AT, Q.LOADED_AT))})
SELECT * FROM merged WHERE (SELECT passed FROM g)
UNION ALL
SELECT {FACT_COLS} FROM request_fact WHERE NOT (SELECT passed FROM g)
"""


def _backfill_source(first: date, last: date) -> str:
    lake = _lake_range(first, last)
    gates = f"""SELECT source_partition_date FROM ({lake}) GROUP BY source_partition_date
        HAVING count(*) FILTER (WHERE unique_key IS NULL) = 0 AND count(*) = count(DISTINCT unique_key)"""
    typed = f"SELECT {typed_select()} FROM ({lake}) WHERE source_partition_date IN ({gates})"
    order = "source_partition_date DESC NULLS LAST, " + _DEDUP_ORDER
    return (
        "SELECT *, (CAST(source_partition_date AS TIMESTAMP) AT TIME ZONE 'UTC') + INTERVAL 30 HOUR AS etl_loaded_at, "
        f"'batch' AS ingestion_source FROM ({_latest(typed, order)})"
    )


DAILY_BATCH_BACKFILL_SQL = _merge(_backfill_source(Q.FIRST_DAY, Q.LAST_DAY))


# ---------------------------------------------------------------- messages and stream jobs

_PAYLOAD = """
SELECT message_id, publish_time, data, txt,
       coalesce(CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' END, FALSE) AS ok
FROM (SELECT message_id, publish_time, data, try(decode(data)) AS txt FROM request_messages)
"""


def _decoded(received_at: datetime) -> str:
    fields = ", ".join(f"json_extract_string(txt, '$.{c}') AS {c}" for c in S.BUSINESS_COLUMNS)
    return f"""
SELECT {fields}, '{S.DEFAULT_DATASET_ID}' AS source_dataset_id,
       substr(nullif(json_extract_string(txt, '$.created_date'), ''), 1, 10) AS source_partition_date,
       coalesce(nullif(json_extract_string(txt, '$.streamed_at_utc'), ''), {_text(received_at)}) AS etl_extracted_at_utc
FROM ({_PAYLOAD}) WHERE ok
"""


DECODE_REQUEST_MESSAGES_SQL = _decoded(Q.RECEIVED_AT)
STREAM_LAND_MESSAGES_SQL = DECODE_REQUEST_MESSAGES_SQL
QUARANTINE_BAD_MESSAGES_SQL = f"SELECT message_id, publish_time, data FROM ({_PAYLOAD}) WHERE NOT ok"


def _session_source(received_at: datetime, loaded_at: datetime) -> str:
    staging = f"SELECT {RAW_COLS} FROM stream_staging UNION ALL SELECT {RAW_COLS} FROM ({_decoded(received_at)})"
    typed = f"SELECT {typed_select()} FROM ({staging})"
    return f"SELECT *, {_instant(loaded_at)} AS etl_loaded_at, 'streaming' AS ingestion_source FROM ({_latest(typed)})"


STREAM_SESSION_SQL = _merge(_session_source(Q.RECEIVED_AT, Q.STREAM_LOADED_AT))
LOAD_BOTH_FEEDS_SQL = _merge(
    _session_source(Q.RECEIVED_AT, Q.STREAM_LOADED_AT), target_sql=DAILY_BATCH_BACKFILL_SQL
)


# ---------------------------------------------------------------- added reports

QUARANTINE_RATE_BY_DAY_SQL = f"""
WITH p AS (SELECT CAST(timezone('UTC', publish_time) AS DATE) AS publish_day, message_id, ok FROM ({_PAYLOAD})),
m AS (SELECT publish_day, message_id, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS bad
      FROM p GROUP BY publish_day, message_id)
SELECT publish_day, sum(n)::BIGINT AS deliveries, sum(bad)::BIGINT AS quarantined,
       count(*)::BIGINT AS distinct_messages, (sum(n) - count(*))::BIGINT AS redeliveries,
       round(sum(bad) / sum(n), 6) AS quarantined_share
FROM m GROUP BY publish_day
"""

DUE_DATE_COMPLIANCE_BY_AGENCY_SQL = """
SELECT agency, count(*)::BIGINT AS with_due,
       count(*) FILTER (WHERE closed_at <= due_at)::BIGINT AS closed_on_time,
       count(*) FILTER (WHERE closed_at > due_at)::BIGINT AS closed_late,
       count(*) FILTER (WHERE closed_at IS NULL)::BIGINT AS open_with_due,
       round(count(*) FILTER (WHERE closed_at <= due_at) / nullif(count(closed_at), 0), 6) AS on_time_share
FROM request_fact WHERE created_at IS NOT NULL AND due_at IS NOT NULL GROUP BY agency
"""

RECURRING_COMPLAINTS_BY_AGENCY_SQL = f"""
WITH r AS (
    SELECT unique_key, agency, lower(trim(complaint_type, ' ')) AS problem, lower(trim(incident_address, ' ')) AS address,
           {wallclock_sql('created_date')} AS created, {wallclock_sql('closed_date')} AS closed
    FROM request_source
), closures AS (
    SELECT * FROM r WHERE unique_key IS NOT NULL AND closed >= created AND problem <> '' AND address <> ''
), judged AS (
    SELECT agency, unique_key, bool_or(EXISTS (
        SELECT 1 FROM r WHERE r.problem = c.problem AND r.address = c.address AND r.unique_key <> c.unique_key
            AND r.created > c.closed AND r.created <= c.closed + INTERVAL {24 * Q.RECURRENCE_DAYS} HOUR)) AS recurred
    FROM closures c GROUP BY agency, unique_key
)
SELECT agency, count(*)::BIGINT AS closed_requests, count(*) FILTER (WHERE recurred)::BIGINT AS recurred,
       round(count(*) FILTER (WHERE recurred) / count(*), 6) AS recurred_share
FROM judged GROUP BY agency
"""


# ---------------------------------------------------------------- jobs that put the fact right

def _all_staged(received_at: datetime) -> str:
    return f"SELECT {RAW_COLS} FROM stream_staging UNION ALL SELECT {RAW_COLS} FROM ({_decoded(received_at)})"


_WHOLE_LAKE = _lake_range(date(1, 1, 2), date(9998, 12, 31))
_POOL = f"""
SELECT {typed_select()}, 1 AS from_lake FROM ({_WHOLE_LAKE})
UNION ALL SELECT {typed_select()}, 0 FROM ({_all_staged(Q.KEPT_RECEIVED_AT)})
"""
REBUILD_FACT_SQL = f"""
SELECT {TYPED_COLS}, {_instant(Q.REBUILT_AT)} AS etl_loaded_at,
       CASE WHEN from_lake = 1 THEN 'batch' ELSE 'streaming' END AS ingestion_source
FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_DEDUP_ORDER}, from_lake DESC) AS rn
      FROM ({_POOL}) WHERE unique_key IS NOT NULL) WHERE rn = 1
"""

LATEST_STREAM_VERSIONS_SQL = _latest(f"SELECT {typed_select()} FROM ({_all_staged(Q.KEPT_RECEIVED_AT)})")

_REPAIRED_COLS = ", ".join(f"coalesce(f.created_at, c.created) AS {c}" if c == "created_at" else f"f.{c}" for c in S.FACT_COLUMNS)
_REPAIR_ORDER = ", ".join(["etl_extracted_at DESC NULLS LAST"] + [
    f"{c} DESC NULLS LAST" for c in S.FACT_COLUMNS if c not in ("unique_key", "etl_extracted_at")])
REPAIR_FACT_SQL = f"""
WITH c AS (SELECT unique_key, min({wallclock_sql('created_date')}) AS created FROM request_source GROUP BY unique_key),
f AS (SELECT {_REPAIRED_COLS} FROM request_fact f LEFT JOIN c ON f.unique_key = c.unique_key)
SELECT {FACT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_REPAIR_ORDER}) AS rn
    FROM f WHERE created_at IS NOT NULL AND unique_key IS NOT NULL
) WHERE rn = 1
"""


def _refreshed_source() -> str:
    missed = f"""SELECT DISTINCT CAST({wallclock_sql('created_date')} AS DATE) AS day FROM request_source
        WHERE {wallclock_sql('closed_date')} IS NOT NULL AND unique_key IN (
            SELECT unique_key FROM request_fact WHERE closed_at IS NULL AND unique_key IS NOT NULL)"""
    instant = f"TIMESTAMP '{Q.REFRESH_EXTRACTED_AT:%Y-%m-%d %H:%M:%S}'"
    lake = f"SELECT * FROM ({_lake_range(date(1, 1, 2), date(9998, 12, 31), instant)}) WHERE CAST(source_partition_date AS DATE) IN ({missed})"
    gates = f"""SELECT source_partition_date FROM ({lake}) GROUP BY source_partition_date
        HAVING count(*) FILTER (WHERE unique_key IS NULL) = 0 AND count(*) = count(DISTINCT unique_key)"""
    typed = f"SELECT {typed_select()} FROM ({lake}) WHERE source_partition_date IN ({gates})"
    latest = _latest(typed, "source_partition_date DESC NULLS LAST, " + _DEDUP_ORDER)
    return f"SELECT *, {_instant(Q.REFRESH_LOADED_AT)} AS etl_loaded_at, 'batch' AS ingestion_source FROM ({latest})"


REFRESH_MISSED_DAYS_SQL = _merge(_refreshed_source())
