"""Data-quality gates and profiles.

Exact distinct-key counts are computed as a two-level aggregation: first by
(group, key), which combines map-side so a hot key costs one row per task,
then a summary over those rows. Each gate therefore needs one scan and one
shuffle of the key column, never a collect of keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.functions.parsing import PARSERS, parse_instant
from requestmart.operators.conform import range_window_scan
from requestmart.plans.calendar import date_spine

_STAGING_GATE_CHECKS = ("is_non_empty", "count_matches", "no_null_keys", "keys_unique")


def _key_counts(df: DataFrame, key: str, by: list[str], extra: dict | None = None) -> DataFrame:
    """Level one: rows per (group, key), plus optional per-key conditional counts."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, cond in (extra or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return df.groupBy(*by, key).agg(*aggs)


def key_profile(df: DataFrame, key: str = S.KEY, not_null: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """Rows, distinct non-NULL keys, NULL keys and NULL counts of ``not_null`` columns."""
    extra = {f"null_{c}": F.col(c).isNull() for c in not_null}
    per_key = _key_counts(df, key, [], extra)
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(k.isNotNull()).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("long").alias(f"null_{c}") for c in not_null],
    )


def _staging_checks(df: DataFrame) -> DataFrame:
    checks = {
        "is_non_empty": F.col("total_rows") > 0,
        "count_matches": F.col("total_rows") == F.col("expected_rows"),
        "no_null_keys": F.col("null_keys") == 0,
        "keys_unique": F.col("total_rows") == F.col("distinct_keys"),
    }
    df = df.withColumns(checks)
    passed = F.lit(True)
    for name in _STAGING_GATE_CHECKS:
        passed = passed & F.col(name)
    return df.withColumn("passed", passed)


def validate_staging(staging: DataFrame, expected_rows: int | None = None, key: str = S.KEY) -> DataFrame:
    """Staging gate for one day: non-empty, complete, no NULL keys, unique keys.

    ``expected_rows`` is the count the extract reported; by default the
    staged count itself, which makes the completeness check pass.
    """
    per_key = _key_counts(staging, key, [])
    k = F.col(key)
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(k.isNotNull()).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    expected = F.col("total_rows") if expected_rows is None else F.lit(int(expected_rows)).cast("long")
    stats = stats.withColumn("expected_rows", expected)
    return _staging_checks(stats).select(
        "total_rows", "distinct_keys", "null_keys", "expected_rows", *_STAGING_GATE_CHECKS, "passed"
    )


def daily_key_stats(source: DataFrame, first: date, last: date, key: str = S.KEY) -> DataFrame:
    """Per created day in ``[first, last]`` (empty days included): rows, distinct keys, NULL keys."""
    window = range_window_scan(source.select(key, "created_date"), first, last)
    per_key = _key_counts(window, key, ["window_day"])
    k = F.col(key)
    per_day = per_key.groupBy(F.col("window_day").alias("day")).agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.count_if(k.isNotNull()).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    days = date_spine(source.sparkSession, first, last, "day")
    return days.join(per_day, "day", "left").select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "distinct_keys", "null_keys")],
    )


def extract_counts_by_day(source: DataFrame, first: date, last: date) -> DataFrame:
    """Rows each created day would extract; an empty day must stop its batch run."""
    counts = range_window_scan(source, first, last).groupBy(F.col("window_day").alias("day")).agg(F.count("*").alias("row_count"))
    days = date_spine(source.sparkSession, first, last, "day").join(counts, "day", "left")
    count = F.coalesce("row_count", F.lit(0)).cast("long")
    return days.select("day", count.alias("row_count"), (count == 0).alias("is_empty"))


def staging_gate_by_day(source: DataFrame, first: date, last: date) -> DataFrame:
    """The staging gate of every created day in the range, in one pass over the source."""
    stats = daily_key_stats(source, first, last).withColumn("expected_rows", F.col("total_rows"))
    return _staging_checks(stats).select(
        "day", "total_rows", "distinct_keys", "null_keys", "expected_rows", *_STAGING_GATE_CHECKS, "passed"
    )


def validate_warehouse(staging: DataFrame, fact: DataFrame, day: date, key: str = S.KEY) -> DataFrame:
    """Warehouse gate after a merge of ``day``.

    The day's fact rows must equal the distinct staged keys (counts only),
    and the whole fact must have unique, non-NULL keys and creation times.
    Staging and fact are tagged and aggregated together: one job, no join.
    """
    stage = staging.select(
        F.col(key).alias(key),
        F.lit(True).alias("is_stage"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("date").alias("source_partition_date"),
    )
    facts = fact.select(key, F.lit(False).alias("is_stage"), "created_at", "source_partition_date")
    extra = {
        "null_created": F.col("created_at").isNull(),
        "on_day": F.col("source_partition_date") == F.lit(day),
    }
    per_key = _key_counts(stage.unionByName(facts), key, ["is_stage"], extra)
    st, fa, k = F.col("is_stage"), ~F.col("is_stage"), F.col(key)

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    stats = per_key.agg(
        F.count_if(st & k.isNotNull()).cast("long").alias("staging_keys"),
        total(F.when(fa, F.col("on_day"))).alias("fact_day_rows"),
        total(F.when(fa, F.col("n"))).alias("fact_rows"),
        F.count_if(fa & k.isNotNull()).cast("long").alias("fact_distinct_keys"),
        total(F.when(fa & k.isNull(), F.col("n"))).alias("fact_null_keys"),
        total(F.when(fa, F.col("null_created"))).alias("fact_null_created_at"),
    )
    checks = {
        "has_keys": F.col("staging_keys") > 0,
        "day_count_matches": F.col("staging_keys") == F.col("fact_day_rows"),
        "fact_keys_unique": F.col("fact_rows") == F.col("fact_distinct_keys"),
        "no_null_keys": F.col("fact_null_keys") == 0,
        "no_null_created_at": F.col("fact_null_created_at") == 0,
    }
    passed = F.lit(True)
    for c in checks.values():
        passed = passed & c
    return stats.withColumns(checks).withColumn("passed", passed)


def stream_staging_profile(staging: DataFrame, key: str = S.KEY) -> DataFrame:
    """Keys the stream merge drops (NULL) or collapses (repeated), with unreadable versions."""
    extra = {"bad_version": parse_instant(F.col("etl_extracted_at_utc")).isNull()}
    per_key = _key_counts(staging, key, [], extra)
    k = F.col(key)
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(k.isNotNull()).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum("bad_version"), F.lit(0)).cast("long").alias("null_extracted_at"),
    )
    return stats.select(
        "total_rows",
        "null_keys",
        "distinct_keys",
        (F.col("total_rows") - F.col("null_keys") - F.col("distinct_keys")).alias("repeated_key_rows"),
        "null_extracted_at",
    )


TYPED_SOURCE_COLUMNS = (
    ("created_date", "wallclock"),
    ("closed_date", "wallclock"),
    ("due_date", "wallclock"),
    ("resolution_action_updated_date", "wallclock"),
    ("latitude", "number"),
    ("longitude", "number"),
)


def typing_failure_counts(source: DataFrame, columns=TYPED_SOURCE_COLUMNS) -> DataFrame:
    """Per typed column: present (non-NULL) texts, and those typing turns into NULL."""
    aggs = []
    for name, kind in columns:
        c = F.col(name)
        aggs.append(F.count(c).cast("long").alias(f"{name}__present"))
        aggs.append(F.count_if(c.isNotNull() & PARSERS[kind](c).isNull()).cast("long").alias(f"{name}__failed"))
    wide = source.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__present").alias("present"),
                F.col(f"{name}__failed").alias("failed"),
            )
            for name, _ in columns
        ]
    )
    return wide.select(F.inline(rows))
