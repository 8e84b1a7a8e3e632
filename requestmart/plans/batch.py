"""The daily batch job and its backfill.

A run for day D: select the upstream records created on D, stamp lineage,
land them in the raw lake, load daily staging from the lake, gate staging,
upsert into the fact, then gate the warehouse (reported, never rolled back).

A backfill over ``[A, B]`` is planned as one set-based job instead of a loop
of daily merges. Running days in order gives each key the version of the
latest passing day that carries it (and, within that day, the newest version),
which is exactly what one merge of "latest day, then newest version, per key"
produces. So the backfill lands every day with one partitioned write, gates
every day with one aggregate, and merges once; the fact is scanned once
instead of once per day.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid
from dataclasses import dataclass, field
from itertools import takewhile
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart import schema as S
from requestmart.functions.timecalc import iso_utc_text
from requestmart.operators.conform import range_window_scan, stamp_load, typed_projection
from requestmart.operators.dedup import latest_of_few_repeated
from requestmart.operators.quality import key_profile, validate_warehouse
from requestmart.sources.lake import read_raw_lake_range, write_raw_lake
from requestmart.sources.warehouse import (
    Warehouse,
    ensure_fact_table,
    load_staging,
    persist_upsert,
    read_fact,
    read_staging,
    table_exists,
)

DayInstant = Callable[[Column], Column]

# One row per day of a batch run, appended to the warehouse's report table.
REPORT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("extracted_rows", T.LongType()),
    T.StructField("staging_total_rows", T.LongType()),
    T.StructField("staging_distinct_keys", T.LongType()),
    T.StructField("staging_null_keys", T.LongType()),
    T.StructField("staging_passed", T.BooleanType()),
    T.StructField("warehouse_day_rows", T.LongType()),
    T.StructField("warehouse_passed", T.BooleanType()),
    T.StructField("recorded_at", T.TimestampType()),
])


class BatchStopped(RuntimeError):
    """A run that stopped before its merge; the fact is unchanged."""

    def __init__(self, reason: str, report: "BatchReport"):
        super().__init__(reason)
        self.report = report


@dataclass
class DayResult:
    day: date
    extracted_rows: int
    staging_gate: dict | None = None
    warehouse_gate: dict | None = None
    status: str = "pending"  # empty | rejected | merged
    reason: str | None = None


@dataclass
class BatchReport:
    days: list[DayResult] = field(default_factory=list)
    merge: dict | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def failed_days(self) -> list[DayResult]:
        return [d for d in self.days if d.status in ("empty", "rejected")]


def save_report(spark: SparkSession, warehouse: Warehouse, report: BatchReport) -> None:
    """Append one row per day of ``report`` to the warehouse's report table."""
    now = datetime.now(timezone.utc)
    rows = []
    for d in report.days:  # one row per day of the run: bounded
        sg, wg = d.staging_gate or {}, d.warehouse_gate or {}
        rows.append((report.run_id, d.day, d.status, d.reason, d.extracted_rows, sg.get("total_rows"),
                     sg.get("distinct_keys"), sg.get("null_keys"), sg.get("passed"), wg.get("fact_day_rows"),
                     wg.get("passed"), now))
    spark.createDataFrame(rows, REPORT_SCHEMA).write.mode("append").parquet(warehouse.batch_reports)


def read_reports(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(warehouse.batch_reports)


def merged_days(spark: SparkSession, warehouse: Warehouse, first: date, last: date) -> set[date]:
    """Days of ``[first, last]`` that an earlier run already merged into the fact."""
    if not table_exists(spark, warehouse.batch_reports):
        return set()
    rows = read_reports(spark, warehouse).where(
        (F.col("status") == "merged") & F.col("day").between(F.lit(first), F.lit(last))
    ).select("day").distinct().collect()  # at most one row per day
    return {r[0] for r in rows}


def instant_after_day(offset: timedelta) -> DayInstant:
    """Per-day instant ``D 00:00 UTC + offset`` as a column expression."""
    micros = int(offset.total_seconds() * 1_000_000)

    def at(day: Column) -> Column:
        midnight_utc = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                                        F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
        return F.timestamp_add("MICROSECOND", F.lit(micros), midnight_utc)

    return at


def fixed_instant(instant: datetime) -> DayInstant:
    value = F.lit(instant).cast("timestamp")
    return lambda day: value


# Default instants of a backfill day D: extracted at D+1 05:00 UTC, loaded one hour later.
DEFAULT_EXTRACT_AFTER = timedelta(days=1, hours=5)
DEFAULT_LOAD_AFTER = timedelta(days=1, hours=6)


def _gate_rows(staged: DataFrame, expected: dict[date, int]) -> dict[date, dict]:
    """Staging gate per lake day, one aggregate for all days."""
    day = F.to_date(F.col("source_partition_date"))
    per_key = staged.groupBy(day.alias("day"), S.KEY).agg(F.count(F.lit(1)).alias("n"))
    k = F.col(S.KEY)
    stats = per_key.groupBy("day").agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.count_if(k.isNotNull()).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    )
    out = {}
    for row in stats.collect():  # one row per day of the range: bounded
        d = row["day"]
        total, distinct, nulls = row["total_rows"], row["distinct_keys"], row["null_keys"]
        exp = expected.get(d, 0)
        gate = {
            "total_rows": total,
            "distinct_keys": distinct,
            "null_keys": nulls,
            "expected_rows": exp,
            "is_non_empty": total > 0,
            "count_matches": total == exp,
            "no_null_keys": nulls == 0,
            "keys_unique": total == distinct,
        }
        gate["passed"] = all(gate[c] for c in ("is_non_empty", "count_matches", "no_null_keys", "keys_unique"))
        out[d] = gate
    return out


def _fact_snapshot(fact: DataFrame) -> tuple[DataFrame, dict]:
    """What the warehouse gates need of the fact before a merge, materialized.

    Per (key, partition day): rows and rows without a creation time; plus the
    whole-fact profile. The per-key part is checkpointed because the fact is
    about to be rewritten.
    """
    groups = fact.groupBy(S.KEY, "source_partition_date").agg(
        F.count(F.lit(1)).alias("n0"), F.count_if(F.col("created_at").isNull()).alias("c0")
    ).checkpoint(eager=True)
    profile = key_profile(fact).first().asDict()
    return groups, profile


def _warehouse_gates(typed: DataFrame, staged_keys: dict[date, int], snapshot: tuple[DataFrame, dict]) -> dict[date, dict]:
    """The warehouse gate of every merged day, as it stood right after that day's merge.

    A key's rows change only on the days its batch carries it: they all take
    that day's version (one row for a new key, every existing copy otherwise).
    So the gate of day D follows from per-key change events up to D: one
    window over at most one event per key and day, one aggregate per day, and
    a running sum over the (bounded) list of days on the driver.

    ``typed`` holds the rows of the merged days. They passed the staging gate,
    so each is the only one of its key and day. ``staged_keys`` counts them per day.
    """
    days = sorted(staged_keys)
    groups, base = snapshot
    k = F.col(S.KEY)
    day = F.col("source_partition_date")
    versions = typed.select(S.KEY, "source_partition_date", F.col("created_at").isNull().cast("long").alias("null_now"))
    per_key = groups.where(k.isNotNull()).groupBy(S.KEY).agg(F.sum("n0").alias("m0"), F.sum("c0").alias("c0"))
    events = versions.join(per_key, S.KEY, "left").fillna(0, ["m0", "c0"])
    order = Window.partitionBy(S.KEY).orderBy("source_partition_date")
    rows = F.when(F.col("m0") > 0, F.col("m0")).otherwise(F.lit(1))
    first = F.row_number().over(order) == 1
    events = events.withColumns({
        "rows": rows,
        "first": first,
        "null_before": F.lag("null_now").over(order),
    })
    delta = F.col("rows") * F.col("null_now") - F.when(
        F.col("first"), F.col("c0")).otherwise(F.col("rows") * F.col("null_before"))
    by_day = {
        r["source_partition_date"]: r
        for r in events.groupBy("source_partition_date").agg(
            F.sum("rows").alias("event_rows"),
            F.sum(delta).alias("null_delta"),
            F.count_if(F.col("first") & (F.col("m0") == 0)).alias("new_keys"),
        ).collect()  # one row per merged day
    }
    first_day = versions.groupBy(S.KEY).agg(F.min("source_partition_date").alias("first_day"))
    untouched = groups.join(first_day, S.KEY, "left").where(
        F.col("first_day").isNull() | (F.col("first_day") > day)
    )
    initial_rows = {
        r["source_partition_date"]: r["n"]
        for r in untouched.where(day.isin(days)).groupBy("source_partition_date").agg(
            F.sum("n0").alias("n")).collect()  # one row per merged day
    }
    out = {}
    rows_total, distinct, nulls_created = base["total_rows"], base["distinct_keys"], base["null_created_at"]
    for d in days:
        ev = by_day.get(d)
        if ev is not None:
            rows_total += ev["new_keys"]
            distinct += ev["new_keys"]
            nulls_created += ev["null_delta"]
        gate = {
            "staging_keys": int(staged_keys[d]),
            "fact_day_rows": int((ev["event_rows"] if ev is not None else 0) + initial_rows.get(d, 0)),
            "fact_rows": int(rows_total),
            "fact_distinct_keys": int(distinct),
            "fact_null_keys": int(base["null_keys"]),
            "fact_null_created_at": int(nulls_created),
        }
        gate["has_keys"] = gate["staging_keys"] > 0
        gate["day_count_matches"] = gate["staging_keys"] == gate["fact_day_rows"]
        gate["fact_keys_unique"] = gate["fact_rows"] == gate["fact_distinct_keys"]
        gate["no_null_keys"] = gate["fact_null_keys"] == 0
        gate["no_null_created_at"] = gate["fact_null_created_at"] == 0
        gate["passed"] = all(gate[c] for c in ("has_keys", "day_count_matches", "fact_keys_unique",
                                               "no_null_keys", "no_null_created_at"))
        out[d] = gate
    return out


def _days_between(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def stamp_days(records: DataFrame, dataset_id: str, extracted_at: DayInstant) -> DataFrame:
    """Stamp lineage on records of several days, each extracted at its own instant; ``window_day`` holds the day."""
    day = F.col("window_day")
    return records.withColumns(
        {
            "source_partition_date": day.cast("string"),
            "source_dataset_id": F.lit(dataset_id),
            "etl_extracted_at_utc": iso_utc_text(extracted_at(day)),
        }
    ).select(*S.SOURCE_COLUMNS, *S.LINEAGE_COLUMNS)


def run_days(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    first: date,
    last: date,
    dataset_id: str = S.DEFAULT_DATASET_ID,
    extracted_at: DayInstant = instant_after_day(DEFAULT_EXTRACT_AFTER),
    loaded_at: DayInstant = instant_after_day(DEFAULT_LOAD_AFTER),
    existing_fact: DataFrame | None = None,
    strict: bool = False,
    warehouse_gates: bool = True,
    only_days: list[date] | None = None,
) -> BatchReport:
    """Extract, land, stage, gate and merge every created day in ``[first, last]``, or only some of these days.

    With ``strict`` (a single daily run) an empty day or a failed staging gate
    raises :class:`BatchStopped` before the merge. Otherwise such days are
    recorded in the report and skipped.
    """
    if first > last:
        raise ValueError(f"day range is reversed: {first} > {last}")
    report = BatchReport()

    window = range_window_scan(source, first, last)
    if only_days is not None:
        window = window.where(F.col("window_day").isin(only_days))
    stamped = stamp_days(window, dataset_id, extracted_at)
    days = only_days if only_days is not None else _days_between(first, last)
    if len(days) == 1 and not window.isEmpty():
        # One day's records are counted while they are written, so the source is read once.
        counted = Observation()
        write_raw_lake(stamped, warehouse.lake, allow_empty=True, counted=counted)
        counts = {days[0]: counted.get["rows"]}
    elif len(days) == 1:
        counts = {}
    else:
        counts = {r["window_day"]: r["n"] for r in
                  window.groupBy("window_day").agg(F.count(F.lit(1)).alias("n")).collect()}
        write_raw_lake(stamped, warehouse.lake, allow_empty=True)
    for d in days:
        report.days.append(DayResult(day=d, extracted_rows=int(counts.get(d, 0))))
    for r in report.days:
        if r.extracted_rows == 0:
            r.status, r.reason = "empty", "no upstream records were created on this day"
    if strict and report.failed_days:
        save_report(spark, warehouse, report)
        raise BatchStopped(report.failed_days[0].reason, report)

    run_days_text = [r.day.isoformat() for r in report.days if r.status != "empty"]
    landed = read_raw_lake_range(spark, warehouse.lake, first, last).where(
        F.col("source_partition_date").isin(run_days_text)
    )
    load_staging(landed, warehouse.daily_staging)
    staged = read_staging(spark, warehouse.daily_staging)

    gates = _gate_rows(staged, {d: n for d, n in counts.items()})
    for r in report.days:
        if r.status == "empty":
            continue
        r.staging_gate = gates.get(r.day)
        if not r.staging_gate or not r.staging_gate["passed"]:
            failed = [c for c in ("is_non_empty", "count_matches", "no_null_keys", "keys_unique")
                      if not (r.staging_gate or {}).get(c)]
            r.status, r.reason = "rejected", "staging gate failed: " + ", ".join(failed)
    if strict and report.failed_days:
        save_report(spark, warehouse, report)
        raise BatchStopped(report.failed_days[0].reason, report)

    passing = [r.day for r in report.days if r.status == "pending"]
    ensure_fact_table(spark, warehouse.fact, existing_fact)
    if not passing:
        save_report(spark, warehouse, report)
        return report

    passing_text = [d.isoformat() for d in passing]
    typed = typed_projection(staged.where(F.col("source_partition_date").isin(passing_text)))
    one_day = first == last
    # The staging gate let no key through twice on a day, so only requests of several days have versions to compare.
    latest = typed if len(passing) == 1 else latest_of_few_repeated(typed, order_first=("source_partition_date",))
    merged_source = stamp_load(latest, S.BATCH, loaded_at(F.col("source_partition_date")))
    snapshot = _fact_snapshot(read_fact(spark, warehouse.fact)) if warehouse_gates and not one_day else None
    report.merge = persist_upsert(spark, warehouse.fact, merged_source)
    for r in report.days:
        if r.status == "pending":
            r.status = "merged"

    if warehouse_gates:
        if one_day:
            gates_after = {first: validate_warehouse(staged, read_fact(spark, warehouse.fact), first).first().asDict()}
        else:
            gates_after = _warehouse_gates(typed, {d: gates[d]["distinct_keys"] for d in passing}, snapshot)
        for r in report.days:
            if r.day in gates_after:
                r.warehouse_gate = gates_after[r.day]
    save_report(spark, warehouse, report)
    return report


def run_daily_batch(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    day: date,
    extracted_at: datetime,
    loaded_at: datetime,
    dataset_id: str = S.DEFAULT_DATASET_ID,
    existing_fact: DataFrame | None = None,
) -> BatchReport:
    """The daily run for ``day``; raises :class:`BatchStopped` when it must stop."""
    return run_days(
        spark, source, warehouse, day, day, dataset_id,
        fixed_instant(extracted_at), fixed_instant(loaded_at), existing_fact, strict=True,
    )


def run_backfill(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    first: date,
    last: date,
    dataset_id: str = S.DEFAULT_DATASET_ID,
    extract_after: timedelta = DEFAULT_EXTRACT_AFTER,
    load_after: timedelta = DEFAULT_LOAD_AFTER,
    existing_fact: DataFrame | None = None,
    resume: bool = False,
) -> BatchReport:
    """The daily run for every day of ``[first, last]``; failing days are skipped and reported.

    Each day D is extracted at ``D + extract_after`` and loaded at
    ``D + load_after`` (UTC). Every day's outcome and gates are appended to
    the warehouse's report table. Running a range again takes up what changed
    upstream. ``resume`` continues a run that stopped: it starts at the first
    day that wasn't merged, so later days still win over earlier ones.
    """
    merged = merged_days(spark, warehouse, first, last) if resume else set()
    days = _days_between(first, last)
    done = len(list(takewhile(merged.__contains__, days)))
    return run_days(
        spark, source, warehouse, first, last, dataset_id,
        instant_after_day(extract_after), instant_after_day(load_after), existing_fact, strict=False,
        only_days=days[done:] if done else None,
    )
