"""Batch and stream jobs: stops, reruns, backfill order, restarts."""

import glob
import json
import time
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.plans import batch
from requestmart.sources import tables
from requestmart.sources.warehouse import Warehouse, ensure_stream_staging, read_fact
from requestmart.streaming import landing
from test_merge import fact_rows
from test_storage import source_rows

UTC = timezone.utc


def days_source(spark):
    # Key 7 is created on day 1 and corrected to day 3 upstream.
    return source_rows(spark, [
        ("1", "2024-01-01T01:00:00.000", "00001", "A"),
        ("7", "2024-01-01T02:00:00.000", "00007", "A"),
        ("2", "2024-01-02T01:00:00.000", "00002", "B"),
        ("7", "2024-01-03T09:00:00.000", "00007", "C"),
        ("3", "2024-01-03T01:00:00.000", "00003", "C"),
        ("4", "2024-01-04T01:00:00.000", "00004", "D"),
        ("4", "2024-01-04T02:00:00.000", "00004", "D2"),
    ])


def fact_set(spark, path):
    return sorted((r.unique_key, r.city, str(r.created_at), str(r.etl_loaded_at), r.ingestion_source)
                  for r in read_fact(spark, path).collect())


def test_daily_run_stops_and_reruns(spark, scratch):
    w = Warehouse(scratch)
    start = fact_rows(spark, [("9", "Open", 1, 1)])
    x, l = datetime(2024, 1, 3, 5, tzinfo=UTC), datetime(2024, 1, 3, 6, tzinfo=UTC)
    with pytest.raises(batch.BatchStopped):
        batch.run_daily_batch(spark, days_source(spark), w, date(2024, 1, 9), x, l, existing_fact=start)
    # An empty day stops before anything is landed.
    assert not glob.glob(f"{w.lake}/*")
    with pytest.raises(batch.BatchStopped) as stop:
        batch.run_daily_batch(spark, days_source(spark), w, date(2024, 1, 4), x, l, existing_fact=start)
    assert "keys_unique" in str(stop.value)
    report = batch.run_daily_batch(spark, days_source(spark), w, date(2024, 1, 2), x, l, existing_fact=start)
    assert report.days[0].status == "merged" and report.days[0].staging_gate["passed"]
    first = fact_set(spark, w.fact)
    assert [k for k, *_ in first] == ["2", "9"]
    later = datetime(2024, 1, 5, 6, tzinfo=UTC)
    batch.run_daily_batch(spark, days_source(spark), w, date(2024, 1, 2), x + timedelta(days=2), later)
    again = fact_set(spark, w.fact)
    assert [r[:3] for r in again] == [r[:3] for r in first]
    assert again[0][3] != first[0][3]


def test_backfill_equals_day_by_day(spark, scratch):
    start = fact_rows(spark, [("7", "Old", 1, 1), ("9", "Open", 1, 1)])
    bulk = Warehouse(f"{scratch}/bulk")
    report = batch.run_backfill(spark, days_source(spark), bulk, date(2024, 1, 1), date(2024, 1, 5),
                                existing_fact=start)
    assert [d.status for d in report.days] == ["merged", "merged", "merged", "rejected", "empty"]
    step = Warehouse(f"{scratch}/step")
    step_gates = {}
    for offset in range(5):
        d = date(2024, 1, 1) + timedelta(days=offset)
        x = datetime(d.year, d.month, d.day, tzinfo=UTC) + batch.DEFAULT_EXTRACT_AFTER
        l = datetime(d.year, d.month, d.day, tzinfo=UTC) + batch.DEFAULT_LOAD_AFTER
        try:
            daily = batch.run_daily_batch(spark, days_source(spark), step, d, x, l, existing_fact=start)
            step_gates[d] = daily.days[0].warehouse_gate
        except batch.BatchStopped:
            pass
    assert fact_set(spark, bulk.fact) == fact_set(spark, step.fact)
    # Each day's warehouse gate is the one a day-by-day run reports right after that day.
    assert {d.day: d.warehouse_gate for d in report.days if d.status == "merged"} == step_gates
    seven = [r for r in fact_set(spark, bulk.fact) if r[0] == "7"]
    assert seven == [("7", "C", "2024-01-03 09:00:00", "2024-01-04 06:00:00", "batch")]


def write_messages(spark, folder, rows):
    df = spark.createDataFrame(
        [(m, datetime(2024, 6, 1, tzinfo=UTC), d) for m, d in rows], S.MESSAGE_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def payload(key, status, streamed):
    # A made-up stream payload.
    return json.dumps({"unique_key": key, "status": status, "created_date": "2024-06-01T10:00:00.000",
                       "streamed_at_utc": streamed}).encode()


def test_stream_landing_restart_and_quarantine(spark, scratch):
    inbox = f"{scratch}/inbox"
    w = Warehouse(f"{scratch}/wh")
    write_messages(spark, inbox, [("a", payload("1", "Open", "2024-06-01T00:00:00+00:00")), ("b", b"{bad")])
    args = (w.stream_staging, f"{w.checkpoints}/landing")
    landing.land_messages(tables.read_messages_stream(spark, inbox), *args)
    write_messages(spark, inbox, [("c", payload("1", "Closed", "2024-06-02T00:00:00+00:00")),
                                  ("a", payload("1", "Open", "2024-06-01T00:00:00+00:00"))])
    landing.land_messages(tables.read_messages_stream(spark, inbox), *args)
    landing.land_messages(tables.read_messages_stream(spark, inbox), *args)
    staged = landing.read_stream_staging(spark, w.stream_staging)
    assert sorted(r.status for r in staged.collect()) == ["Closed", "Open", "Open"]
    assert [r.message_id for r in landing.read_landed(spark, w.stream_staging, decodable=False).collect()] == ["b"]
    # One uninterrupted run over the same files lands the same rows.
    other = Warehouse(f"{scratch}/wh2")
    landing.land_messages(tables.read_messages_stream(spark, inbox), other.stream_staging,
                          f"{other.checkpoints}/landing")
    assert sorted(map(tuple, landing.read_stream_staging(spark, other.stream_staging).collect())) == \
        sorted(map(tuple, staged.collect()))


def test_stream_session_merges_once_and_counts(spark, scratch):
    inbox = f"{scratch}/inbox"
    w = Warehouse(f"{scratch}/wh")
    write_messages(spark, inbox, [("a", payload("1", "Closed", "2024-06-02T00:00:00+00:00")),
                                  ("b", payload("1", "Open", "2024-06-01T00:00:00+00:00")),
                                  ("c", payload("5", "Open", "2024-06-01T00:00:00+00:00")),
                                  ("d", b"{}")])
    start = fact_rows(spark, [("1", "Open", 1, 1), ("1", "Open", 1, 1), ("2", "Open", 1, 1)])
    loaded = datetime(2024, 7, 8, tzinfo=UTC)
    report = landing.run_stream_session(spark, tables.read_messages_stream(spark, inbox), w, loaded,
                                        existing_fact=start)
    assert (report.updated_rows, report.inserted_rows, report.affected_rows) == (2, 1, 3)
    fact = sorted((r.unique_key, r.status, r.ingestion_source) for r in read_fact(spark, w.fact).collect())
    assert fact == [("1", "Closed", "streaming"), ("1", "Closed", "streaming"), ("2", "Open", None),
                    ("5", "Open", "streaming")]


def test_sessions_keep_rows_staged_earlier(spark, scratch):
    w, inbox = Warehouse(f"{scratch}/wh"), f"{scratch}/inbox"
    old = spark.createDataFrame([("9", "Open", "sr7k-q2vd", "2024-05-01T00:00:00+00:00")],
                                "unique_key string, status string, source_dataset_id string, etl_extracted_at_utc string")
    old = old.select(*(F.col(c) if c in old.columns else F.lit(None).cast("string").alias(c) for c in S.RAW_COLUMNS))
    ensure_stream_staging(spark, w.stream_staging, old)
    for key in ("1", "2"):
        write_messages(spark, inbox, [(key, payload(key, "Open", "2024-06-01T00:00:00+00:00"))])
        landing.run_stream_session(spark, tables.read_messages_stream(spark, inbox), w, datetime(2024, 7, 8, tzinfo=UTC))
    assert sorted(r.unique_key for r in landing.read_stream_staging(spark, w.stream_staging).collect()) == ["1", "2", "9"]
    assert sorted(r.unique_key for r in read_fact(spark, w.fact).collect()) == ["1", "2", "9"]


def test_backfill_resume_and_reports(spark, scratch):
    start = fact_rows(spark, [("7", "Old", 1, 1), ("9", "Open", 1, 1)])
    whole = Warehouse(f"{scratch}/whole")
    batch.run_backfill(spark, days_source(spark), whole, date(2024, 1, 1), date(2024, 1, 5), existing_fact=start)
    resumed = Warehouse(f"{scratch}/resumed")
    batch.run_backfill(spark, days_source(spark), resumed, date(2024, 1, 1), date(2024, 1, 2), existing_fact=start)
    second = batch.run_backfill(spark, days_source(spark), resumed, date(2024, 1, 1), date(2024, 1, 5), resume=True)
    assert [d.day.day for d in second.days] == [3, 4, 5]
    assert fact_set(spark, resumed.fact) == fact_set(spark, whole.fact)
    reports = batch.read_reports(spark, whole).collect()
    by_day = {r.day.day: r for r in reports}
    assert by_day[4].status == "rejected" and "keys_unique" in by_day[4].reason
    assert by_day[5].status == "empty" and by_day[1].warehouse_passed is not None


def test_published_view_follows_the_fact(spark, scratch):
    from requestmart.plans.dashboard import publish_view
    from requestmart.sources.warehouse import ensure_fact_table, persist_upsert

    path = f"{scratch}/fact"
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1)]))
    view = publish_view(spark, path, "vw_test_requests")
    assert [r.status for r in view.collect()] == ["Open"]
    persist_upsert(spark, path, fact_rows(spark, [("1", "Closed", 2, 1), ("2", "Open", 2, 3)]))
    assert sorted(r.status for r in spark.table("vw_test_requests").collect()) == ["Closed", "Open"]


def test_published_view_opens_on_an_empty_fact(spark, scratch):
    from requestmart.plans.dashboard import publish_view
    from requestmart.sources.warehouse import ensure_fact_table, persist_upsert

    path = f"{scratch}/fact"
    ensure_fact_table(spark, path)
    assert publish_view(spark, path, "vw_test_empty").collect() == []
    persist_upsert(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, None)]))
    assert [r.unique_key for r in spark.table("vw_test_empty").collect()] == ["1"]


def test_micro_batch_size_does_not_change_landed_rows(spark, scratch):
    inbox = f"{scratch}/inbox"
    for i in range(4):
        write_messages(spark, inbox, [(f"m{i}", payload(str(i), "Open", "2024-06-01T00:00:00+00:00")),
                                      (f"x{i}", b"[1]")])
    outcomes = []
    for files in (None, 1):
        w = Warehouse(f"{scratch}/wh{files}")
        stream = tables.read_messages_stream(spark, inbox, max_files_per_trigger=files)
        landing.land_messages(stream, w.stream_staging, f"{w.checkpoints}/landing")
        staged = sorted(map(tuple, landing.read_stream_staging(spark, w.stream_staging).collect()))
        bad = sorted(r.message_id for r in landing.read_landed(spark, w.stream_staging, decodable=False).collect())
        outcomes.append((staged, bad))
    assert outcomes[0] == outcomes[1]
    assert len(outcomes[0][0]) == 4 and outcomes[0][1] == ["x0", "x1", "x2", "x3"]


def test_backfill_gates_follow_each_day_with_odd_fact(spark, scratch):
    from pyspark.sql import functions as F

    source = days_source(spark).unionByName(source_rows(spark, [("9", "2024-01-02T05:00:00.000", None, "N")]))
    start = fact_rows(spark, [("7", "Old", 1, 1), ("7", "Old", 1, 1), ("9", "Open", 1, None), ("8", "Open", 1, 2)])
    start = start.withColumn(
        "source_partition_date",
        F.when(F.col("unique_key") == "9", F.lit(date(2024, 1, 2)))
        .when(F.col("unique_key") == "8", F.lit(date(2024, 1, 3))),
    )
    bulk = Warehouse(f"{scratch}/bulk")
    report = batch.run_backfill(spark, source, bulk, date(2024, 1, 1), date(2024, 1, 3), existing_fact=start)
    step = Warehouse(f"{scratch}/step")
    step_gates = {}
    for offset in range(3):
        d = date(2024, 1, 1) + timedelta(days=offset)
        x = datetime(d.year, d.month, d.day, tzinfo=UTC) + batch.DEFAULT_EXTRACT_AFTER
        l = datetime(d.year, d.month, d.day, tzinfo=UTC) + batch.DEFAULT_LOAD_AFTER
        daily = batch.run_daily_batch(spark, source, step, d, x, l, existing_fact=start)
        step_gates[d] = daily.days[0].warehouse_gate
    assert fact_set(spark, bulk.fact) == fact_set(spark, step.fact)
    bulk_gates = {d.day: d.warehouse_gate for d in report.days}
    assert bulk_gates == step_gates
    assert step_gates[date(2024, 1, 1)]["fact_null_created_at"] == 1
    assert step_gates[date(2024, 1, 2)]["fact_null_created_at"] == 0
    assert step_gates[date(2024, 1, 3)]["fact_day_rows"] == 4


def test_time_bounded_session_stops(spark, scratch):
    inbox = f"{scratch}/inbox"
    w = Warehouse(f"{scratch}/wh")
    write_messages(spark, inbox, [("a", payload("1", "Open", "2024-06-01T00:00:00+00:00"))])
    start = time.monotonic()
    landing.land_messages(tables.read_messages_stream(spark, inbox), w.stream_staging,
                          f"{w.checkpoints}/landing", available_now=False, timeout_seconds=12)
    assert time.monotonic() - start < 60
    assert not [q for q in spark.streams.active]
    assert [r.unique_key for r in landing.read_stream_staging(spark, w.stream_staging).collect()] == ["1"]


def test_backfill_day_report_query(spark, data_root):
    from requestmart import queries

    data_dir = f"{data_root}/sf0.001"
    rows = queries.backfill_day_report(spark, data_dir).collect()
    assert len(rows) == (queries.LAST_DAY - queries.FIRST_DAY).days + 1
    assert {r.status for r in rows} <= {"merged", "empty", "rejected"}
    gates = {r.day: r for r in queries.staging_gate_by_day(spark, data_dir).collect()}
    for r in rows:
        gate = gates[r.day]
        if not gate.is_non_empty:
            assert r.status == "empty" and r.extracted_rows == 0
        elif gate.passed:
            assert r.status == "merged" and r.warehouse_passed is not None
            assert r.staging_total_rows == gate.total_rows == r.extracted_rows
        else:
            assert r.status == "rejected" and r.reason.startswith("staging gate failed")
