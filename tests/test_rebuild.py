"""Jobs that put the fact right: they may be stopped anywhere, and running them again changes nothing."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.operators.conform import typed_projection
from requestmart.operators.dedup import latest_per_key
from requestmart.plans import batch, rebuild
from requestmart.plans.merges import merge_stream
from requestmart.sources import tables
from requestmart.sources.warehouse import Warehouse, ensure_fact_table, ensure_stream_staging, read_fact
from requestmart.streaming import landing, latest
from test_jobs import payload, write_messages
from test_merge import fact_rows

UTC = timezone.utc
X, L = datetime(2024, 7, 2, 5, tzinfo=UTC), datetime(2024, 7, 2, 6, tzinfo=UTC)


def upstream(spark, rows):
    """rows: (key, created day of January or text, closed or not)"""
    data = [(k, f"2024-01-0{d}T05:00:00.000" if isinstance(d, int) else d, "2024-06-01T00:00:00.000" if c else None) for k, d, c in rows]
    df = spark.createDataFrame(data, "unique_key string, created_date string, closed_date string")
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in S.SOURCE_SCHEMA))


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture()
def missed(spark):
    """Closures on days 1, 2 and 4; day 2 would fail its gate, and request 5 has moved from day 1 to day 4."""
    source = upstream(spark, [("1", 1, True), ("5", 1, True), ("2", 2, True), ("2", 2, True), ("3", 3, False), ("4", 4, True), ("5", 4, True), ("6", 4, False)])
    fact = fact_rows(spark, [("1", "Open", 1, 1), ("1", "Open", 1, 1), ("2", "Open", 1, 2), ("3", "Open", 1, 3), ("4", "Open", 1, 4), ("5", "Open", 1, 1), ("9", "Open", 1, 1)])
    return source, fact


def refreshed_by_hand(spark, w, source, fact):
    for day in (1, 2, 4):
        try:
            batch.run_daily_batch(spark, source, w, date(2024, 1, day), X, L, existing_fact=fact)
        except batch.BatchStopped:
            pass
    return rows_of(read_fact(spark, w.fact))


def test_refresh_equals_daily_runs_and_survives_stops(spark, scratch, missed, monkeypatch):
    source, fact = missed
    want = refreshed_by_hand(spark, Warehouse(f"{scratch}/by_hand"), source, fact)
    w = Warehouse(f"{scratch}/whole")
    report = rebuild.refresh_missed_days(spark, source, w, X, L, existing_fact=fact)
    assert [(d.day.day, d.status) for d in report.days] == [(1, "merged"), (2, "rejected"), (4, "merged")]
    assert "keys_unique" in report.days[1].reason
    assert rows_of(read_fact(spark, w.fact)) == want
    for module, name in ((rebuild, "run_days"), (batch, "persist_upsert"), (batch, "save_report")):
        w = Warehouse(f"{scratch}/{name}")
        with monkeypatch.context() as m:
            m.setattr(module, name, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                rebuild.refresh_missed_days(spark, source, w, X, L, existing_fact=fact)
        # The stored instants count, not those of the second start.
        rebuild.refresh_missed_days(spark, source, w, L, L)
        assert rows_of(read_fact(spark, w.fact)) == want, name


def test_refresh_without_missed_closures(spark, scratch, missed):
    source, fact = missed
    w = Warehouse(scratch)
    assert rebuild.refresh_missed_days(spark, source.where("closed_date is null"), w, X, L, existing_fact=fact).days == []
    assert rows_of(read_fact(spark, w.fact)) == rows_of(fact)


def test_repair_restores_the_grain_once(spark, scratch):
    w = Warehouse(scratch)
    ensure_fact_table(spark, w.fact, fact_rows(spark, [
        ("1", "Old", 1, 2), ("1", "New", 2, 1), ("1", "New", 2, 1), ("2", "Newest", 3, None), ("2", "Old", 1, 5), ("3", "Lost", 1, None), ("3", "Lost", 1, None),
        ("4", "Lost", 3, None), ("4", "Kept", 1, 1), (None, "No key", 1, 1)]))
    source = upstream(spark, [("2", 4, False), ("2", 3, False), ("3", "unreadable", False), ("1", 9, False)])
    for _ in range(2):
        rebuild.repair_fact(spark, w, source, L)
        found = rows_of(read_fact(spark, w.fact), "unique_key", "status", F.dayofmonth("created_at"))
        assert found == [("1", "New", 1), ("2", "Newest", 3), ("4", "Kept", 1)]
        quarantined = rows_of(rebuild.read_fact_quarantine(spark, w), "unique_key", "status")
        assert quarantined == sorted([("3", "Lost"), ("3", "Lost"), ("4", "Lost"), (None, "No key")], key=repr)


def test_rebuild_ignores_the_old_fact_and_prefers_batch_in_ties(spark, scratch):
    w = Warehouse(scratch)
    ensure_fact_table(spark, w.fact, fact_rows(spark, [("old", "Open", 1, 1)]))
    source = upstream(spark, [("1", 1, True), ("2", 1, True), (None, 1, True), ("x", "unreadable", True)])
    rebuild.land_all_days(source, w, "sr7k-q2vd", batch.fixed_instant(X))
    lake = rebuild.read_lake(spark, w.lake).select(*S.RAW_COLUMNS)
    newer = lake.where("unique_key = '2'").withColumns({"status": F.lit("Reopened"), "etl_extracted_at_utc": F.lit("2024-07-03T00:00:00+00:00")})
    ensure_stream_staging(spark, w.stream_staging, lake.unionByName(newer))
    for _ in range(2):
        rebuild.rebuild_fact(spark, w, L)
        assert rows_of(read_fact(spark, w.fact), "unique_key", "status", "ingestion_source") == [("1", None, "batch"), ("2", "Reopened", "streaming")]


def test_latest_versions_over_sessions_equal_the_whole_history(spark, scratch, monkeypatch):
    w, inbox = Warehouse(f"{scratch}/wh"), f"{scratch}/inbox"
    staged = spark.createDataFrame([("9", "Open", "2024-05-01T00:00:00+00:00"), ("1", "Open", "2024-05-01T00:00:00+00:00"), (None, "x", None)],
                                   "unique_key string, status string, etl_extracted_at_utc string")
    staged = staged.select(*(F.col(c) if c in staged.columns else F.lit(None).cast("string").alias(c) for c in S.RAW_COLUMNS))
    arrivals = [[("a", payload("1", "Closed", "2024-06-05T00:00:00+00:00")), ("b", b"{bad")],
                [("c", payload("1", "Assigned", "2024-06-02T00:00:00+00:00")), ("d", payload("2", "Open", "2024-06-02T00:00:00+00:00"))],
                [("a", payload("1", "Closed", "2024-06-05T00:00:00+00:00")), ("e", payload("2", "Closed", "2024-06-03T00:00:00+00:00")), ("f", b"{}")], []]
    session = lambda: latest.keep_latest_versions(spark, tables.read_messages_stream(spark, inbox), w, received_at=L, earlier_staging=staged)
    for number, messages in enumerate(arrivals):
        if messages:
            write_messages(spark, inbox, messages)
        if number == 1:  # stopped after landing: the table stays, and the next session takes up what landed
            with monkeypatch.context() as m:
                m.setattr(latest, "latest_per_key", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    session()
            assert latest.read_latest_versions(spark, w.latest_versions)[1] == 0
            continue
        table = session()
    history = landing.read_landed(spark, w.stream_staging).unionByName(staged)
    assert rows_of(table) == rows_of(latest_per_key(typed_projection(history)))
    assert rows_of(table, "unique_key", "status") == [("1", "Closed"), ("2", "Closed"), ("9", "Open")]
    assert [r.message_id for r in landing.read_landed(spark, w.stream_staging, decodable=False).collect()] == ["b"]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "stg_stream" not in plan


def test_merge_reads_its_staging_once(spark, scratch):
    ensure_stream_staging(spark, scratch, spark.createDataFrame([], S.RAW_SCHEMA))
    merged = merge_stream(fact_rows(spark, [("1", "Open", 1, 1)]), landing.read_stream_staging(spark, scratch), L)
    # What the joins read is the stored source, not the staging table.
    assert "parquet" not in merged._jdf.queryExecution().executedPlan().toString().lower()
