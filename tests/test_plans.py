"""Physical plans: filters reach the scan, no Python runs, small sides are broadcast."""

import contextlib
import io

from requestmart import queries
from requestmart.operators.upsert import upsert


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_no_python_evaluation_anywhere(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for name in ("typed_projection", "latest_per_key", "merge_stream_feed", "agency_resolution", "join_calendar",
                 "decode_request_messages", "staging_gate_by_day", "closures_missed_by_batch"):
        text = plan(getattr(queries, name)(spark, data_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_day_window_pushes_prefix_into_scan(spark, data_root):
    text = plan(queries.day_window_scan(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(created_date,2024-03-01)" in text


def test_upsert_broadcasts_small_source(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    merged = upsert(queries.fact(spark, data_dir), queries.stream_source(spark, data_dir))
    text = plan(merged)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_dedup_combines_before_shuffle(spark, data_root):
    text = plan(queries.latest_per_key(spark, f"{data_root}/sf0.001"))
    assert "partial_max" in text


def test_reports_read_only_needed_columns(spark, data_root):
    text = plan(queries.status_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<created_at:timestamp_ntz,status:string>" in text


def test_merge_reads_only_touched_days(spark, scratch):
    from datetime import date

    from requestmart.sources.warehouse import _day_filter, ensure_fact_table, read_stored_fact
    from test_merge import fact_rows

    path = f"{scratch}/fact"
    ensure_fact_table(spark, path, fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 2)]))
    text = plan(read_stored_fact(spark, path).where(_day_filter([date(2024, 1, 2), None])))
    assert "PartitionFilters: [" in text and "created_day" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_keyset_page_is_a_filter_and_bounded_top_n(spark, data_root):
    from requestmart.operators.paging import page_after

    day = queries.day_window_scan(spark, f"{data_root}/sf0.001")
    last = day.limit(1).collect()[0]
    text = plan(page_after(day, last, 10))
    assert "TakeOrderedAndProject(limit=11" in text
    assert "Join" not in text.split("== Physical Plan ==")[1]
