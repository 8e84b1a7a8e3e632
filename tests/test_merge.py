"""Dedup, upsert and merge counts: hand cases and properties."""

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.operators.dedup import latest_of_few_repeated, latest_per_key
from requestmart.operators.upsert import merge_counts, stale_overwrites, upsert
from requestmart.sources.warehouse import conform_fact


def fact_rows(spark, rows):
    """rows: (key, status, version hour or None, created day or None)."""
    data = []
    for key, status, version, day in rows:
        data.append({
            "unique_key": key,
            "status": status,
            "etl_extracted_at": None if version is None else datetime(2024, 1, 1, version, tzinfo=timezone.utc),
            "created_at": None if day is None else datetime(2024, 1, day, 12),
        })
    df = spark.createDataFrame(
        data, "unique_key string, status string, etl_extracted_at timestamp, created_at timestamp_ntz"
    )
    return conform_fact(df)


def as_set(df, cols=("unique_key", "status")):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_dedup_and_upsert_hand_cases(spark):
    target = fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 1), ("3", "Closed", 5, 1), ("4", "Closed", 1, 1)])
    source = fact_rows(spark, [
        ("2", "Pending", 2, 1), ("2", "Closed", 3, 1),
        ("3", "Open", 2, 1),
        ("4", None, 2, 1),
        ("5", "Open", None, 1), ("5", "Closed", 1, 1),
        ("6", "Closed", 1, 1), ("6", "Open", 1, 1),
        ("", "Open", 1, 1),
        (None, "Open", 1, 1),
    ])
    latest = latest_per_key(source)
    assert as_set(latest) == sorted(
        [("", "Open"), ("2", "Closed"), ("3", "Open"), ("4", None), ("5", "Closed"), ("6", "Open")], key=repr
    )
    expected = sorted([("1", "Open"), ("2", "Closed"), ("3", "Open"), ("4", None), ("5", "Closed"),
                       ("6", "Open"), ("", "Open")], key=repr)
    for broadcast in (True, False):
        merged = upsert(target, latest, broadcast_source=broadcast)
        assert as_set(merged) == expected
    counts = merge_counts(target, latest).first()
    assert (counts.updated_rows, counts.inserted_rows, counts.affected_rows) == (3, 3, 6)


def test_duplicate_target_key_gives_two_identical_rows(spark):
    target = fact_rows(spark, [("1", "Open", 1, 1), ("1", "Open", 1, 1), ("9", "Open", 1, 1)])
    source = fact_rows(spark, [("1", "Closed", 2, 1)])
    for broadcast in (True, False):
        merged = upsert(target, source, broadcast_source=broadcast)
        assert as_set(merged) == [("1", "Closed"), ("1", "Closed"), ("9", "Open")]
    assert merge_counts(target, source).first().updated_rows == 2


def test_only_if_newer_keeps_newer_target(spark):
    target = fact_rows(spark, [("1", "Closed", 5, 1), ("2", "Open", None, 1), ("3", "Open", 1, 1)])
    source = fact_rows(spark, [("1", "Open", 2, 1), ("2", "Closed", 1, 1), ("3", "Closed", None, 1), ("4", "New", 1, 1)])
    for broadcast in (True, False):
        merged = upsert(target, source, only_if_newer=True, broadcast_source=broadcast)
        assert as_set(merged) == [("1", "Closed"), ("2", "Closed"), ("3", "Open"), ("4", "New")]
        again = upsert(merged, source, only_if_newer=True, broadcast_source=broadcast)
        assert as_set(again) == as_set(merged)
    stale = stale_overwrites(target, source).collect()
    assert [(r.unique_key, r.fact_status, r.staged_status) for r in stale] == [("1", "Closed", "Open")]


def test_tie_break_ignores_input_order(spark):
    rows = [("7", s, 1, 1) for s in ("Assigned", "Closed", "Open", None, "Pending")]
    for perm in (rows, list(reversed(rows))):
        df = fact_rows(spark, perm).repartition(3)
        assert as_set(latest_per_key(df)) == [("7", "Pending")]


keys = st.sampled_from(["a", "b", "c", "d", "", " "])
row = st.tuples(keys, st.sampled_from(["Open", "Closed", None]), st.one_of(st.none(), st.integers(0, 5)),
                st.integers(1, 3))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=6), source=st.lists(row, max_size=8))
def test_upsert_laws(spark, target, source):
    t = fact_rows(spark, target)
    s = stamp = latest_per_key(fact_rows(spark, source))
    merged = upsert(t, s, broadcast_source=True)
    shuffled = upsert(t.repartition(2), s.repartition(3), broadcast_source=False)
    assert as_set(merged, S.FACT_COLUMNS) == as_set(shuffled, S.FACT_COLUMNS)
    # Keys are the union of both inputs' non-NULL keys; merging again changes nothing.
    want_keys = {k for k, *_ in target} | {k for k, *_ in source}
    assert {r[0] for r in merged.select("unique_key").collect()} == want_keys
    assert as_set(upsert(merged, stamp, broadcast_source=True), S.FACT_COLUMNS) == as_set(merged, S.FACT_COLUMNS)
    # Source keys end unique unless the target already repeated them.
    counts = {}
    for r in merged.select("unique_key").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    for k, n in counts.items():
        assert n == max(1, sum(1 for tk, *_ in target if tk == k))


@pytest.mark.parametrize("broadcast", [True, False, None])
def test_few_repeated_keys_give_the_latest_rows(spark, broadcast):
    rows = fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 1), ("2", "Closed", 2, 1), ("3", None, None, None),
                             (None, "Open", 1, 1), ("4", "Open", 3, 1), ("4", "Closed", 1, 2)])
    assert as_set(latest_of_few_repeated(rows, broadcast_repeated=broadcast)) == as_set(latest_per_key(rows))
    latest = latest_of_few_repeated(rows, order_first=("created_at",), broadcast_repeated=broadcast)
    assert as_set(latest) == as_set(latest_per_key(rows, order_first=("created_at",)))


def test_unrepeated_keys_are_not_shuffled(spark):
    rows = fact_rows(spark, [("1", "Open", 1, 1), ("2", "Open", 1, 1)])
    assert "Exchange" not in latest_of_few_repeated(rows)._jdf.queryExecution().executedPlan().toString()
