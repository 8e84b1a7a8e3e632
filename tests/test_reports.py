"""Reports on hand-made rows, with results worked out by hand or by a plain version."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from requestmart.plans import reports

FACT = "unique_key string, agency string, created_at timestamp_ntz, closed_at timestamp_ntz"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_days_to_rerun(spark):
    fact = spark.createDataFrame([("1", None), ("1", None), ("2", None), ("3", datetime(2024, 1, 2)), ("4", None), (None, None)],
                                 "unique_key string, closed_at timestamp_ntz")
    closed = "2024-02-01T00:00:00.000"
    source = spark.createDataFrame([
        ("1", "2024-01-01T05:00:00.000", closed), ("2", "2024-01-01T06:00:00.000", None),
        ("1", "2024-01-02T05:00:00.000", closed), ("1", "2024-01-02T05:00:00.000", closed),  # repeated: fails the gate
        ("3", "2024-01-03T05:00:00.000", closed), ("4", "unreadable", closed), (None, "2024-01-04T05:00:00.000", closed),
    ], "unique_key string, created_date string, closed_date string")
    assert rows(reports.days_to_rerun(fact, source)) == [(date(2024, 1, 1), 1, True), (date(2024, 1, 2), 1, False)]


def test_open_backlog_age_buckets(spark):
    t = datetime(2024, 6, 1)
    ages = {"0-7": timedelta(days=8) - timedelta(seconds=1), "8-30": timedelta(days=8), "31-90": timedelta(days=90, hours=23), "91+": timedelta(days=91)}
    view = spark.createDataFrame(
        [(band, "A", t - age, None) for band, age in ages.items()]
        + [("later closed", "A", t, t + timedelta(hours=1)), ("closed", "A", t - timedelta(days=1), t), ("new", "A", t + timedelta(seconds=1), None),
           ("none", None, t, None)], FACT)
    assert rows(reports.open_backlog_age_buckets(view, t)) == sorted(
        [("A", "0-7", 2), ("A", "8-30", 1), ("A", "31-90", 1), ("A", "91+", 1), (None, "0-7", 1)], key=repr)


def test_ages_don_t_depend_on_the_session_zone(spark):
    # 7 days and 23.5 hours, over the night in which New York's clocks skip an hour.
    t = datetime(2024, 3, 15, 23, 30)
    view = spark.createDataFrame([("1", "A", datetime(2024, 3, 8), None)], FACT)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert rows(reports.open_backlog_age_buckets(view, t)) == [("A", "0-7", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_request_status_history(spark):
    at = lambda hour: datetime(2024, 1, 1, hour)
    staged = spark.createDataFrame([
        ("1", None, at(1)), ("1", None, at(2)), ("1", "Open", at(3)), ("1", "Closed", at(4)), ("1", "Closed", at(4)), ("1", "Assigned", at(4)),
        ("1", "Open", at(5)), ("2", "Open", at(1)), ("2", "Open", None), (None, "Open", at(1)),
    ], "unique_key string, status string, etl_extracted_at timestamp")
    found = reports.request_status_history(staged.repartition(5))
    assert rows(found.select("unique_key", "status", F.hour("valid_from"), F.hour("valid_to"), "versions")) == sorted([
        ("1", None, 1, 3, 2), ("1", "Open", 3, 4, 1), ("1", "Closed", 4, 5, 1), ("1", "Open", 5, None, 1), ("2", "Open", 1, None, 1)], key=repr)


def test_agency_time_to_resolve_equals_a_plain_product(spark):
    rng, t = random.Random(3), datetime(2024, 7, 1)
    data = []
    for i in range(400):
        created = t - timedelta(hours=rng.randrange(60))
        closed = created + timedelta(hours=rng.randrange(40)) if rng.random() < 0.8 else None
        data.append((str(i), rng.choice(["A", "B", None]), created, closed))
    data += [("x", "A", t + timedelta(hours=1), None), ("y", "A", t, t - timedelta(hours=1)), ("z", "A", None, None), ("o", "only open", t, None)]
    expected = []
    for agency in ("A", "B", None, "only open"):
        mine = [(c, d) for _, a, c, d in data if a == agency and c and c <= t and (d is None or d >= c)]
        spans = [(int(((d if d and d <= t else t) - c).total_seconds()) // 3600, bool(d and d <= t)) for c, d in mine]
        left, marks = 1.0, {}
        for h in sorted({h for h, _ in spans}):
            left *= 1 - sum(done for g, done in spans if g == h) / sum(g >= h for g, _ in spans)
            for share in (0.5, 0.25, 0.1):
                if round(left, 9) <= share:
                    marks.setdefault(share, h)
        expected.append((agency, len(spans), sum(done for _, done in spans), *(marks.get(s) for s in (0.5, 0.25, 0.1))))
    assert rows(reports.agency_time_to_resolve(spark.createDataFrame(data, FACT), t)) == sorted(expected, key=repr)


def test_reconcile_fact_with_source(spark):
    columns = "unique_key string, status string, latitude double"
    fact = spark.createDataFrame([("1", "Open", 1.0), ("2", "Open", None), ("3", "Open", 1.0), ("5", None, None)], columns)
    source = spark.createDataFrame([("1", "Open", 1.0000001), ("2", "open", 2.0), ("4", "Open", 1.0), ("5", None, None)], columns)
    assert rows(reports.reconcile_fact_with_source(fact, source, ["status", "latitude"])) == [
        ("2", "differs", ["status", "latitude"]), ("3", "missing_in_source", None), ("4", "missing_in_fact", None)]
