from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from requestmart.functions import parsing
from requestmart.functions.parsing import parse_day, parse_instant, parse_number, parse_wallclock
from requestmart.functions.timecalc import hour_boundaries, iso_utc_text

WALLCLOCK_CASES = [
    ("2024-01-01T10:59:00.000", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-01 10:59:00", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-01T10:59:00", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-16", datetime(2024, 1, 16)),
    ("2024-01-01T10:59:00.123456789", datetime(2024, 1, 1, 10, 59, 0, 123456)),
    ("2024-01-01T10:59:00+05:00", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-01T10:59:00Z", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-01T10:59:00-03", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-01T10:59:00+0530", datetime(2024, 1, 1, 10, 59)),
    ("2024-01-01T10:59:00+5", None),
    ("1900-01-01T00:00:00.000", datetime(1900, 1, 1)),
    ("2024-02-29T02:31:11.000", datetime(2024, 2, 29, 2, 31, 11)),
    ("2024-02-30T00:00:00.000", None),
    ("2023-02-29", None),
    ("2024-01-01T24:00:00", None),
    ("not-a-date", None),
    ("", None),
    (" 2024-01-01", None),
    ("2024-01-01\n", None),
    ("2024", None),
    ("2024-01", None),
    ("epoch", None),
    ("2024-01-01T10:59", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", WALLCLOCK_CASES)
def test_wallclock(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_wallclock(F.col("s"))).first()[0] == expected


INSTANT_CASES = [
    ("2024-05-01T17:18:24.039271+00:00", datetime(2024, 5, 1, 17, 18, 24, 39271)),
    ("2024-05-01T17:18:24+05:30", datetime(2024, 5, 1, 11, 48, 24)),
    ("2024-05-01T17:18:24Z", datetime(2024, 5, 1, 17, 18, 24)),
    ("2024-05-01T17:18:24", datetime(2024, 5, 1, 17, 18, 24)),
    ("2024-05-01 17:18:24-0100", datetime(2024, 5, 1, 18, 18, 24)),
    ("2024-05-01T17:18:24+05", datetime(2024, 5, 1, 12, 18, 24)),
    ("2024-05-01", datetime(2024, 5, 1)),
    ("2024-02-30T00:00:00+00:00", None),
    ("yesterday", None),
    ("", None),
]


@pytest.mark.parametrize("text,expected_utc", INSTANT_CASES)
def test_instant_is_zone_independent(spark, text, expected_utc):
    df = spark.createDataFrame([(text,)], "s string")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(F.unix_micros(parse_instant(F.col("s")))).first()[0]
        want = None if expected_utc is None else int(expected_utc.replace(tzinfo=timezone.utc).timestamp() * 1e6)
        assert got == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_in_usual_form_is_not_rewritten(spark, monkeypatch):
    for name in ("wallclock_text", "instant_text"):
        monkeypatch.setattr(parsing, name, lambda text: F.when(text.isNotNull(), F.raise_error(F.lit("rewritten"))))
    wall = spark.createDataFrame([("2024-01-01T10:59:00.000",), ("2024-01-01 10:59:00",), ("2024-01-16",), (None,)], "s string")
    assert [r[0] for r in wall.select(parse_wallclock(F.col("s"))).collect()] == [
        datetime(2024, 1, 1, 10, 59), datetime(2024, 1, 1, 10, 59), datetime(2024, 1, 16), None]
    instant = spark.createDataFrame([("2024-05-01T17:18:24.039271+00:00",)], "s string")
    assert instant.select(F.unix_micros(parse_instant(F.col("s")))).first()[0] == 1714583904039271


NUMBER_CASES = [
    ("40.50002047", 40.50002047), ("-73.75", -73.75), ("0", 0.0), ("+1.5e3", 1500.0), (".5", 0.5),
    ("1.", 1.0), ("n/a", None), ("", None), ("1.5d", None), ("NaN", None), ("Infinity", None),
    ("1e999", None), (" 1", None), (None, None),
]


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_number(F.col("s"))).first()[0] == expected


def test_day(spark):
    df = spark.createDataFrame([("2024-01-09",), ("2024-02-30",), ("2024-1-9",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_day(F.col("s"))).collect()]
    assert [str(g) if g else None for g in got] == ["2024-01-09", None, None, None, None]


HOUR_CASES = [
    ("2024-01-01 10:59:00", "2024-01-01 11:01:00", 1),
    ("2024-01-01 10:00:00", "2024-01-01 10:59:59", 0),
    ("2024-01-01 23:30:00", "2024-01-03 00:10:00", 25),
    ("2024-01-01 11:01:00", "2024-01-01 10:59:00", -1),
    ("2024-03-10 01:30:00", "2024-03-10 02:30:00", 1),
    ("2024-01-01 10:00:00", None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hour_boundaries(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(HOUR_CASES, "a string, b string, h long")
        got = rows.select(
            hour_boundaries(F.col("b").cast("timestamp_ntz"), F.col("a").cast("timestamp_ntz")).alias("x"), "h"
        ).collect()
        assert [r.x for r in got] == [r.h for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_iso_utc_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1714583904039271,)], "m long")
        got = df.select(iso_utc_text(F.timestamp_micros("m"))).first()[0]
        assert got == "2024-05-01T17:18:24.039271+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
