"""Every gate check with a passing and a failing input."""

from datetime import date

import pytest

from requestmart.operators.quality import key_profile, validate_staging, validate_warehouse
from test_merge import fact_rows
from test_storage import source_rows

DAY = date(2024, 1, 1)


def staged(spark, keys):
    return source_rows(spark, [(k, "2024-01-01T10:00:00.000", None, None) for k in keys])


@pytest.mark.parametrize("keys,expected,failing", [
    (["1", "2"], 2, set()),
    ([], 0, {"is_non_empty"}),
    (["1", "2"], 3, {"count_matches"}),
    (["1", "1"], 2, {"keys_unique"}),
    (["1", None], 2, {"no_null_keys", "keys_unique"}),
    (["", " "], 2, set()),
])
def test_staging_gate(spark, keys, expected, failing):
    row = validate_staging(staged(spark, keys), expected).first().asDict()
    checks = {"is_non_empty", "count_matches", "no_null_keys", "keys_unique"}
    assert {c for c in checks if not row[c]} == failing
    assert row["passed"] == (not failing)
    assert row["total_rows"] == len(keys) and row["expected_rows"] == expected


def day_fact(spark, rows):
    """rows: (key, partition day or None, has creation time)."""
    from datetime import datetime

    from requestmart.sources.warehouse import conform_fact

    data = [(k, d, datetime(2024, 1, 1, 12) if created else None) for k, d, created in rows]
    df = spark.createDataFrame(data, "unique_key string, source_partition_date date, created_at timestamp_ntz")
    return conform_fact(df)


WAREHOUSE_CASES = [
    (["1", "2"], [("1", DAY, True), ("2", DAY, True)], set()),
    (["1", "2"], [("8", DAY, True), ("9", DAY, True)], set()),
    ([], [], {"has_keys"}),
    (["1", "2"], [("1", DAY, True), ("2", DAY, True), ("3", DAY, True)], {"day_count_matches"}),
    (["1", "2"], [("1", DAY, True), ("2", DAY, True), ("5", None, True), ("5", None, True)], {"fact_keys_unique"}),
    (["1", "2"], [("1", DAY, True), ("2", DAY, True), (None, None, True)], {"no_null_keys", "fact_keys_unique"}),
    (["1", "2"], [("1", DAY, True), ("2", DAY, True), ("6", None, False)], {"no_null_created_at"}),
]


@pytest.mark.parametrize("staging_keys,fact,failing", WAREHOUSE_CASES)
def test_warehouse_gate(spark, staging_keys, fact, failing):
    row = validate_warehouse(staged(spark, staging_keys), day_fact(spark, fact), DAY).first().asDict()
    checks = {"has_keys", "day_count_matches", "fact_keys_unique", "no_null_keys", "no_null_created_at"}
    assert {c for c in checks if not row[c]} == failing
    assert row["passed"] == (not failing)


def test_key_profile_counts_exact_text(spark):
    df = fact_rows(spark, [("a", "x", 1, 1), ("A", "x", 1, 1), ("a ", "x", 1, None), ("", "x", 1, 1),
                           ("a", "y", 1, 1), (None, "x", 1, 1)])
    assert tuple(key_profile(df).first()) == (6, 4, 1, 1)
