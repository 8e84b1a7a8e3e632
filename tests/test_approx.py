"""Sketch-based reports stay within their stated error bounds."""

from collections import Counter

from pyspark.sql import functions as F

from requestmart import queries
from requestmart.plans import reports


def test_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    view = queries.view(spark, data_dir)
    got = {r.agency: r for r in reports.resolution_hours_quantiles(view).collect()}
    hours = {}
    for r in view.where(F.col("resolution_hours").isNotNull()).select("agency", "resolution_hours").collect():
        hours.setdefault(r.agency, []).append(r.resolution_hours)
    assert set(got) == set(hours)
    for agency, values in hours.items():
        values.sort()
        n = len(values)
        assert got[agency].with_duration == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            v = got[agency][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_keys_within_five_percent(spark, data_root):
    fact = queries.fact(spark, f"{data_root}/odd")
    got = reports.approx_distinct_keys_by_day(fact).collect()
    exact = {r[0]: (r[1], r[2]) for r in fact.groupBy("source_partition_date").agg(
        F.count(F.lit(1)), F.countDistinct("unique_key")).collect()}
    for r in got:
        total, distinct = exact[r.source_partition_date]
        assert r.total_rows == total
        assert abs(r.approx_distinct_keys - distinct) <= 0.05 * distinct
        assert r.approx_distinct_keys <= total


def test_heavy_hitters(spark, data_root):
    source = queries.source(spark, f"{data_root}/odd")
    counts = Counter(r.complaint_type for r in source.select("complaint_type").collect() if r.complaint_type is not None)
    n = sum(counts.values())
    for share in (0.05, 0.02, 0.002):
        got = {r.complaint_type: r.approx_count for r in reports.approx_top_complaint_types(source, share).collect()}
        for t, c in counts.items():
            if c >= share * n:
                assert t in got
            if c < (share - 0.005) * n:
                assert t not in got
        for t, c in got.items():
            assert abs(c - counts[t]) <= 0.005 * n
