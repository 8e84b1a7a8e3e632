"""Dashboard reports over the reporting view and the fact.

Every report is a grouped aggregate; Spark computes partial aggregates in each
task before the shuffle, so a dominant agency or complaint type costs one
row per task, not a hot reducer. Groups compare as exact text, NULL being its
own group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestmart.functions.parsing import parse_wallclock
from requestmart.functions.timecalc import hour_boundaries, micros_of_day, utc_date
from requestmart.operators.conform import created_day
from requestmart.operators.messages import with_decode_flag

# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Items the heavy-hitter sketch tracks per task; its count error is a few
# parts in this many of the total.
HEAVY_HITTER_TRACKED = 10_000


def resolution_stats(view: DataFrame, by: list[str]) -> DataFrame:
    """Requests, requests with a duration and whole-hour statistics per group."""
    h = F.col("resolution_hours")
    with_duration = F.count(h)
    total = F.sum(h)
    return view.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        with_duration.cast("long").alias("with_duration"),
        total.cast("long").alias("sum_hours"),
        F.round(total.cast("double") / F.nullif(with_duration, F.lit(0)), 6).alias("mean_hours"),
        F.min(h).cast("long").alias("min_hours"),
        F.max(h).cast("long").alias("max_hours"),
    )


def agency_resolution(view: DataFrame) -> DataFrame:
    return resolution_stats(view, ["agency"])


def complaint_type_resolution(view: DataFrame) -> DataFrame:
    return resolution_stats(view, ["complaint_type"])


def agency_monthly_resolution(view: DataFrame) -> DataFrame:
    month = F.date_format(F.col("source_partition_date"), "yyyyMM").alias("month")
    return resolution_stats(view.withColumn("month", month), ["agency", "month"])


def top_complaint_types(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent complaint types, ties broken by name (NULL last)."""
    order = [F.col("requests").desc(), F.col("complaint_type").asc_nulls_last()]
    counts = view.groupBy("complaint_type").agg(F.count(F.lit(1)).cast("long").alias("requests"))
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one task is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "complaint_type", "requests")


def borough_complaint_counts(view: DataFrame) -> DataFrame:
    return view.groupBy("borough", "complaint_type").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count("closed_at").cast("long").alias("requests_closed"),
    )


def open_backlog_by_agency(view: DataFrame) -> DataFrame:
    """Open rows (no closure time, whatever the status says) per agency."""
    open_rows = view.where(F.col("closed_at").isNull())
    return open_rows.groupBy("agency").agg(
        F.count(F.lit(1)).cast("long").alias("open_requests"),
        F.min("created_at").alias("oldest_created_at"),
        F.count_if(F.col("status") == F.lit("Closed")).cast("long").alias("open_with_closed_status"),
    )


def negative_resolution_requests(view: DataFrame) -> DataFrame:
    return view.where(F.col("resolution_hours") < 0).select(
        "unique_key", "agency", "complaint_type", "created_at", "closed_at", "resolution_hours"
    )


def daily_volume(view: DataFrame) -> DataFrame:
    return view.groupBy("source_partition_date").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count("closed_at").cast("long").alias("closed"),
    )


def status_counts(view: DataFrame) -> DataFrame:
    return view.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("requests"))


def count_by_ingestion_source(fact: DataFrame) -> DataFrame:
    return fact.groupBy("ingestion_source").agg(F.count(F.lit(1)).cast("long").alias("total_rows"))


def ingestion_source_by_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("source_partition_date", "ingestion_source").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows")
    )


def requests_by(joined: DataFrame, column: str) -> DataFrame:
    """View rows per calendar attribute; rows without a calendar day form the NULL group."""
    return joined.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("requests"))


def weekday_vs_weekend(joined: DataFrame) -> DataFrame:
    return requests_by(joined, "dt_is_weekend")


def volume_by_month(joined: DataFrame) -> DataFrame:
    return requests_by(joined, "dt_year_month")


def volume_by_iso_week(joined: DataFrame) -> DataFrame:
    return requests_by(joined, "dt_iso_weeknumber")


def resolution_hours_quantiles(view: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per agency.

    The quantile sketch merges across tasks, so a dominant agency is never
    sorted in one place; ranks are within ``1 / QUANTILE_ACCURACY`` of exact.
    """
    h = F.col("resolution_hours")
    q = F.percentile_approx(h, [0.5, 0.9], QUANTILE_ACCURACY)
    stats = view.where(h.isNotNull()).groupBy("agency").agg(
        F.count(F.lit(1)).cast("long").alias("with_duration"), q.alias("q")
    )
    return stats.select(
        "agency", "with_duration",
        F.col("q")[0].cast("long").alias("p50_hours"),
        F.col("q")[1].cast("long").alias("p90_hours"),
    )


def approx_distinct_keys_by_day(fact: DataFrame, key: str = "unique_key") -> DataFrame:
    """Exact rows and estimated distinct keys per partition day.

    The estimate is capped by the non-NULL key count, which it can never
    truly exceed.
    """
    k = F.col(key)
    return fact.groupBy("source_partition_date").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.least(F.approx_count_distinct(k, DISTINCT_RSD), F.count(k)).cast("long").alias("approx_distinct_keys"),
    )


def approx_top_complaint_types(source: DataFrame, share: float = 0.05,
                               tracked: int = HEAVY_HITTER_TRACKED) -> DataFrame:
    """Complaint types holding at least ``share`` of all non-NULL types.

    A mergeable frequent-items sketch keeps ``tracked`` counters per task;
    its count error is a small fraction of the total (about 3.5 / tracked).
    Types are reported when their estimate reaches ``share`` less half the
    0.5-point tolerance (or half of a smaller share), so every true heavy hitter is kept and no type below
    the tolerance band is. A ``share`` so small that the candidates don't fit
    the sketch is refused; more ``tracked`` counters allow for smaller ones.
    """
    margin = min(0.0025, share / 2)
    error = 4.0 / tracked
    if share - margin - error <= 0 or 1.0 / (share - margin - error) >= tracked:
        raise ValueError(f"{tracked} counters can't tell types with a share of {share} apart")
    k = int(1.0 / (share - margin - error)) + 1
    sketch = source.agg(
        F.count("complaint_type").alias("n"),
        F.call_function("approx_top_k", F.col("complaint_type"), F.lit(k), F.lit(tracked)).alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("item"))
    return items.where(
        F.col("item.item").isNotNull() & (F.col("item.count") >= F.col("n") * (share - margin))
    ).select(F.col("item.item").alias("complaint_type"), F.col("item.count").cast("long").alias("approx_count"))


def closures_missed_by_batch(fact: DataFrame, source: DataFrame, key: str = "unique_key") -> DataFrame:
    """Open fact rows whose request upstream already reports as closed.

    Upstream closures are reduced to the latest per key first (map-side
    combined), so the join sees at most one upstream row per key.
    """
    closed = parse_wallclock(F.col("closed_date"))
    upstream = (
        source.select(F.col(key), closed.alias("c"))
        .where(F.col("c").isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("c").alias("upstream_closed_at"))
    )
    open_rows = fact.where(F.col("closed_at").isNull()).select(
        key, F.col("status").alias("fact_status"), "created_at"
    )
    return open_rows.join(upstream, key, "inner").select(key, "fact_status", "created_at", "upstream_closed_at")


def days_to_rerun(fact: DataFrame, source: DataFrame, key: str = "unique_key") -> DataFrame:
    """Created days with closures that the fact misses, and whether a new run of the day would pass its staging gate.

    A closure is missed if the fact holds the request without a closure time. Repeated records count once.
    """
    records = source.select(key, created_day().alias("day"), parse_wallclock(F.col("closed_date")).alias("closed"))
    per_key = records.where("day is not null").groupBy("day", key).agg(
        F.count("*").alias("n"), F.count("closed").alias("closures"))
    open_keys = fact.where(F.col("closed_at").isNull() & F.col(key).isNotNull()).select(key).distinct().withColumn("open", F.lit(True))
    missed = F.count_if(F.col("open") & (F.col("closures") > 0))
    passes = (F.max("n") == 1) & (F.count_if(F.col(key).isNull()) == 0)
    return (per_key.join(open_keys, key, "left").groupBy("day")
            .agg(missed.cast("long").alias("missed_closures"), passes.alias("passes_gate")).where("missed_closures > 0"))


def open_backlog_age_buckets(view: DataFrame, as_of: datetime) -> DataFrame:
    """Requests open at a wall-clock time, per agency and age in full days."""
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    # Full days between wall-clock times; a session zone's daylight-saving rule plays no part.
    unfinished = (micros_of_day(t) < micros_of_day(F.col("created_at"))).cast("int")
    age = F.datediff(F.to_date(t), F.to_date(F.col("created_at"))) - unfinished
    band = F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    is_open = (F.col("created_at") <= t) & (F.col("closed_at").isNull() | (F.col("closed_at") > t))
    return view.where(is_open).groupBy("agency", band.alias("age_band")).agg(F.count("*").alias("open_requests"))


def request_status_history(staged: DataFrame) -> DataFrame:
    """The periods in which each request kept one status, from all its staged versions.

    ``staged`` is typed. Of versions with the same key and instant, the one that deduplication prefers counts.
    """
    version = "etl_extracted_at"
    others = [c for c in staged.columns if c not in ("unique_key", version)]
    versions = (staged.where(F.col("unique_key").isNotNull() & F.col(version).isNotNull())
                .groupBy("unique_key", F.col(version).alias("valid_from")).agg(F.max(F.struct(*others))["status"].alias("status"))
                .withColumn("versions", F.lit(1)))
    # Repeated statuses are drawn together day by day first, so a request with very many versions isn't sorted whole.
    by_day = versions.withColumn("day", F.floor(F.unix_micros("valid_from") / 86_400_000_000))
    periods = _status_periods(_status_periods(by_day, "unique_key", "day"), "unique_key")
    following = F.lead("valid_from").over(Window.partitionBy("unique_key").orderBy("valid_from"))
    return periods.select("unique_key", "status", "valid_from", following.alias("valid_to"), "versions")


def _status_periods(versions: DataFrame, *within: str) -> DataFrame:
    """One row for each unbroken series of versions with the same status."""
    in_order = Window.partitionBy(*within).orderBy("valid_from")
    # The first version has no predecessor, which differs from one whose status is NULL.
    before = F.lag(F.struct("status")).over(in_order)
    starts = before.isNull() | ~before["status"].eqNullSafe(F.col("status"))
    numbered = versions.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order))
    return numbered.groupBy(*within, "period").agg(
        F.first("status").alias("status"), F.min("valid_from").alias("valid_from"), F.sum("versions").alias("versions")).drop("period")


def agency_time_to_resolve(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Hours until half, three quarters and nine tenths of an agency's requests are resolved, counting open ones.

    ``requests`` has one typed row per request. This is the product-limit estimate: at each duration, the share
    of requests resolved then among those that lasted at least as long.
    """
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    done = F.coalesce(F.col("closed_at") <= t, F.lit(False))
    valid = (F.col("created_at") <= t) & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at")))
    hours = hour_boundaries(F.when(done, F.col("closed_at")).otherwise(t), F.col("created_at"))
    # One row per agency and duration is all that the windows see.
    by_hour = requests.where(valid).groupBy("agency", hours.alias("h")).agg(
        F.count("*").alias("n"), F.count_if(done).alias("closed"))
    longer = Window.partitionBy("agency").orderBy(F.desc("h"))
    shorter = Window.partitionBy("agency").orderBy("h")
    left = F.col("at_risk") - F.col("closed")
    risk = by_hour.withColumn("at_risk", F.sum("n").over(longer))
    # A product as a sum of logarithms; once nobody is left it stays zero.
    survival = F.when(F.min(left).over(shorter) == 0, 0.0).otherwise(
        F.exp(F.sum(F.log(F.greatest(left, F.lit(1)) / F.col("at_risk"))).over(shorter)))
    curve = risk.withColumn("s", F.round(survival, 9))
    reached = lambda share: F.min(F.when(F.col("s") <= share, F.col("h"))).cast("long")
    return curve.groupBy("agency").agg(
        F.sum("n").alias("requests"), F.sum("closed").alias("closed_requests"),
        reached(0.5).alias("median_hours"), reached(0.25).alias("p75_hours"), reached(0.1).alias("p90_hours"))


def reconcile_fact_with_source(fact: DataFrame, source: DataFrame, columns: list[str], key: str = "unique_key") -> DataFrame:
    """Requests that only one side has, or whose ``columns`` differ. Both sides are typed, one row per request."""
    def equal(c: str) -> Column:
        a, b = F.col(f"f.{c}"), F.col(f"s.{c}")
        if c in ("latitude", "longitude"):
            return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < 0.000001, F.lit(False))
        return a.eqNullSafe(b)

    both = fact.select(key, *columns).alias("f").join(source.select(key, *columns).alias("s"), F.col(f"f.{key}") == F.col(f"s.{key}"), "full")
    in_fact, in_source = F.col(f"f.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    differing = F.array_compact(F.array(*(F.when(~equal(c), F.lit(c)) for c in columns)))
    found = both.select(F.coalesce(f"f.{key}", f"s.{key}").alias(key),
                        F.when(~in_fact, "missing_in_fact").when(~in_source, "missing_in_source").otherwise("differs").alias("finding"),
                        F.when(in_fact & in_source, differing).alias("differing_columns"))
    return found.where("differing_columns is null or size(differing_columns) > 0")


def quarantine_rate_by_day(messages: DataFrame) -> DataFrame:
    """Deliveries per UTC publish day: how many were undecodable and how many were redeliveries."""
    flagged = with_decode_flag(messages)
    per_message = flagged.groupBy(utc_date(F.col("publish_time")).alias("publish_day"), "message_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("__decodable")).alias("bad")
    )
    return per_message.groupBy("publish_day").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.sum("bad").cast("long").alias("quarantined"),
        F.count(F.lit(1)).cast("long").alias("distinct_messages"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("redeliveries"),
        F.round(F.sum("bad") / F.sum("n"), 6).alias("quarantined_share"),
    )


def due_date_compliance_by_agency(fact: DataFrame) -> DataFrame:
    """Per agency, of the reported requests with a due time: closed on time, closed late, still open.

    Rows follow the reporting view (a creation time is required); a closure
    exactly at the due time counts as on time.
    """
    rows = fact.where(F.col("created_at").isNotNull() & F.col("due_at").isNotNull())
    closed, due = F.col("closed_at"), F.col("due_at")
    on_time = F.count_if(closed.isNotNull() & (closed <= due))
    closed_n = F.count(closed)
    return rows.groupBy("agency").agg(
        F.count(F.lit(1)).cast("long").alias("with_due"),
        on_time.cast("long").alias("closed_on_time"),
        F.count_if(closed > due).cast("long").alias("closed_late"),
        F.count_if(closed.isNull()).cast("long").alias("open_with_due"),
        F.round(on_time / F.nullif(closed_n, F.lit(0)), 6).alias("on_time_share"),
    )
