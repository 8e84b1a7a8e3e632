"""Ordered pages and newest-record selection over upstream records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.functions.parsing import parse_wallclock

_T = "__created_at"


def page_order(df: DataFrame, key: str = S.KEY) -> list:
    """Creation time, then key (NULL last), then the other text columns (NULL first)."""
    texts = [f.name for f in df.schema.fields if f.name not in (key, "created_date", _T)
             and f.dataType.simpleString() == "string"]
    return [
        parse_wallclock(F.col("created_date")).asc(),
        F.col(key).asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in texts],
    ]


def ordered_page(day_rows: DataFrame, offset: int = 0, limit: int = 50_000, key: str = S.KEY) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of a day in extract order, numbered.

    The sort keeps only ``offset + limit`` rows per task before merging, so a
    page never sorts the whole day in one place.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    order = page_order(day_rows, key)
    page = day_rows.orderBy(*order).offset(offset).limit(limit)
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(position.cast("long").alias("row_position"), *day_rows.columns)


def _sort_key(df: DataFrame, key: str) -> F.Column:
    """The page order as one orderable struct over all columns (NULL key last, other NULLs first)."""
    rest = [f for f in df.schema.fields if f.name not in (key, _T)]
    text = lambda f: F.col(f.name) if f.dataType.simpleString() == "string" else F.to_json(F.struct(f.name))
    return F.struct(
        parse_wallclock(F.col("created_date")).alias("t"),
        F.col(key).isNull().alias("key_missing"),
        F.col(key).alias("k"),
        *[text(f).alias(f"c{i}") for i, f in enumerate(rest)],
    )


def page_after(day_rows: DataFrame, last_row=None, limit: int = 50_000, key: str = S.KEY, returned: int = 1) -> DataFrame:
    """The ``limit`` rows that follow ``last_row`` (a row of the previous page) in page order.

    ``returned`` says how many rows equal to ``last_row`` the pages so far
    held, since a day may repeat whole rows; ``count_returned`` keeps it.
    Each task keeps at most ``limit + returned`` rows past the cursor, however
    deep the page, where offset paging keeps ``offset + limit``.
    """
    order = _sort_key(day_rows, key)
    if last_row is None:
        return day_rows.orderBy(order).limit(limit)
    # The cursor's sort key, evaluated once, becomes a literal of the filter.
    one = day_rows.sparkSession.createDataFrame([last_row], day_rows.schema).select(order.alias("c"))
    struct_type = one.schema["c"].dataType
    values = one.first()["c"]
    cursor = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(struct_type.fields, values)])
    return day_rows.where(order >= cursor).orderBy(order).offset(returned).limit(limit)


def count_returned(page: list, last_row=None, returned: int = 0) -> int:
    """How many rows equal to the page's last one were returned so far, this page included."""
    same = sum(row == page[-1] for row in page)
    return same + (returned if last_row == page[-1] else 0)


def _ahead_or_tied(t, k, cut_t, cut_k) -> F.Column:
    """In (created desc, key asc NULL last) order, is (t, k) at or before (cut_t, cut_k)?"""
    if cut_k is None:
        same_key_or_ahead = F.lit(True)
    else:
        same_key_or_ahead = k.isNotNull() & (k <= F.lit(cut_k))
    return (t > F.lit(cut_t)) | ((t == F.lit(cut_t)) & same_key_or_ahead)


def most_recent(source: DataFrame, n: int = 100, key: str = S.KEY) -> DataFrame:
    """Distinct rows ranked by creation time (newest first) then key; ranks up to ``n``.

    Rows equal in both share a rank. The n-th distinct pair of time and key is
    the cut-off; pairs are told apart inside the tasks first, so rows that
    repeat weigh nothing. Only rows at or above it are deduplicated and ranked;
    the full table is never sorted or shuffled whole.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    t, k = F.col(_T), F.col(key)
    readable = source.withColumn(_T, parse_wallclock(F.col("created_date"))).where(t.isNotNull())
    order = [t.desc(), k.asc_nulls_last()]
    cut = readable.select(_T, key).distinct().orderBy(*order).offset(n - 1).limit(1).first()
    if cut is not None:
        # Readable texts start with their date, so this text bound is implied by
        # the exact test and lets the scan skip row groups of older days.
        not_older = F.col("created_date") >= F.lit(cut[0].date().isoformat())
        readable = readable.where(not_older & _ahead_or_tied(t, k, cut[0], cut[1]))
    distinct = readable.dropDuplicates()
    # The candidates are the rows at or above the cut-off: a bounded set.
    ranked = distinct.withColumn("__rank", F.rank().over(Window.orderBy(*order)))
    return ranked.where(F.col("__rank") <= n).select(*source.columns)
