"""Pages and newest records against brute force."""

import random
from datetime import datetime


from requestmart.operators.paging import most_recent, ordered_page
from test_storage import source_rows


def brute_most_recent(rows, n):
    def t(s):
        try:
            return datetime.fromisoformat(s) if s and len(s) >= 10 else None
        except ValueError:
            return None
    distinct = {r for r in rows if t(r[1]) is not None}
    def order(r):
        return (-t(r[1]).timestamp(), r[0] is None, r[0] or "")
    ranked = sorted(distinct, key=order)
    out = []
    for r in ranked:
        rank = 1 + sum(1 for o in ranked if order(o)[:3] < order(r)[:3])
        if rank <= n:
            out.append(r)
    return sorted(out, key=repr)


def test_most_recent_with_ties_and_repeats(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        key = rng.choice(["1", "2", "3", None, "", "10"])
        minute = rng.randint(0, 5)
        rows.append((key, f"2024-01-01T10:0{minute}:00.000", rng.choice(["A", "B"]), None))
    rows += rows[:20]
    rows += [("x", "not-a-date", None, None), ("y", None, None, None)]
    df = source_rows(spark, rows)
    for n in (1, 3, 10, 100):
        got = sorted(((r.unique_key, r.created_date, r.incident_zip, r.city) for r in most_recent(df, n).collect()),
                     key=repr)
        assert got == brute_most_recent(rows, n)


def test_most_recent_when_the_newest_row_repeats(spark, monkeypatch):
    from requestmart.operators import paging

    newest = source_rows(spark, [("9", "2024-02-01T00:00:00.000", None, None)])
    others = source_rows(spark, [(str(i), f"2024-01-0{i}T00:00:00.000", None, None) for i in range(1, 8)])
    rows = newest.crossJoin(spark.range(100_000)).drop("id").unionByName(others)
    cuts = []
    cut = paging._ahead_or_tied
    monkeypatch.setattr(paging, "_ahead_or_tied", lambda *a: cuts.append(a[2:]) or cut(*a))
    assert sorted(r.unique_key for r in most_recent(rows, 3).collect()) == ["6", "7", "9"]
    assert len(cuts) == 1  # found at once, however often a row repeats


def test_ordered_page_positions(spark):
    rows = [(str(k), f"2024-01-01T10:{m:02d}:00.000", None, c) for k, m, c in
            [(5, 1, "b"), (3, 1, "a"), (4, 0, "z"), (1, 2, None), (2, 2, "a")]]
    df = source_rows(spark, rows)
    full = [(r.row_position, r.unique_key) for r in ordered_page(df, 0, 10).collect()]
    assert full == [(1, "4"), (2, "3"), (3, "5"), (4, "1"), (5, "2")]
    page = [(r.row_position, r.unique_key) for r in ordered_page(df, 2, 2).collect()]
    assert page == [(3, "5"), (4, "1")]
    assert ordered_page(df, 5, 10).count() == 0


def test_keyset_pages_follow_page_order(spark):
    from requestmart.operators.paging import count_returned, page_after

    rows = [(str(k), f"2024-01-01T10:{m:02d}:00.000", None, c) for k, m, c in
            [(5, 1, "b"), (3, 1, "a"), (4, 0, "z"), (1, 2, None), (2, 2, "a"), (None, 2, "q"), ("", 0, None), *[(7, 1, "same")] * 5]]
    df = source_rows(spark, rows)
    want = [r.unique_key for r in ordered_page(df, 0, 100).collect()]
    got, last, returned = [], None, 0
    while True:
        page = page_after(df, last, 2, returned=returned).collect()
        if not page:
            break
        got += [r.unique_key for r in page]
        returned = count_returned(page, last, returned)
        last = page[-1]
    assert got == want
