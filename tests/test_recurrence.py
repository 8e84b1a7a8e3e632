"""Recurring complaints against a double loop, with one address that holds a third of the rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from requestmart.plans.recurrence import recurring_complaints_by_agency

COLUMNS = "unique_key string, agency string, complaint_type string, incident_address string, created_date string, closed_date string"


def expected(rows, days):
    read = lambda t: datetime.fromisoformat(t) if t and t[0] == "2" else None
    plain = lambda t: (t or "").strip(" ").lower()
    typed = [(k, a, plain(p), plain(s), read(c), read(d)) for k, a, p, s, c, d in rows if k is not None]
    found = defaultdict(dict)
    for key, agency, problem, address, created, closed in typed:
        if created and closed and closed >= created and problem and address:
            again = any(k != key and (p, s) == (problem, address) and c and closed < c <= closed + timedelta(days=days)
                        for k, _, p, s, c, _ in typed)
            found[agency][key] = found[agency].get(key, False) or again
    return sorted(((a, len(k), sum(k.values()), round(sum(k.values()) / len(k), 6)) for a, k in found.items()), key=repr)


@pytest.mark.parametrize("days", [1, 2, 30])
def test_equals_a_double_loop(spark, days):
    rng, start = random.Random(days), datetime(2024, 1, 1)
    text = lambda t: t.isoformat(timespec="milliseconds")
    rows = []
    for i in range(700):
        created = start + timedelta(hours=rng.randrange(24 * 3 * days), minutes=rng.choice([0, 0, 30]))
        closed = created + timedelta(hours=rng.choice([-1, 0, 5, 24, 24 * days]))
        address = "1 Main St" if i % 3 == 0 else rng.choice([f"{rng.randrange(60)} Oak Ave", " 1 MAIN ST ", "", None, " "])
        rows.append((rng.choice([None, "", str(i), str(i), str(i // 2)]), rng.choice(["A", "B", None]), rng.choice(["Noise", "noise ", "Heat", None]),
                     address, rng.choice([text(created)] * 9 + ["not-a-date"]), rng.choice([text(closed)] * 3 + [None])))
    rows += rows[:50]
    # Exactly the window's length after the closure counts, a millisecond more or none at all doesn't.
    end = start + timedelta(days=400)
    for n, gap in enumerate([timedelta(0), timedelta(days=days), timedelta(days=days, milliseconds=1)]):
        rows += [(f"c{n}", f"edge {n}", "Edge", f"{n} Lane", text(end), text(end)), (f"d{n}", "x", "Edge", f"{n} Lane", text(end + gap), None)]
    out = recurring_complaints_by_agency(spark.createDataFrame(rows, COLUMNS).repartition(4), days)
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == expected(rows, days)
    assert [r[2] for r in got if r[0] and r[0].startswith("edge")] == [0, 1, 0]


def test_no_rows(spark):
    assert recurring_complaints_by_agency(spark.createDataFrame([], COLUMNS)).collect() == []
