import math
from datetime import date, timedelta

import pytest

from requestmart import schema as S
from requestmart.plans.calendar import calendar_dimension, date_spine



def test_default_range_shape(spark):
    cal = calendar_dimension(spark)
    assert cal.columns == list(S.CALENDAR_COLUMNS)
    assert [f.dataType for f in cal.schema.fields] == [t for _, t in S.CALENDAR_TYPES]
    stats = cal.selectExpr(
        "count(*) n", "max(dt_year_id) y", "max(dt_month_id) m", "max(dt_iso_week_id) w", "sum(dt_is_weekend) we"
    ).first()
    assert tuple(stats) == (4018, 11, 132, 575, 1148)


@pytest.mark.parametrize(
    "day,dt_id,weekday,week_start,label,week_id,month_id,pct,radians",
    [
        ("2020-01-01", 1, 3, "2019-12-30", "2020W01", 1, 1, 0.00, 1.570796),
        ("2020-02-29", 60, 6, "2020-02-24", "2020W09", 9, 2, 0.16, 0.565487),
        ("2021-01-03", 369, 0, "2020-12-28", "2020W53", 53, 13, 0.01, 1.507964),
        ("2024-12-30", 1826, 1, "2024-12-30", "2025W01", 262, 60, 1.00, -4.712389),
        ("2030-12-31", 4018, 2, "2030-12-30", "2031W01", 575, 132, 1.00, -4.712389),
    ],
)
def test_known_days(spark, day, dt_id, weekday, week_start, label, week_id, month_id, pct, radians):
    r = calendar_dimension(spark).where(f"dt_y_m_d = DATE'{day}'").first()
    assert (r.dt_id, r.dt_iso_weekday, str(r.dt_week_start_dt), r.dt_iso_weeknumber) == (dt_id, weekday, week_start, label)
    assert (r.dt_iso_week_id, r.dt_month_id, r.dt_pct_of_year) == (week_id, month_id, pct)
    assert round(r.dt_viz_pct_year_radians, 6) == radians


@pytest.mark.parametrize("first,last", [(date(1899, 12, 25), date(1901, 1, 10)), (date(1999, 12, 20), date(2001, 1, 5)),
                                        (date(2099, 12, 25), date(2101, 1, 8))])
def test_every_row_against_python(spark, first, last):
    rows = calendar_dimension(spark, first, last).collect()
    assert len(rows) == (last - first).days + 1
    for i, r in enumerate(rows):
        d = first + timedelta(days=i)
        y = d.year
        days_in_year = 366 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 365
        iso = d.isocalendar()
        assert r.dt_y_m_d == d and r.dt_id == i + 1
        assert (r.dt_year, r.dt_month, r.dt_day) == (y, d.month, d.day)
        assert r.dt_days_in_year == days_in_year
        assert r.dt_day_of_year == d.timetuple().tm_yday
        assert r.dt_days_left_in_year == days_in_year - d.timetuple().tm_yday
        assert r.dt_year_month == d.strftime("%Y%m")
        assert r.dt_month_name == d.strftime("%B") and r.dt_month_name_short == d.strftime("%b")
        assert r.dt_iso_dow_full == d.strftime("%A") and r.dt_iso_dow_short == d.strftime("%a")
        assert r.dt_iso_weekday == (d.weekday() + 1) % 7
        assert r.dt_is_weekend == (1 if d.weekday() >= 5 else 0) and r.dt_is_weekday == 1 - r.dt_is_weekend
        assert r.dt_week_start_dt == d - timedelta(days=d.weekday())
        assert r.dt_week_end_dt == r.dt_week_start_dt + timedelta(days=6)
        assert r.dt_iso_weeknumber == f"{iso[0]}W{iso[1]:02d}"
        assert r.dt_year_id == y - first.year + 1
        assert r.dt_month_end_dt.month == d.month and (r.dt_month_end_dt + timedelta(days=1)).day == 1
        angle = math.pi / 2 - 2 * math.pi * r.dt_pct_of_year
        assert abs(r.dt_viz_pct_year_radians - angle) < 1e-12
        assert abs(r.dt_viz_pct_x_pos - math.cos(angle)) < 1e-12


def test_reversed_range_is_rejected(spark):
    with pytest.raises(ValueError):
        date_spine(spark, date(2024, 1, 2), date(2024, 1, 1))


def test_published_calendar_replaces_the_table(spark, scratch):
    from requestmart.plans.calendar import publish_calendar

    path = f"{scratch}/dim_date"
    assert publish_calendar(spark, path).count() == 4018
    again = publish_calendar(spark, path, date(2024, 1, 1), date(2024, 1, 31))
    assert again.count() == 31 and again.columns == list(S.CALENDAR_COLUMNS)
