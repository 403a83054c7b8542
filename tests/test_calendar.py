"""Tests for the date dimension against reference values computed day by day."""

from collections import Counter
from datetime import date

from ledgerstar.bank.star import DIM_DATE
from ledgerstar.operators.calendar import build_calendar
from ledgerstar.operators.constraints import without_constraints


def test_calendar_matches_declared_schema(spark):
    expected_schema = without_constraints(DIM_DATE.schema)
    assert build_calendar(spark).dtypes == [
        (f.name, f.dataType.simpleString()) for f in expected_schema
    ]
    assert len(expected_schema) == 28


def test_date_attributes_are_correct_over_thirty_years(spark):
    days = build_calendar(spark).orderBy("date_key").collect()
    assert len(days) == 10958
    assert (days[0].date_key, days[-1].date_key) == (
        date(2000, 1, 1),
        date(2029, 12, 31),
    )
    week_of_year = week_of_month = 0
    weekday_counts = Counter()
    for row in days:
        day = row.date_key
        is_sunday = day.isoweekday() == 7
        week_of_month = 1 if day.day == 1 else week_of_month + is_sunday
        week_of_year = 1 if (day.month, day.day) == (1, 1) else week_of_year + is_sunday
        weekday_counts[day.year, day.month, day.weekday()] += 1
        assert (row.week_of_year, row.week_of_month) == (week_of_year, week_of_month)
        assert row.dow_in_month == weekday_counts[day.year, day.month, day.weekday()]
        assert row.iso_week_of_year == day.isocalendar().week
        assert (row.weekday, row.is_weekend) == (
            day.isoweekday() % 7 + 1,
            day.isoweekday() > 5,
        )
        assert (row.week_day_name, row.month_year) == (f"{day:%A}", f"{day:%b%Y}")
        assert row.first_day_of_quarter <= day <= row.last_day_of_quarter
    week_54 = [row.date_key for row in days if row.week_of_year == 54]
    assert week_54 == [date(2000, 12, 31), date(2028, 12, 31)]


def test_partial_date_range_keeps_full_period_boundaries(spark):
    (row,) = build_calendar(spark, date(2020, 2, 22), date(2020, 2, 22)).collect()
    assert (row.day_suffix, row.quarter_name, row.mmyyyy) == ("nd", "First", "022020")
    assert row.last_day_of_month == date(2020, 2, 29)
    assert row.last_day_of_quarter == date(2020, 3, 31)
