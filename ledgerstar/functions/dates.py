"""Spark SQL expressions that derive calendar attributes from a date expression.

All are closed-form, so they need neither a window nor a join to the date dimension.
"""

from __future__ import annotations

from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def sunday_week(day: str, period: str) -> str:
    """Return the 1-based week number in ``period`` ('year' or 'month'); weeks start on Sunday."""
    period_start = f"trunc({day}, '{period}')"
    return (
        f"((datediff({day}, {period_start}) + dayofweek({period_start}) - 1) div 7 + 1)"
    )


def iso_year(day: str) -> str:
    """Return the date's ISO 8601 week-numbering year."""
    return f"extract(YEAROFWEEK FROM {day})"


def weekday_occurrence(day: str) -> str:
    """Return the weekday's occurrence within the month, e.g. 2 for the second Friday."""
    return f"((day({day}) + 6) div 7)"


def quarter_end(day: str) -> str:
    """Return the last day of the date's calendar quarter."""
    return f"last_day(add_months(trunc({day}, 'quarter'), 2))"


def year_end(day: str) -> str:
    """Return 31 December of the date's year."""
    return f"make_date(year({day}), 12, 31)"


def months_crossed(start: str, end: str) -> str:
    """Count the month boundaries between two dates, e.g. 1 for 31 January to 1 February."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def completed_years(birth_date: str, day: str) -> str:
    """Return the age in full years on ``day``, or null if it is before ``birth_date``.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    before_birthday = f"month({day}) * 100 + day({day}) < month({birth_date}) * 100 + day({birth_date})"
    age = f"year({day}) - year({birth_date}) - int({before_birthday})"
    return f"CASE WHEN {birth_date} <= {day} THEN {age} END"


def ordinal_suffix(day: str) -> str:
    """Return the English ordinal suffix for the day of the month: st, nd, rd or th."""
    return f"""CASE WHEN day({day}) IN (1, 21, 31) THEN 'st'
                    WHEN day({day}) IN (2, 22) THEN 'nd'
                    WHEN day({day}) IN (3, 23) THEN 'rd'
                    ELSE 'th' END"""


def on_or_before(timestamp: str, day: date) -> str:
    """Return a predicate testing whether a ``TIMESTAMP_NTZ`` value is on or before ``day``."""
    return f"{timestamp} < TIMESTAMP_NTZ'{day + ONE_DAY}'"
