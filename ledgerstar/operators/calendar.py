"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.functions import dates
from ledgerstar.functions.columns import named_exprs

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2029, 12, 31)

# SQL expressions that derive each attribute from date_key. Weekdays run from 1 (Sunday) to 7.
CALENDAR_ATTRIBUTES = {
    "day": "tinyint(day(date_key))",
    "day_suffix": dates.ordinal_suffix("date_key"),
    "weekday": "tinyint(dayofweek(date_key))",
    "week_day_name": "date_format(date_key, 'EEEE')",
    "is_weekend": "dayofweek(date_key) IN (1, 7)",
    "is_holiday": "false",
    "holiday_text": "CAST(NULL AS string)",
    "dow_in_month": f"tinyint({dates.weekday_occurrence('date_key')})",
    "day_of_year": "smallint(dayofyear(date_key))",
    "week_of_month": f"tinyint({dates.sunday_week('date_key', 'month')})",
    "week_of_year": f"tinyint({dates.sunday_week('date_key', 'year')})",
    "iso_week_of_year": "tinyint(weekofyear(date_key))",
    "month": "tinyint(month(date_key))",
    "month_name": "date_format(date_key, 'MMMM')",
    "quarter": "tinyint(quarter(date_key))",
    "quarter_name": "elt(quarter(date_key), 'First', 'Second', 'Third', 'Fourth')",
    "year": "year(date_key)",
    "mmyyyy": "date_format(date_key, 'MMyyyy')",
    "month_year": "date_format(date_key, 'MMMyyyy')",
    "first_day_of_month": "trunc(date_key, 'month')",
    "last_day_of_month": "last_day(date_key)",
    "first_day_of_quarter": "trunc(date_key, 'quarter')",
    "last_day_of_quarter": dates.quarter_end("date_key"),
    "first_day_of_year": "trunc(date_key, 'year')",
    "last_day_of_year": dates.year_end("date_key"),
    "first_day_of_next_month": "date_add(last_day(date_key), 1)",
    "first_day_of_next_year": f"date_add({dates.year_end('date_key')}, 1)",
}


def in_calendar(day: str) -> str:
    """Return SQL testing if ``day`` is in the calendar. It has no gaps, so no join is needed."""
    return f"({day} >= DATE'{CALENDAR_START}' AND {day} <= DATE'{CALENDAR_END}')"


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one ``date_key`` per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE'{start_date}', int(id)) AS date_key")


def fill_months(daily_df: DataFrame) -> DataFrame:
    """Add null-filled rows for the missing days of each month. ``date_key`` must be unique."""
    by_day = "map_from_entries(collect_list(struct(date_key, _row)))"
    return (
        daily_df.selectExpr("date_key", "struct(* EXCEPT (date_key)) AS _row")
        .groupBy(*named_exprs(month_end="last_day(date_key)"))
        .agg(*named_exprs(by_day=by_day))
        .selectExpr(
            "explode(sequence(trunc(month_end, 'month'), month_end)) AS date_key",
            "by_day",
        )
        .selectExpr("date_key", "by_day[date_key] AS _row")
        .select("date_key", "_row.*")
    )


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Add the calendar attributes derived from ``date_key``."""
    return df.select("*", *named_exprs(**CALENDAR_ATTRIBUTES))


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension from ``start_date`` to ``end_date``, inclusive."""
    return with_calendar_attributes(date_spine(spark, start_date, end_date))
