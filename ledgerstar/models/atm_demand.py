"""Forecast daily withdrawal counts for each ATM.

Most ATMs have too few withdrawals to fit individual patterns. Each forecast is therefore the ATM's
baseline level multiplied by network-wide factors for the season, the weekday and the day of the
month (which captures paydays). The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.bank.channels import get_atm_locations, atm_withdrawals
from ledgerstar.bank.schedule import END_OF_MAY
from ledgerstar.functions.columns import named_exprs
from ledgerstar.models.panel import history_through
from ledgerstar.operators.calendar import fill_months
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.scratch import stage

HALF_LIFE_DAYS = 120
# Pseudo-count of withdrawals that shrinks each factor toward 1, keeping it stable on sparse data.
PRIOR_WITHDRAWALS = 20


def forecast_demand(
    withdrawals: DataFrame, atms: DataFrame, month_end: date
) -> DataFrame:
    """Return a ``forecast`` per ATM and ``forecast_date`` for the month after ``month_end``."""
    weight = f"pow(0.5, datediff(DATE'{month_end}', date_key) / {HALF_LIFE_DAYS})"
    totals = stage(
        history_through(withdrawals, month_end)
        .selectExpr("location_id", "transaction_date AS date_key")
        .groupingSets([["location_id"], ["date_key"]], "location_id", "date_key")
        .agg(*named_exprs(seen=f"sum({weight})", withdrawals="count(*)"))
    ).rows
    # Treat a month with no withdrawals as missing data rather than zero demand.
    daily_totals = fill_months(
        totals.filter("date_key IS NOT NULL").drop("location_id")
    )
    days = stage(
        daily_totals.fillna(0).selectExpr("*", f"{weight} AS weight"),
        daily_rate="coalesce(try_divide(sum(seen), sum(weight)), 0)",
        exposure="coalesce(sum(weight), 0)",
    )
    weekday_factors, day_of_month_factors = _day_factors(
        days.rows, days.figures["daily_rate"]
    )

    forecast_dates = f"sequence(DATE'{month_end}' + 1, last_day(DATE'{month_end}' + 1))"
    baseline = f"coalesce(try_divide(seen, {days.figures['exposure']}D), 0)"
    level = f"{baseline} * {_season_factor(days.rows, month_end)}D"
    return (
        atms.join(totals.select("location_id", "seen"), "location_id", "left")
        .selectExpr("*", f"explode({forecast_dates}) AS date_key")
        .transform(_with_day_features)
        .join(F.broadcast(weekday_factors), "weekday", "left")
        .join(F.broadcast(day_of_month_factors), "day", "left")
        .selectExpr(
            "location_id",
            "date_key AS forecast_date",
            f"{level} * coalesce(weekday_factor, 1) * coalesce(day_factor, 1) AS forecast",
        )
    )


def forecast_atm_withdrawals(
    spark: SparkSession, source_dir: str, month_end: date = END_OF_MAY
) -> DataFrame:
    """Forecast the month after ``month_end`` from history and join the ``actual`` counts."""
    sources = open_sources(spark, source_dir)
    withdrawals = atm_withdrawals(sources.ledger, sources)
    actuals = (
        withdrawals.filter(f"transaction_date > DATE'{month_end}'")
        .groupBy("location_id", *named_exprs(forecast_date="transaction_date"))
        .agg(*named_exprs(actual="count(*)"))
    )
    return (
        forecast_demand(withdrawals, get_atm_locations(sources), month_end)
        .join(actuals, ["location_id", "forecast_date"], "left")
        .selectExpr(
            "location_id", "forecast_date", "coalesce(actual, 0) AS actual", "forecast"
        )
    )


def _with_day_features(days: DataFrame) -> DataFrame:
    return days.selectExpr(
        "*", "dayofweek(date_key) AS weekday", "day(date_key) AS day"
    )


def _day_factors(days: DataFrame, daily_rate: float) -> tuple[DataFrame, DataFrame]:
    """Estimate weekday factors, then day-of-month factors adjusted for the weekday effect."""

    def build_factor_expr(exposure: str) -> str:
        expected = f"{daily_rate}D * sum({exposure})"
        return f"(sum(seen) + {PRIOR_WITHDRAWALS}) / ({expected} + {PRIOR_WITHDRAWALS})"

    days = _with_day_features(days)
    weekday_factors = days.groupBy("weekday").agg(
        *named_exprs(weekday_factor=build_factor_expr("weight"))
    )
    day_of_month_factors = (
        days.join(F.broadcast(weekday_factors), "weekday")
        .groupBy("day")
        .agg(*named_exprs(day_factor=build_factor_expr("weight * weekday_factor")))
    )
    return weekday_factors, day_of_month_factors


def _season_factor(days: DataFrame, month_end: date) -> float:
    """Estimate the forecast month's ratio of demand to its trailing baseline in prior years."""
    monthly_totals = days.groupBy(*named_exprs(month="last_day(date_key)")).agg(
        *named_exprs(
            seen="sum(seen)",
            weight="sum(weight)",
            actual="sum(withdrawals)",
            days="count(*)",
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    prior_window = (
        "OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    expected = f"days * try_divide(sum(seen) {prior_window}, sum(weight) {prior_window}) AS expected"
    matching_months = monthly_totals.selectExpr("*", expected).filter(
        f"month(month) = month(DATE'{month_end}' + 1) AND expected IS NOT NULL"
    )
    ratio = (
        f"(sum(actual) + {PRIOR_WITHDRAWALS}) / (sum(expected) + {PRIOR_WITHDRAWALS})"
    )
    return matching_months.selectExpr(f"coalesce({ratio}, 1)").first()[0]
