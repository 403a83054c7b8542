"""The bank's flows by day, week, month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts, get_complete_accounts
from ledgerstar.bank.snapshot import (
    FLOW_AMOUNTS,
    FLOW_TOTALS,
    aggregate_by_account_month,
    filter_to_calendar_range,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import iso_year, sunday_week
from ledgerstar.functions.money import running_total
from ledgerstar.operators.calendar import (
    CALENDAR_ATTRIBUTES,
    fill_months,
    with_calendar_attributes,
)
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import open_sources


def ledger_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension for months that have postings, with daily posting counts."""
    daily_counts = (
        filter_to_calendar_range(open_sources(spark, source_dir).ledger)
        .groupBy(*named_exprs(date_key="transaction_date"))
        .agg(*named_exprs(transactions="count(*)", outflows="count_if(amount < 0)"))
    )
    calendar = with_calendar_attributes(fill_months(daily_counts).fillna(0))
    return calendar.select("date_key", *CALENDAR_ATTRIBUTES, "transactions", "outflows")


def calendar_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate posting counts by day type (e.g. a month's first Friday), including inactive days."""
    return (
        ledger_calendar(spark, source_dir)
        .groupBy("year", "week_of_month", "weekday", "dow_in_month", "is_weekend")
        .agg(
            *named_exprs(
                days="int(count(*))",
                transactions="sum(transactions)",
                outflows="sum(outflows)",
            )
        )
        .selectExpr("*", "transactions / days AS per_day")
    )


def weekly_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate flows by week and currency, for both Sunday-start and ISO weeks."""
    sources = open_sources(spark, source_dir)
    postings = filter_to_calendar_range(sources.ledger)
    currencies = get_all_accounts(sources).select("account_id", "currency_id")
    weeks = f"""stack(2, 'sunday', year(day), tinyint({sunday_week("day", "year")}),
                         'iso', {iso_year("day")}, tinyint(weekofyear(day)))"""
    return (
        lookup(postings, currencies, "account_id", "inner", spread_by="id")
        .groupBy("currency_id", *named_exprs(day="transaction_date"))
        .agg(*named_exprs(transactions="count(*)", **FLOW_AMOUNTS))
        .selectExpr("*", f"{weeks} AS (scheme, year, week)")
        .groupBy("scheme", "year", "week", "currency_id")
        .agg(*named_exprs(transactions="sum(transactions)", **FLOW_TOTALS))
    )


def year_over_year_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly flows per currency, with year-to-date net and prior-year comparisons."""
    sources = open_sources(spark, source_dir)
    monthly_flows = (
        aggregate_by_account_month(sources.ledger, **FLOW_AMOUNTS)
        .join(get_complete_accounts(sources), "account_id")
        .groupBy("currency_id", "date_key")
        .agg(*named_exprs(**FLOW_TOTALS))
    )
    prior_year_window = """OVER (PARTITION BY currency_id
                              ORDER BY year(date_key) * 12 + month(date_key)
                              RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"""
    year_to_date = running_total(
        "inflow_amount + outflow_amount", "currency_id, year(date_key)", "date_key"
    )
    return monthly_flows.selectExpr(
        "*",
        f"max(inflow_amount) {prior_year_window} AS prior_inflow_amount",
        f"max(outflow_amount) {prior_year_window} AS prior_outflow_amount",
    ).selectExpr(
        *monthly_flows.columns,
        f"{year_to_date} AS ytd_net_amount",
        "prior_inflow_amount",
        "prior_outflow_amount",
        "try_divide(double(inflow_amount), double(prior_inflow_amount)) AS inflow_ratio",
    )
