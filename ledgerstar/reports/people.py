"""Flows and positions by customer, region, age and employee."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts, get_complete_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.customers import get_daily_changes, with_city
from ledgerstar.bank.schedule import INITIAL_LOAD_DAY
from ledgerstar.bank.snapshot import (
    FLOW_AMOUNTS,
    FLOW_TOTALS,
    aggregate_daily_activity,
    filter_to_calendar_range,
    dated_through,
    monthly_activity,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import completed_years
from ledgerstar.functions.money import running_total, sum_or_zero
from ledgerstar.operators.calendar import in_calendar
from ledgerstar.operators.joins import as_of_join, lookup
from ledgerstar.operators.ordering import dense_ranks
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.scratch import stage


def customer_monthly_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly flows and total balance by customer and currency, including inactive accounts."""
    sources = open_sources(spark, source_dir)
    net_amount = "inflow_amount + outflow_amount"
    balance = running_total(net_amount, "customer_id, currency_id", "date_key")
    return (
        monthly_activity(sources.ledger)
        .join(get_complete_accounts(sources), "account_id")
        .groupBy("customer_id", "currency_id", "date_key")
        .agg(*named_exprs(active_accounts="count(*)", **FLOW_TOTALS))
        .selectExpr("*", f"{balance} AS total_balance")
        .filter(in_calendar("date_key"))
    )


def regional_flow_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up yearly flows and active customers to city, region and total levels per currency.

    Each customer belongs to one city, so city-level customer counts are additive.
    """
    sources = open_sources(spark, source_dir)
    cities = sources.cities.selectExpr("id AS home_id", "id AS city_id", "region")
    customer_cities = sources.customers.selectExpr(
        "id AS customer_id", "city_id AS home_id"
    )
    by_city = (
        filter_to_calendar_range(sources.ledger)
        .groupBy("account_id", *named_exprs(year="year(transaction_date)"))
        .agg(*named_exprs(**FLOW_AMOUNTS))
        .join(get_complete_accounts(sources), "account_id")
        .groupBy("customer_id", "currency_id", "year")
        .agg(*named_exprs(**FLOW_TOTALS))
        .join(lookup(customer_cities, cities, "home_id"), "customer_id")
        .groupBy("currency_id", "year", "region", "city_id")
        .agg(*named_exprs(customers="count(*)", **FLOW_TOTALS))
    )
    base_cols = ["currency_id", "year"]
    geo_cols = ["region", "city_id"]
    level = """CASE WHEN grouping(region) = 1 THEN 'total'
                    WHEN grouping(city_id) = 1 THEN 'region'
                    ELSE 'city' END"""
    return (
        by_city.groupingSets(
            [base_cols + geo_cols, [*base_cols, "region"], base_cols],
            *base_cols,
            *geo_cols,
        )
        .agg(
            *named_exprs(rollup_level=level, customers="sum(customers)", **FLOW_TOTALS)
        )
        .select(*base_cols, "rollup_level", *geo_cols, "customers", *FLOW_TOTALS)
    )


def flows_by_historical_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly flows by the account owner's region as of each transaction date.

    ``moved_transactions`` counts postings whose region differs from the one in the customer table.
    """
    sources = open_sources(spark, source_dir)
    postings = filter_to_calendar_range(sources.ledger)
    owners = get_all_accounts(sources).select(
        "account_id", "customer_id", "currency_id"
    )
    daily_flows = (
        lookup(postings, owners, "account_id", "inner", spread_by="id")
        .groupBy("customer_id", "currency_id", "transaction_date")
        .agg(*named_exprs(transactions="count(*)", **FLOW_AMOUNTS))
    )
    updates = sources.customer_updates.select(
        "customer_id", "changed_at", "update_id", "city_id"
    )
    region_changes = get_daily_changes(updates, sources.cities).selectExpr(
        "customer_id",
        "valid_from AS transaction_date",
        "region AS new_region",
        "true AS is_edited",
    )
    initial_regions = with_city(sources.customers, sources.cities).selectExpr(
        "id AS customer_id", "region AS first_region"
    )
    return (
        as_of_join(daily_flows, region_changes, "customer_id", "transaction_date")
        .join(initial_regions, "customer_id", "left")
        .selectExpr("*", "IF(is_edited, new_region, first_region) AS region")
        .groupBy(
            *named_exprs(date_key="last_day(transaction_date)"), "currency_id", "region"
        )
        .agg(
            *named_exprs(
                transactions="sum(transactions)",
                **FLOW_TOTALS,
                moved_transactions="sum(IF(region <=> first_region, 0, transactions))",
            )
        )
    )


def age_band_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly outflows and ATM usage by gender and 10-year age band at transaction date."""
    sources = open_sources(spark, source_dir)
    outflows = with_atm_flag(
        filter_to_calendar_range(sources.ledger).filter("amount < 0"), sources
    )
    demographics = sources.customers.selectExpr(
        "id AS customer_id", "date_of_birth", "gender"
    )
    skew_options = {"spread_by": "account_id", "skew_from": sources.accounts}
    owners = lookup(
        get_complete_accounts(sources), demographics, "customer_id", **skew_options
    )
    age = completed_years("date_of_birth", "transaction_date")
    daily_outflows = aggregate_daily_activity(
        outflows,
        outflows="count(*)",
        amount="sum(amount)",
        cash="sum(IF(is_atm, amount, NULL))",
    )
    return (
        daily_outflows.join(owners, "account_id")
        .selectExpr(
            "*", "year(transaction_date) AS year", f"int({age} div 10 * 10) AS age_band"
        )
        .groupBy("year", "currency_id", "age_band", "gender")
        .agg(
            *named_exprs(
                customers="count(DISTINCT customer_id)",
                outflow_count="sum(outflows)",
                outflow_amount=sum_or_zero("amount"),
                outflow_amount_atm=sum_or_zero("cash"),
            )
        )
    )


def employee_portfolio(
    spark: SparkSession, source_dir: str, report_day: date = INITIAL_LOAD_DAY
) -> DataFrame:
    """Compute portfolio metrics per employee, ranked by account count within each job title."""
    sources = open_sources(spark, source_dir)
    account_activity = (
        dated_through(sources.ledger, report_day)
        .groupBy("account_id")
        .agg(*named_exprs(transactions="count(*)", balance="sum(amount)"))
    )
    metrics = {
        "accounts": "count(*)",
        "customers": "count(DISTINCT customer_id)",
        "transactions": "sum(transactions)",
        "overdrawn_accounts": "count_if(balance < 0)",
    }
    accounts = get_complete_accounts(sources).join(
        account_activity, "account_id", "left"
    )
    portfolios = accounts.groupBy("employee_id").agg(*named_exprs(**metrics))
    employees = sources.employees.selectExpr("id AS employee_id", "job_title")
    # Materialize the input because ranking reads it twice.
    staged = stage(
        employees.join(portfolios, "employee_id", "left").fillna(0, list(metrics))
    ).rows
    return dense_ranks(
        staged, "title_rank", group="job_title", highest_first="accounts"
    )
