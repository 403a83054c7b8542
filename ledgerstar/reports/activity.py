"""Reports on account activity over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import (
    get_all_accounts,
    get_complete_accounts,
    filter_known_accounts,
)
from ledgerstar.bank.schedule import REPORT_DAY
from ledgerstar.bank.snapshot import (
    ACCOUNT_MONTH,
    aggregate_by_account_month,
    aggregate_daily_activity,
    dated_through,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import months_crossed
from ledgerstar.functions.money import TOTAL_TYPE, sum_or_zero
from ledgerstar.sources.tables import open_sources

TRAILING_DAYS = 30


def trailing_flows_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute flows over a rolling window of 30 calendar days, per account and active day."""
    daily_flows = aggregate_daily_activity(
        open_sources(spark, source_dir).ledger,
        inflows="count_if(amount > 0)",
        outflows="count_if(amount < 0)",
        largest="min(IF(amount < 0, amount, NULL))",
        inflow="sum(IF(amount > 0, amount, NULL))",
        outflow="sum(IF(amount < 0, amount, NULL))",
    )
    window = f"""OVER (PARTITION BY account_id ORDER BY transaction_date
                         RANGE {TRAILING_DAYS - 1} PRECEDING)"""
    return daily_flows.selectExpr(
        "account_id",
        "transaction_date AS end_date",
        f"sum(inflows) {window} AS inflow_count",
        f"CAST(coalesce(sum(inflow) {window}, 0) AS {TOTAL_TYPE}) AS inflow_amount",
        f"sum(outflows) {window} AS outflow_count",
        f"CAST(coalesce(sum(outflow) {window}, 0) AS {TOTAL_TYPE}) AS outflow_amount",
        f"min(largest) {window} AS largest_outflow",
    )


def first_last_transaction_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account-month's first and last posting (by date and id) and min/max amounts."""
    posting_struct = "struct(transaction_date AS date, id, amount)"
    monthly_stats = aggregate_by_account_month(
        open_sources(spark, source_dir).ledger,
        first=f"min({posting_struct})",
        last=f"max({posting_struct})",
        min_amount="min(amount)",
        max_amount="max(amount)",
    )
    flattened_cols = [
        f"{struct_col}.{field} AS {struct_col}_{field}"
        for struct_col in ("first", "last")
        for field in ("id", "date", "amount")
    ]
    return monthly_stats.selectExpr(
        *ACCOUNT_MONTH, *flattened_cols, "min_amount", "max_amount"
    )


def top_accounts_by_outflow(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` accounts by outflow for each month and currency.

    Spark keeps only each task's top rows before the shuffle, so currency skew adds no cost.
    """
    sources = open_sources(spark, source_dir)
    outflows = aggregate_by_account_month(
        sources.ledger.filter("amount < 0"),
        outflow_count="count(*)",
        outflow_amount=sum_or_zero("amount"),
    )
    return (
        outflows.join(get_complete_accounts(sources), "account_id")
        .selectExpr(
            "currency_id",
            "date_key",
            """row_number() OVER (PARTITION BY currency_id, date_key
                                  ORDER BY outflow_amount, account_id) AS place""",
            "account_id",
            "customer_id",
            "outflow_count",
            "outflow_amount",
        )
        .filter(f"place <= {top_n}")
    )


def dormant_accounts(
    spark: SparkSession,
    source_dir: str,
    report_day: date = REPORT_DAY,
    idle_months: int = 6,
) -> DataFrame:
    """Return accounts with no non-zero posting in the last ``idle_months``, and their balances."""
    sources = open_sources(spark, source_dir)
    account_activity = (
        dated_through(sources.ledger, report_day)
        .filter("amount <> 0")
        .groupBy("account_id")
        .agg(
            *named_exprs(
                last_movement_date="max(transaction_date)", balance="sum(amount)"
            )
        )
    )
    months_idle_expr = months_crossed("last_movement_date", f"DATE'{report_day}'")
    return (
        get_all_accounts(sources)
        .join(account_activity, "account_id", "left")
        .selectExpr(
            "account_id",
            "customer_id",
            "last_movement_date",
            f"{months_idle_expr} AS months_idle",
            f"CAST(coalesce(balance, 0) AS {TOTAL_TYPE}) AS balance",
        )
        .filter(f"months_idle IS NULL OR months_idle >= {idle_months}")
    )


def account_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly account retention, with cohorts defined by first active month."""
    sources = open_sources(spark, source_dir)
    active_months = aggregate_by_account_month(sources.ledger, transactions="count(*)")
    cohort_size = (
        "first(active_accounts) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    )
    return (
        filter_known_accounts(active_months, sources)
        .selectExpr(
            "date_key", "min(date_key) OVER (PARTITION BY account_id) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            *named_exprs(months_since=months_crossed("cohort_month", "date_key")),
        )
        .agg(*named_exprs(active_accounts="count(*)"))
        .selectExpr("*", f"{cohort_size} AS cohort_size")
        .selectExpr("*", "active_accounts / cohort_size AS retention")
    )
