"""Reports on overdraft exposure, limit breaches and overdrawn periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import (
    get_all_accounts,
    filter_known_accounts,
    build_overdraft_history,
)
from ledgerstar.bank.schedule import INITIAL_LOAD_DAY, REPORT_DAY
from ledgerstar.bank.snapshot import (
    closing_balances,
    aggregate_daily_activity,
    dated_through,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import ONE_DAY
from ledgerstar.functions.money import (
    TOTAL_TYPE,
    running_total,
    round_to_cents,
    sum_or_zero,
)
from ledgerstar.operators.joins import as_of_join
from ledgerstar.sources.tables import open_sources


def overdraft_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active days on which an account's closing balance breached that day's overdraft limit."""
    sources = open_sources(spark, source_dir)
    limit_expr = "coalesce(allowed_overdraft, 0) AS allowed_overdraft"
    initial_limits = get_all_accounts(sources).selectExpr(
        "account_id", "NULL AS transaction_date", limit_expr
    )
    limits = initial_limits.union(
        sources.account_extracts.selectExpr("id", "workday", limit_expr).distinct()
    )
    daily_flows = aggregate_daily_activity(sources.ledger, net=sum_or_zero("amount"))
    balance = running_total("net", "account_id", "transaction_date")
    return (
        as_of_join(daily_flows, limits, "account_id", "transaction_date")
        .selectExpr(
            "account_id",
            "transaction_date AS balance_date",
            f"{balance} AS closing_balance",
            "allowed_overdraft",
        )
        .selectExpr(
            "*", f"CAST(-allowed_overdraft - closing_balance AS {TOTAL_TYPE}) AS excess"
        )
        .filter("excess > 0")
    )


def overdrawn_spells(
    spark: SparkSession, source_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return periods of consecutive days with a negative closing balance, through ``report_day``."""
    sources = open_sources(spark, source_dir)
    # Gaps and islands: days in the same period share a running count of non-negative balances.
    island_id = """count_if(closing_balance >= 0) OVER (PARTITION BY account_id ORDER BY balance_date
                                                    ROWS UNBOUNDED PRECEDING)"""
    overdrawn_periods = (
        closing_balances(dated_through(sources.ledger, report_day))
        .selectExpr("*", f"{island_id} AS spell")
        .filter("closing_balance < 0")
        .groupBy("account_id", "spell")
        .agg(
            *named_exprs(
                start_date="min(balance_date)",
                end_date=f"max(coalesce(next_date - 1, DATE'{report_day}'))",
                lowest_balance="min(closing_balance)",
            )
        )
    )
    return filter_known_accounts(overdrawn_periods, sources).selectExpr(
        "account_id",
        "start_date",
        "end_date",
        "datediff(end_date, start_date) + 1 AS days",
        "lowest_balance",
        f"end_date = DATE'{report_day}' AS is_open",
    )


def overdraft_exposure_daily(
    spark: SparkSession,
    source_dir: str,
    start_date: date = INITIAL_LOAD_DAY + ONE_DAY,
    end_date: date = REPORT_DAY,
) -> DataFrame:
    """Sum overdraft limits per currency and day, using the account versions valid on that day.

    Each version adds a positive delta at ``valid_from`` and a negative one at ``valid_to``. Only
    the per-currency totals are exploded into daily rows, not individual accounts.
    """
    start = f"DATE'{start_date}'"
    end = f"DATE'{end_date}'"
    deltas = (
        build_overdraft_history(open_sources(spark, source_dir))
        .filter(f"valid_to > {start}")
        .selectExpr(
            "*",
            f"stack(2, greatest(valid_from, {start}), 1, valid_to, -1) AS (day, step)",
        )
        .filter(f"day <= {end}")
        .groupBy("currency_id", "day")
        .agg(
            *named_exprs(
                accounts="sum(step)",
                with_overdraft="sum(IF(allowed_overdraft > 0, step, 0))",
                overdraft=sum_or_zero("step * allowed_overdraft"),
                begun="count_if(step = 1 AND valid_from = day)",
            )
        )
    )
    window = "OVER (PARTITION BY currency_id ORDER BY day)"
    cumulative_totals = deltas.selectExpr(
        "currency_id",
        "day",
        "begun",
        f"sum(accounts) {window} AS accounts",
        f"sum(with_overdraft) {window} AS accounts_with_overdraft",
        f"{round_to_cents(f'sum(overdraft) {window}')} AS total_overdraft",
        f"coalesce(lead(day) {window} - 1, {end}) AS holds_through",
    )
    return (
        cumulative_totals.filter("accounts > 0")
        .selectExpr("*", "explode(sequence(day, holds_through)) AS date_key")
        .selectExpr(
            "date_key",
            "currency_id",
            "accounts",
            "accounts_with_overdraft",
            "IF(date_key = day, begun, 0) AS new_versions",
            "total_overdraft",
        )
    )
