"""Account balances by month, by day and by posting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_complete_accounts, filter_known_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.schedule import MID_APRIL, REPORT_DAY
from ledgerstar.bank.snapshot import (
    ACCOUNT_MONTH,
    MEASURES,
    closing_balances,
    dated_through,
    build_monthly_snapshot,
)
from ledgerstar.bank.star import FACT_ACCOUNT_MONTH
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import months_crossed, quarter_end
from ledgerstar.functions.money import (
    TOTAL_TYPE,
    running_total,
    round_to_cents,
    sum_or_zero,
)
from ledgerstar.operators.calendar import CALENDAR_END, in_calendar
from ledgerstar.operators.constraints import conform_schema
from ledgerstar.operators.history import END_OF_TIME
from ledgerstar.operators.ordering import running_totals
from ledgerstar.sources.tables import open_sources


def month_to_date_snapshot(
    spark: SparkSession, source_dir: str, workday: date = MID_APRIL
) -> DataFrame:
    """Compute the fact's seven measures month to date, from postings dated through ``workday``."""
    sources = open_sources(spark, source_dir)
    postings = with_atm_flag(dated_through(sources.ledger, workday), sources)
    snapshot = build_monthly_snapshot(postings, first_month=workday.replace(day=1))
    conformed = conform_schema(
        filter_known_accounts(snapshot, sources), FACT_ACCOUNT_MONTH.schema
    )
    return conformed.select(*ACCOUNT_MONTH, *MEASURES)


def dense_monthly_balances(
    spark: SparkSession, source_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return month-end balances from each account's first active month, forward-filling gaps."""
    sources = open_sources(spark, source_dir)
    snapshot = build_monthly_snapshot(dated_through(sources.ledger, report_day))
    next_active = f"""coalesce(lead(date_key) OVER (PARTITION BY account_id ORDER BY date_key),
                               add_months(DATE'{report_day}', 1))"""
    return (
        filter_known_accounts(
            snapshot.selectExpr("*", f"{next_active} AS next_active"), sources
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, {months_crossed('date_key', 'next_active')} - 1)) AS idle",
        )
        .selectExpr(
            "account_id",
            "last_day(add_months(date_key, idle)) AS date_key",
            "idle = 0 AS has_activity",
            f"CAST(IF(idle = 0, inflow_amount + outflow_amount, 0) AS {TOTAL_TYPE}) AS net_amount",
            "current_balance",
        )
    )


def daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's closing balance and its ``valid_to`` for every day with a posting."""
    return closing_balances(open_sources(spark, source_dir).ledger).selectExpr(
        "* EXCEPT (next_date)", f"coalesce(next_date, {END_OF_TIME}) AS valid_to"
    )


def average_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average, min and max end-of-day balance over all days of each active month.

    Each balance is weighted by the number of days it is in effect, so inactive days need no rows.
    """
    sources = open_sources(spark, source_dir)
    prev_date = "lag(balance_date) OVER (PARTITION BY account_id ORDER BY balance_date)"
    balances = closing_balances(dated_through(sources.ledger, CALENDAR_END)).select(
        "account_id",
        "closing_balance",
        *named_exprs(
            date_key="last_day(balance_date)",
            days_held="datediff(least(next_date, last_day(balance_date) + 1), balance_date)",
            # The opening balance applies to the days before the month's first posting.
            opening_balance=f"CAST(closing_balance - net_amount AS {TOTAL_TYPE})",
            days_open=f"IF({prev_date} >= trunc(balance_date, 'month'), 0, day(balance_date) - 1)",
        ),
    )
    weighted_balance = (
        "closing_balance * tinyint(days_held) + opening_balance * tinyint(days_open)"
    )
    balance_args = "closing_balance, IF(days_open > 0, opening_balance, NULL)"
    overdrawn_days = (
        "IF(closing_balance < 0, days_held, 0) + IF(opening_balance < 0, days_open, 0)"
    )
    monthly_stats = (
        balances.filter(in_calendar("date_key"))
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            *named_exprs(
                average_balance=f"double(sum({weighted_balance})) / day(date_key)",
                min_balance=f"min(least({balance_args}))",
                max_balance=f"max(greatest({balance_args}))",
                days_overdrawn=f"int(sum({overdrawn_days}))",
            )
        )
    )
    return filter_known_accounts(monthly_stats, sources)


def running_balance_per_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each dated posting's statement line number and running balance, by date and id."""
    postings = (
        open_sources(spark, source_dir)
        .ledger.filter("account_id IS NOT NULL AND transaction_date IS NOT NULL")
        .select("id", "account_id", "transaction_date", "amount")
    )
    return running_totals(
        postings, "account_id", ["transaction_date", "id"], "amount"
    ).selectExpr(
        "id",
        "account_id",
        "position AS line_no",
        f"CAST(running_total AS {TOTAL_TYPE}) AS running_balance",
    )


def quarter_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quarter-end deposits and overdrawn balances per currency, including inactive accounts.

    Each account contributes only the delta since its previous active quarter. A running sum of the
    deltas per currency carries inactive accounts forward without generating a row per quarter.
    """
    sources = open_sources(spark, source_dir)
    balance = round_to_cents(running_total("net", "account_id", "quarter_end"))
    prev_balance = (
        "lag(balance, 1, 0) OVER (PARTITION BY account_id ORDER BY quarter_end)"
    )
    quarterly_balances = (
        dated_through(sources.ledger, CALENDAR_END)
        .groupBy(
            "account_id", *named_exprs(quarter_end=quarter_end("transaction_date"))
        )
        .agg(*named_exprs(net=sum_or_zero("amount")))
        .selectExpr("*", f"{balance} AS balance")
        .selectExpr("*", f"{prev_balance} AS previous")
    )
    deltas = (
        quarterly_balances.join(get_complete_accounts(sources), "account_id")
        .groupBy("currency_id", "quarter_end")
        .agg(
            *named_exprs(
                active_accounts="count(*)",
                deposits="sum(greatest(balance, 0) - greatest(previous, 0))",
                overdrawn_amount="sum(least(balance, 0) - least(previous, 0))",
                overdrawn_accounts="count_if(balance < 0) - count_if(previous < 0)",
            )
        )
    )

    def cumulative_sum(delta_col: str) -> str:
        return f"sum({delta_col}) OVER (PARTITION BY currency_id ORDER BY quarter_end)"

    return deltas.selectExpr(
        "currency_id",
        "quarter_end",
        "active_accounts",
        f"{round_to_cents(cumulative_sum('deposits'))} AS deposits",
        f"{round_to_cents(cumulative_sum('overdrawn_amount'))} AS overdrawn_amount",
        f"{cumulative_sum('overdrawn_accounts')} AS overdrawn_accounts",
    ).filter(in_calendar("quarter_end"))
