"""Monthly and daily account balances and flows.

The ledger is read once and aggregated before any other processing. After that, even the busiest
account has one row per month or day, so windows and joins by account are not skewed.

Most accounts have only a few postings a month, so map-side aggregation would hold nearly one group
per posting. The postings are therefore repartitioned into partitions of bounded size first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import ONE_DAY, on_or_before
from ledgerstar.functions.money import running_total, round_to_cents, sum_or_zero
from ledgerstar.operators.calendar import CALENDAR_END, CALENDAR_START, in_calendar
from ledgerstar.operators.sizing import estimate_task_count
from ledgerstar.sources.tables import ARRIVAL_PARTITION

ACCOUNT_MONTH = ("account_id", "date_key")

# Aggregates over postings. Outflows stay negative; zero and null amounts count as neither flow.
FLOW_AMOUNTS = {
    "inflow_amount": sum_or_zero("amount", "amount > 0"),
    "outflow_amount": sum_or_zero("amount", "amount < 0"),
}
_FLOWS = {
    "inflow_transactions_quantity": "count_if(amount > 0)",
    "inflow_amount": FLOW_AMOUNTS["inflow_amount"],
    "outflow_transactions_quantity": "count_if(amount < 0)",
    "outflow_amount": FLOW_AMOUNTS["outflow_amount"],
}
_ATM_FLOWS = {
    "outflow_transactions_quantity_atm": "count_if(amount < 0 AND is_atm)",
    "outflow_amount_atm": sum_or_zero("amount", "amount < 0 AND is_atm"),
}
MEASURES = ("current_balance", *_FLOWS, *_ATM_FLOWS)

# Aggregates that roll up rows already aggregated with FLOW_AMOUNTS.
FLOW_TOTALS = {name: sum_or_zero(name) for name in FLOW_AMOUNTS}


def posted_through(ledger: DataFrame, day: date | None) -> DataFrame:
    """Return the ledger as of the end of ``day``, or the full ledger if ``day`` is None."""
    return ledger if day is None else ledger.filter(arrived_by_predicate(ledger, day))


def filter_posted_after(ledger: DataFrame, day: date | None) -> DataFrame:
    """Return postings that arrived after ``day``, or all postings if ``day`` is None."""
    return (
        ledger
        if day is None
        else ledger.filter(f"NOT {arrived_by_predicate(ledger, day)}")
    )


def dated_through(ledger: DataFrame, day: date) -> DataFrame:
    """Return postings with a transaction date on or before ``day``, excluding null dates."""
    return ledger.filter(f"transaction_date <= DATE'{day}'")


def filter_to_calendar_range(ledger: DataFrame) -> DataFrame:
    """Return postings with a transaction date within the calendar range."""
    return ledger.filter(in_calendar("transaction_date"))


def aggregate_by_account_month(
    postings: DataFrame, *keys: str, **measures: str
) -> DataFrame:
    """Aggregate ``measures`` by ``account_id``, calendar month (``date_key``) and ``keys``."""
    return (
        filter_to_calendar_range(postings.filter("account_id IS NOT NULL"))
        .groupBy(
            "account_id", *named_exprs(date_key="last_day(transaction_date)"), *keys
        )
        .agg(*named_exprs(**measures))
    )


def monthly_activity(
    postings: DataFrame, first_month: date = CALENDAR_START, **further: str
) -> DataFrame:
    """Compute the additive measures per account and month, keyed by the month-end date.

    Postings dated before ``first_month`` only affect later balances, so they are rolled up into one
    row per account, dated the day before it. ATM measures are included if the postings have an
    ``is_atm`` column. Extra keyword arguments are additional aggregate expressions.
    """
    date_key_expr = (
        f"greatest(last_day(transaction_date), DATE'{first_month - ONE_DAY}')"
    )
    flows = {**_FLOWS, **_ATM_FLOWS} if "is_atm" in postings.columns else _FLOWS
    valid_postings = dated_through(
        postings.filter("account_id IS NOT NULL"), CALENDAR_END
    )
    keyed_postings = valid_postings.withColumn("date_key", F.expr(date_key_expr))
    # With a later first_month, a busy account's whole history shares one hot key. Skip the
    # repartition in that case so it is aggregated map-side.
    if first_month <= CALENDAR_START:
        keyed_postings = keyed_postings.repartition(
            estimate_task_count(postings), *ACCOUNT_MONTH
        )
    measures = named_exprs(known_amounts="count(amount)", **flows, **further)
    return keyed_postings.groupBy(*ACCOUNT_MONTH).agg(*measures)


def activity_sum_exprs(activity: DataFrame) -> dict[str, str]:
    """Return the aggregate expressions that sum rows of :func:`monthly_activity`."""
    return {
        name: sum_or_zero(name) if data_type.startswith("decimal") else f"sum({name})"
        for name, data_type in activity.drop(*ACCOUNT_MONTH).dtypes
    }


def combine_activity(activity: DataFrame) -> DataFrame:
    """Sum the :func:`monthly_activity` of several sets of postings by account and month."""
    return activity.groupBy(*ACCOUNT_MONTH).agg(
        *named_exprs(**activity_sum_exprs(activity))
    )


def with_closing_balance(
    activity: DataFrame, first_month: date = CALENDAR_START
) -> DataFrame:
    """Add ``current_balance`` to :func:`monthly_activity` and drop months before ``first_month``.

    The balance is rounded to cents only after summing. It is null until the first non-null amount.
    """
    net_amount = "CASE WHEN known_amounts > 0 THEN inflow_amount + outflow_amount END"
    balance = round_to_cents(running_total(net_amount, "account_id", "date_key"))
    monthly_balances = activity.selectExpr("*", f"{balance} AS current_balance")
    return monthly_balances.filter(f"date_key >= DATE'{first_month}'").drop(
        "known_amounts"
    )


def build_monthly_snapshot(
    postings: DataFrame, first_month: date = CALENDAR_START, **further: str
) -> DataFrame:
    """Compute each account's closing balance and flows for every calendar month with a posting."""
    return with_closing_balance(
        monthly_activity(postings, first_month, **further), first_month
    )


def aggregate_daily_activity(postings: DataFrame, **measures: str) -> DataFrame:
    """Aggregate ``measures`` by ``account_id`` and ``transaction_date``, excluding null keys."""
    valid_postings = postings.filter(
        "account_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    keys = "account_id", "transaction_date"
    return (
        valid_postings.repartition(estimate_task_count(postings), *keys)
        .groupBy(*keys)
        .agg(*named_exprs(**measures))
    )


def closing_balances(postings: DataFrame) -> DataFrame:
    """Compute each account's unrounded ``closing_balance`` per ``balance_date`` with a posting.

    The balance is valid through the day before ``next_date``, which is null on the last row.
    """
    daily_activity = aggregate_daily_activity(
        postings, transactions="count(*)", net_amount=sum_or_zero("amount")
    )
    by_account = daily_activity.repartition(estimate_task_count(postings), "account_id")
    return by_account.withColumnRenamed("transaction_date", "balance_date").selectExpr(
        "*",
        f"{running_total('net_amount', 'account_id', 'balance_date')} AS closing_balance",
        "lead(balance_date) OVER (PARTITION BY account_id ORDER BY balance_date) AS next_date",
    )


def arrived_by_predicate(ledger: DataFrame, day: date) -> str:
    """Return a SQL predicate matching postings that had arrived by the end of ``day``."""
    if ARRIVAL_PARTITION in ledger.columns:
        return f"{ARRIVAL_PARTITION} <= DATE'{day}'"
    return on_or_before("posted_at", day)
