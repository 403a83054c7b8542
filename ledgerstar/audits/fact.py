"""Ledger reconciliation and internal consistency checks for the monthly fact table.

The first three functions take the fact table as a DataFrame with ``account_id``, so they can run
against a live warehouse. The others build the fact table from the sources before checking it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_complete_accounts, with_completeness
from ledgerstar.bank.schedule import INITIAL_LOAD_DAY, REPORT_DAY
from ledgerstar.bank.snapshot import (
    ACCOUNT_MONTH,
    FLOW_AMOUNTS,
    FLOW_TOTALS,
    with_closing_balance,
    dated_through,
    monthly_activity,
)
from ledgerstar.bank.star import FACT_ACCOUNT_MONTH
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import on_or_before
from ledgerstar.functions.money import (
    TOTAL_TYPE,
    running_total,
    round_to_cents,
    sum_or_zero,
)
from ledgerstar.operators.calendar import in_calendar
from ledgerstar.plans.initial import ensure_loaded
from ledgerstar.sources.tables import BankSources, open_sources
from ledgerstar.storage.tables import Warehouse

# Each of the two balances compared has a rounding error of up to half a cent.
ROUNDING_TOLERANCE = "0.01"
_MEASURES_STRUCT = f"""struct({round_to_cents("current_balance")} AS current_balance,
                      CAST(inflow_amount AS {TOTAL_TYPE}) AS inflow_amount,
                      CAST(outflow_amount AS {TOTAL_TYPE}) AS outflow_amount)"""


def reconcile(fact: DataFrame, sources: BankSources) -> DataFrame:
    """Return ledger control totals by month and disposition, joined to the fact table's totals."""
    disposition = f"""CASE WHEN is_complete IS NULL THEN 'no_account'
                           WHEN date_key IS NULL THEN 'no_date'
                           WHEN NOT {in_calendar("date_key")} THEN 'outside_calendar'
                           WHEN NOT is_complete THEN 'missing_member'
                           ELSE 'loaded' END"""
    ledger_totals = (
        sources.ledger.groupBy(
            "account_id", *named_exprs(date_key="last_day(transaction_date)")
        )
        .agg(*named_exprs(row_count="count(*)", **FLOW_AMOUNTS))
        .join(with_completeness(sources), "account_id", "left")
        .groupBy("date_key", *named_exprs(disposition=disposition))
        .agg(*named_exprs(row_count="sum(row_count)", **FLOW_TOTALS))
    )
    fact_totals = fact.groupBy("date_key").agg(
        *named_exprs(
            disposition="'loaded'",
            fact_rows="count(*)",
            fact_net=sum_or_zero("inflow_amount + outflow_amount"),
        )
    )
    return ledger_totals.join(fact_totals, ["date_key", "disposition"], "full")


def find_stale_rows(fact: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the account-months in ``rebuilt`` that are 'missing' or 'changed' in ``fact``."""
    stored = fact.selectExpr(*ACCOUNT_MONTH, f"{_MEASURES_STRUCT} AS stored")
    expected = rebuilt.selectExpr(*ACCOUNT_MONTH, f"{_MEASURES_STRUCT} AS rebuilt")
    return _find_mismatches(expected.join(stored, list(ACCOUNT_MONTH), "left"))


def find_rollforward_gaps(fact: DataFrame) -> DataFrame:
    """Return fact rows whose balance differs from the previous balance plus the month's flows."""
    account_window = "OVER (PARTITION BY account_id ORDER BY date_key)"
    balance = round_to_cents("coalesce(current_balance, 0)")
    return (
        fact.selectExpr(
            *ACCOUNT_MONTH,
            f"lag(date_key) {account_window} AS previous_date_key",
            f"lag({balance}) {account_window} AS previous_balance",
            f"CAST(inflow_amount + outflow_amount AS {TOTAL_TYPE}) AS net_amount",
            f"{balance} AS current_balance",
        )
        .selectExpr(
            "*",
            f"CAST(current_balance - previous_balance - net_amount AS {TOTAL_TYPE}) AS gap",
        )
        .filter(f"abs(gap) > {ROUNDING_TOLERANCE}")
    )


def reconcile_ledger_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile all ledger rows to the fact table by month, with reasons for those not loaded.

    Loads the warehouse first if it has no fact table yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    ensure_loaded(warehouse, sources)
    return reconcile(warehouse.read(FACT_ACCOUNT_MONTH), sources)


def audit_stale_fact_rows(
    spark: SparkSession, source_dir: str, month_end: date = INITIAL_LOAD_DAY
) -> DataFrame:
    """Return account-months through ``month_end`` made stale by postings arriving after that day."""
    sources = open_sources(spark, source_dir)
    stale = _find_mismatches(
        _compute_stored_and_rebuilt(dated_through(sources.ledger, month_end), month_end)
    )
    return stale.join(get_complete_accounts(sources).select("account_id"), "account_id")


def audit_balance_rollforward(
    spark: SparkSession,
    source_dir: str,
    month_end: date = INITIAL_LOAD_DAY,
    workday: date = REPORT_DAY,
) -> DataFrame:
    """Find balance gaps in a fact table loaded on ``month_end`` and refreshed through ``workday``.

    A gap shows where late-arriving postings are included in a balance but not in any month's flows.
    """
    sources = open_sources(spark, source_dir)
    fact = (
        _compute_stored_and_rebuilt(dated_through(sources.ledger, workday), month_end)
        .selectExpr(
            *ACCOUNT_MONTH,
            f"IF(date_key > DATE'{month_end}', rebuilt, stored) AS figures",
        )
        .filter("figures IS NOT NULL")
        .select(*ACCOUNT_MONTH, "figures.*")
    )
    gaps = find_rollforward_gaps(fact)
    return gaps.join(get_complete_accounts(sources).select("account_id"), "account_id")


def _compute_stored_and_rebuilt(ledger: DataFrame, load_day: date) -> DataFrame:
    """Compute each account-month's measures as ``stored`` on ``load_day`` and as ``rebuilt``.

    ``stored`` is null if no posting had arrived by then. Both come from a single ledger scan.
    """
    was_posted = on_or_before("posted_at", load_day)
    activity = monthly_activity(
        ledger,
        was_loaded=f"bool_or({was_posted})",
        net_then=f"sum(IF({was_posted}, amount, NULL))",
        inflow_then=sum_or_zero("amount", f"amount > 0 AND {was_posted}"),
    )
    stored_balance = round_to_cents(running_total("net_then", "account_id", "date_key"))
    stored_struct = f"""struct(balance_then AS current_balance, inflow_then AS inflow_amount,
                        CAST(coalesce(net_then, 0) - inflow_then AS {TOTAL_TYPE}) AS outflow_amount)"""
    return with_closing_balance(
        activity.selectExpr("*", f"{stored_balance} AS balance_then")
    ).selectExpr(
        *ACCOUNT_MONTH,
        f"IF(was_loaded, {stored_struct}, NULL) AS stored",
        f"{_MEASURES_STRUCT} AS rebuilt",
    )


def _find_mismatches(comparison_df: DataFrame) -> DataFrame:
    def delta_expr(measure: str) -> str:
        return (
            f"CAST(rebuilt.{measure} - coalesce(stored.{measure}, 0) AS {TOTAL_TYPE})"
        )

    return comparison_df.filter("stored IS DISTINCT FROM rebuilt").selectExpr(
        *ACCOUNT_MONTH,
        "IF(stored IS NULL, 'missing', 'changed') AS status",
        "stored.current_balance AS stored_balance",
        "rebuilt.current_balance AS rebuilt_balance",
        f"{delta_expr('inflow_amount')} AS inflow_delta",
        f"{delta_expr('outflow_amount')} AS outflow_delta",
    )
