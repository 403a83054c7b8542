"""Account rules: reporting eligibility and slowly changing dimension (SCD) tracking."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from ledgerstar.bank.schedule import NIGHTLY_RUN
from ledgerstar.operators.history import HistoryRules, apply_changes, with_open_history
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import BankSources

ACCOUNT_HISTORY = HistoryRules(
    natural_key="account_id",
    surrogate_key="account_key",
    overwritten={"account_number": "''"},
    versioned={"allowed_overdraft": "0"},
)
OWNERSHIP_HISTORY = HistoryRules(
    natural_key="account_id",
    surrogate_key="ownership_key",
    versioned={"customer_id": None, "currency_id": None, "employee_id": None},
)


def get_all_accounts(sources: BankSources) -> DataFrame:
    """Return the account table with ``id`` renamed to ``account_id`` to match the ledger."""
    return sources.accounts.withColumnRenamed("id", "account_id")


def filter_known_accounts(df: DataFrame, sources: BankSources) -> DataFrame:
    """Keep rows whose account is in the account table. Expects input aggregated by account."""
    return df.join(get_all_accounts(sources), "account_id", "left_semi")


def with_completeness(sources: BankSources) -> DataFrame:
    """Return all accounts with ``is_complete``: whether customer, currency and employee exist."""
    accounts = flagged = get_all_accounts(sources)
    parent_tables = {
        "currency_id": sources.currencies,
        "employee_id": sources.employees,
        "customer_id": sources.customers,
    }
    for column, table in parent_tables.items():
        parent_keys = table.selectExpr(f"id AS {column}", f"true AS _known_{column}")
        flagged = lookup(
            flagged, parent_keys, column, spread_by="account_id", skew_from=accounts
        )
    is_complete_expr = " AND ".join(
        f"_known_{column} IS NOT NULL" for column in parent_tables
    )
    return flagged.selectExpr(*accounts.columns, f"{is_complete_expr} AS is_complete")


def get_complete_accounts(sources: BankSources) -> DataFrame:
    """Return accounts eligible for the fact table: their customer, currency and employee exist."""
    return with_completeness(sources).filter("is_complete").drop("is_complete")


def get_account_extract(sources: BankSources, workday: date) -> DataFrame:
    """Return a workday's distinct extract rows, in the schema of :func:`get_all_accounts`."""
    extract = sources.account_extracts.filter(f"workday = DATE'{workday}'")
    return extract.drop("workday").distinct().withColumnRenamed("id", "account_id")


def list_extract_workdays(sources: BankSources) -> list[date]:
    """Return the workdays that have an extract, in ascending order."""
    return sorted(
        day
        for (day,) in sources.account_extracts.select("workday").distinct().collect()
    )


def get_latest_accounts(sources: BankSources) -> DataFrame:
    """Return the latest extract in the account table's schema, or no rows if there is none."""
    workday = max(list_extract_workdays(sources), default=date.min)
    return get_account_extract(sources, workday).withColumnRenamed("account_id", "id")


def extracts_to_changes(extracts: DataFrame) -> DataFrame:
    """Convert distinct extract rows from any workdays to change records for ``ACCOUNT_HISTORY``."""
    return (
        extracts.distinct()
        .withColumnsRenamed({"id": "account_id", "workday": "valid_from"})
        .selectExpr(
            "*", f"to_timestamp_ntz(valid_from || ' {NIGHTLY_RUN}') AS modified_date"
        )
    )


def build_overdraft_history(sources: BankSources) -> DataFrame:
    """Build every account's SCD Type 2 overdraft history directly from the sources.

    Each version keeps the ``allowed_overdraft`` and ``currency_id`` of the row that created it.
    """
    rules = replace(ACCOUNT_HISTORY, overwritten={}, carried=("currency_id",))
    initial_versions = with_open_history(get_all_accounts(sources)).selectExpr(
        "*", "0 AS account_key"
    )
    extracts = sources.account_extracts.select("id", "workday", *rules.attributes)
    versions = apply_changes(initial_versions, extracts_to_changes(extracts), rules)
    return versions.select("account_id", *rules.attributes, "valid_from", "valid_to")
