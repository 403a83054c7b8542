"""Run full loads of dimension tables and alter existing ones."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from ledgerstar.bank.accounts import get_all_accounts
from ledgerstar.bank.star import (
    ACCOUNT_OWNERSHIP,
    DIM_ACCOUNT,
    DIM_DATE,
    DIMENSIONS,
    FACT_ACCOUNT_MONTH,
    Dimension,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.operators.calendar import build_calendar
from ledgerstar.operators.constraints import ConstraintViolation, profile_rows
from ledgerstar.operators.history import (
    HISTORY_COLUMNS,
    fill_missing_history,
    with_open_history,
)
from ledgerstar.operators.ordering import assign_surrogate_keys
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import BankSources
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import PendingWrite, Table, Warehouse

log = logging.getLogger(__name__)


def draft_dimension(
    table: Table, dimension: Dimension, sources: BankSources, history: bool = True
) -> PendingWrite:
    """Validate a dimension's source rows, assign surrogate keys, and write without publishing.

    Keys start at 1 in natural key order. A duplicate natural key or a null in a required column
    fails the load. Strings longer than their declared length are logged and stored untruncated.
    """
    spec, source_df = dimension.spec, dimension.source_rows(sources)
    profile = profile_rows(source_df, spec.schema, dimension.natural_key)
    if profile.repeated_keys:
        message = f"{profile.repeated_keys} rows repeat a {dimension.natural_key}"
        raise ConstraintViolation(f"{spec.name}: {message}")
    if profile.nulls:
        raise ConstraintViolation(
            f"{spec.name}: nulls in required columns: {profile.nulls}"
        )
    if profile.too_long:
        log.warning(
            "%s: rows with text longer than declared: %s", spec.name, profile.too_long
        )

    source_df = source_df.select(
        *[name for name in source_df.columns if name in spec.schema.names]
    )
    keyed_df = assign_surrogate_keys(
        source_df,
        dimension.surrogate_key,
        [dimension.natural_key],
        row_count=profile.row_count,
    )
    if history:
        return table.write(
            with_open_history(keyed_df), spec.with_columns(HISTORY_COLUMNS).ddl
        )
    return table.write(keyed_df, spec.ddl)


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    sources: BankSources,
    history: bool = True,
) -> Table:
    """Overwrite a dimension from its sources, adding SCD Type 2 columns if ``history`` is set.

    This reassigns the surrogate keys, so it fails while the fact table references the old ones.
    """
    if not warehouse.table(FACT_ACCOUNT_MONTH).is_empty:
        raise RuntimeError(
            f"The fact points to {dimension.spec.name}; reload the whole star"
        )
    table = warehouse.table(dimension.spec)
    table.publish(draft_dimension(table, dimension, sources, history))
    return table


def load_calendar(warehouse: Warehouse) -> Table:
    """Overwrite the date dimension."""
    table = warehouse.table(DIM_DATE)
    table.replace(build_calendar(warehouse.spark))
    return table


def draft_ownership(table: Table, sources: BankSources) -> PendingWrite:
    """Write the account table's foreign keys as ownership history that is valid for all time.

    The surrogate keys are unique but not necessarily consecutive.
    """
    key_expr = f"monotonically_increasing_id() AS {ACCOUNT_OWNERSHIP.surrogate_key}"
    accounts_df = get_all_accounts(sources).selectExpr("*", key_expr)
    return table.write(with_open_history(accounts_df))


def load_missing_ownership(warehouse: Warehouse, sources: BankSources) -> None:
    """Initialize the account ownership history if it does not exist."""
    table = warehouse.table(ACCOUNT_OWNERSHIP)
    if not table.exists:
        table.publish(draft_ownership(table, sources))


def load_missing_dimensions(warehouse: Warehouse, sources: BankSources) -> None:
    """Concurrently load any of the five dimensions that do not exist yet."""
    loaders = {
        d.spec: partial(load_dimension, warehouse, d, sources) for d in DIMENSIONS
    }
    loaders[DIM_DATE] = partial(load_calendar, warehouse)
    pending_loads = [
        loader for spec, loader in loaders.items() if not warehouse.table(spec).exists
    ]
    run_concurrently(
        warehouse.spark,
        *pending_loads,
        partial(load_missing_ownership, warehouse, sources),
    )


def enable_history(table: Table) -> None:
    """Add SCD Type 2 columns to a populated dimension and backfill its rows as valid for all time.

    Existing validity intervals are preserved, so this is safe to rerun or resume.
    """
    table.add_columns(HISTORY_COLUMNS)
    existing_df = table.read()
    if not existing_df.filter("valid_from IS NULL").isEmpty():
        table.replace(fill_missing_history(existing_df))


def add_inferred_accounts(warehouse: Warehouse, ledger: DataFrame) -> int:
    """Append an inferred member for each ledger account that is missing from the dimension.

    Inferred members have a non-null ``first_posted_at``. Returns the number of rows appended.
    """
    table = warehouse.table(DIM_ACCOUNT)
    table.add_columns("first_posted_at timestamp_ntz")
    missing_df = (
        ledger.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*named_exprs(first_posted_at="min(posted_at)"))
        .join(table.read(), "account_id", "left_anti")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        staged = scratch.stage(missing_df)
        if staged.row_count:
            keyed_df = assign_surrogate_keys(
                staged.rows,
                "account_key",
                ["account_id"],
                table.highest_key,
                staged.row_count,
            )
            table.append(with_open_history(keyed_df))
        return staged.row_count
