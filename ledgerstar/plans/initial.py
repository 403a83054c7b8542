"""Initial full load of the star schema from the operational tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from ledgerstar.bank.accounts import get_all_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import build_monthly_snapshot, posted_through
from ledgerstar.bank.star import (
    ACCOUNT_OWNERSHIP,
    DIM_DATE,
    DIMENSIONS,
    FACT_ACCOUNT_MONTH,
    LOAD_ID,
    STAR_TABLES,
    open_star,
)
from ledgerstar.operators.calendar import build_calendar
from ledgerstar.plans.brought_forward import BROUGHT_FORWARD
from ledgerstar.plans.dimensions import draft_dimension, draft_ownership
from ledgerstar.plans.facts import replace_fact
from ledgerstar.plans.history import ACCOUNT_LOG, CUSTOMER_LOG
from ledgerstar.plans.restate import ACCOUNT_MONTH_ACTIVITY
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import BankSources
from ledgerstar.storage.tables import PendingWrite, Table, TableSpec, Warehouse

# Incremental load state, which a full reload invalidates.
LOAD_STATE = (
    BROUGHT_FORWARD,
    ACCOUNT_MONTH_ACTIVITY,
    ACCOUNT_LOG.spec,
    CUSTOMER_LOG.spec,
)


def create_star_schema(warehouse: Warehouse) -> None:
    """Create empty, typed tables for the star schema, leaving existing tables unchanged."""
    run_concurrently(
        warehouse.spark, *[warehouse.table(spec).create for spec in STAR_TABLES]
    )


def run_initial_load(
    warehouse: Warehouse,
    sources: BankSources,
    load_day: date | None = None,
    load_id: str | None = None,
    alongside: Sequence[Callable[[Warehouse], object]] = (),
) -> None:
    """Rebuild the star schema from ledger rows posted through ``load_day`` (default: all rows).

    The tables and any writes by the ``alongside`` steps are published in one transaction. Until it
    commits, readers see the complete previous state, even if the load is interrupted or rejected.
    To resume an interrupted load, pass the same ``load_id``. Completed dimensions are reused, as is
    a fact table that was already written and validated, unless the sources have since changed.
    """
    load_id = load_id or uuid.uuid4().hex
    txn = warehouse.as_unit(load_id)
    if txn.is_committed:
        return
    create_star_schema(txn)
    for table in map(txn.table, LOAD_STATE):
        if table.exists:
            table.clear()

    def load_table(spec: TableSpec, write: Callable[[Table], PendingWrite]) -> None:
        table = txn.table(spec)
        if table.mark(LOAD_ID) != load_id:
            table.publish(write(table), marks={LOAD_ID: load_id})

    writers = {
        d.spec: partial(draft_dimension, dimension=d, sources=sources)
        for d in DIMENSIONS
    }
    writers[DIM_DATE] = lambda table: table.write(build_calendar(txn.spark))
    run_concurrently(
        txn.spark,
        *[partial(load_table, spec, write) for spec, write in writers.items()],
    )
    snapshot = build_monthly_snapshot(
        with_atm_flag(posted_through(sources.ledger, load_day), sources)
    )
    accounts = get_all_accounts(sources)
    run_concurrently(
        txn.spark,
        partial(
            replace_fact, txn, snapshot, accounts, resume_as=f"{load_id} {load_day}"
        ),
        partial(
            load_table, ACCOUNT_OWNERSHIP, partial(draft_ownership, sources=sources)
        ),
        *[partial(step, txn) for step in alongside],
    )
    txn.table(FACT_ACCOUNT_MONTH).set_marks({LOAD_ID: load_id})
    # Conflict check: fails if another job has concurrently published to one of the tables.
    open_star(txn)
    txn.commit()


def ensure_loaded(warehouse: Warehouse, sources: BankSources) -> None:
    """Run the initial load, unless the warehouse already has fact rows."""
    if warehouse.table(FACT_ACCOUNT_MONTH).is_empty:
        run_initial_load(warehouse, sources)
