"""Incremental load of the monthly fact table, driven by a watermark on the transaction date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerstar.bank.accounts import get_account_extract
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import (
    ACCOUNT_MONTH,
    arrived_by_predicate,
    dated_through,
    build_monthly_snapshot,
    filter_posted_after,
    posted_through,
)
from ledgerstar.bank.star import ACCOUNT_OWNERSHIP
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import ONE_DAY
from ledgerstar.operators.calendar import CALENDAR_START
from ledgerstar.operators.history import versions_on
from ledgerstar.operators.joins import fits_broadcast, lookup
from ledgerstar.plans.brought_forward import condensed_ledger, settled_through
from ledgerstar.plans.dimensions import load_missing_ownership
from ledgerstar.plans.facts import (
    MATCH_ACCOUNT_MONTH,
    REJECTED_ACCOUNT_MONTHS,
    lookup_keys_as_of,
    stage_change_set,
    read_dimensions,
    upsert_fact,
    with_keys,
)
from ledgerstar.plans.history import (
    ACCOUNT_LOG,
    accounts_merged_on,
    merge_accounts,
    merge_customers,
)
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.watermark import read_watermark, set_watermark
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import ARRIVAL_PARTITION, BankSources
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import Warehouse


def go_live(
    warehouse: Warehouse,
    sources: BankSources,
    load_day: date,
    load_id: str | None = None,
) -> None:
    """Run the initial load on rows posted through ``load_day`` and initialize incremental state."""
    setup_steps = [
        partial(
            condensed_ledger, ledger=sources.ledger, first_month=_month_after(load_day)
        ),
        partial(set_watermark, day=load_day),
    ]
    run_initial_load(warehouse, sources, load_day, load_id, setup_steps)


def touched_months(ledger: DataFrame, watermark: date, workday: date) -> DataFrame:
    """Return the account-months with a posting dated after ``watermark`` and through ``workday``.

    ``new_rows`` counts those postings, and ``month_rows`` counts all postings a refresh must reread.
    """
    is_new = f"transaction_date > DATE'{watermark}'"
    return (
        dated_through(ledger, workday)
        .filter(
            f"account_id IS NOT NULL AND transaction_date >= DATE'{_month_after(watermark)}'"
        )
        .groupBy("account_id", *named_exprs(date_key="last_day(transaction_date)"))
        .agg(
            *named_exprs(
                first_new_date=f"min(IF({is_new}, transaction_date, NULL))",
                new_rows=f"count_if({is_new})",
                month_rows="count(*)",
            )
        )
        .filter("new_rows > 0")
    )


def refresh_fact(
    warehouse: Warehouse,
    sources: BankSources,
    workday: date,
    *,
    watermark: date | None = None,
    see_later_postings: bool = False,
    release_held: bool = False,
    match_on: Sequence[str] = MATCH_ACCOUNT_MONTH,
) -> int:
    """Recompute the account-months that have a posting dated after the watermark.

    The refresh reads postings both dated and posted through ``workday``; ``see_later_postings``
    also includes those posted later. Each affected month is fully recomputed and references the
    dimension versions valid on ``workday``. If that day's extract has been merged, only its
    accounts are refreshed. Otherwise, and during a backfill, all accounts are refreshed using
    their owners as of that day. With ``release_held``, quarantined months whose dimension members
    now all exist are also recomputed.

    Pass ``watermark`` to override the stored watermark and backfill closed months. If neither is
    set, everything is loaded. A workday on or before the watermark is a no-op. The stored watermark
    is updated last and only advances, so a refresh that fails at any point is safe to retry.

    Returns the number of fact rows written.
    """
    stored_watermark = read_watermark(warehouse)
    effective_watermark = max(
        watermark or stored_watermark or date.min, CALENDAR_START - ONE_DAY
    )
    if workday <= effective_watermark:
        return 0
    if (
        stored_watermark
        and workday < stored_watermark
        and _month_after(workday) <= workday
    ):
        raise ValueError(
            f"A repair that ends in mid-month would undo what was loaded to {stored_watermark}"
        )

    dimensions = read_dimensions(warehouse)
    first_month = _month_after(effective_watermark)
    ledger = posted_through(sources.ledger, None if see_later_postings else workday)
    accounts = None if watermark else accounts_merged_on(warehouse, workday)
    if accounts is None:
        load_missing_ownership(warehouse, sources)
        accounts = stored_accounts = versions_on(
            warehouse.read(ACCOUNT_OWNERSHIP), workday
        )
    else:
        stored_accounts = warehouse.table(ACCOUNT_LOG.spec).read({workday})
    keys = lookup_keys_as_of(accounts, dimensions, workday, skew_from=stored_accounts)
    has_new_postings = f"last_date > DATE'{effective_watermark}'"
    with ScratchSpace(warehouse.spark) as scratch:
        retry_months = None
        if release_held:
            keys = scratch.stage(keys).rows
            quarantined = warehouse.read(REJECTED_ACCOUNT_MONTHS).select(*ACCOUNT_MONTH)
            resolved = scratch.stage(
                with_keys(quarantined, keys).dropna().select(*ACCOUNT_MONTH)
            )
            retry_months = resolved.rows if resolved.row_count else None
        if watermark:
            # A backfill reads the ledger directly and leaves brought-forward balances unchanged.
            postings = ledger
        else:
            ledger = _select_refresh_postings(
                scratch, warehouse, ledger, first_month, retry_months
            )
            postings = condensed_ledger(warehouse, ledger, first_month)
        postings_to_date = dated_through(postings, workday)
        snapshot = build_monthly_snapshot(
            with_atm_flag(postings_to_date, sources),
            first_month,
            last_date="max(transaction_date)",
        )
        months = snapshot.filter(has_new_postings)
        if retry_months is not None:
            recomputed = _recompute_measures(
                retry_months, dated_through(ledger, workday), sources
            )
            months = months.unionByName(recomputed.filter(f"NOT {has_new_postings}"))
        changes = stage_change_set(scratch, with_keys(months, keys), workday)
        upsert_fact(warehouse, changes, match_on)
    if stored_watermark is None or stored_watermark < workday:
        set_watermark(warehouse, workday)
    return changes.counts.accepted


def run_workday(
    warehouse: Warehouse,
    sources: BankSources,
    workday: date,
    run_time: datetime | None = None,
    match_on: Sequence[str] = MATCH_ACCOUNT_MONTH,
) -> int:
    """Merge a workday's account extract, then refresh the fact table for those accounts.

    The watermark advances even for accounts missing from the extract, so run this only once the
    extract is complete. Returns the number of fact rows written.
    """
    accounts = get_account_extract(sources, workday)
    merge_accounts(warehouse, accounts, workday, run_time)
    if accounts_merged_on(warehouse, workday) is None:
        set_watermark(warehouse, max(workday, read_watermark(warehouse) or workday))
        return 0
    return refresh_fact(warehouse, sources, workday, match_on=match_on)


def run_night(
    warehouse: Warehouse,
    sources: BankSources,
    workday: date,
    run_time: datetime | None = None,
) -> int:
    """Run the nightly load: merge customers and accounts, refresh, and retry quarantined months.

    The steps share only persisted state, so a scheduler can also run them as separate tasks.
    Returns the number of fact rows written.
    """
    run_concurrently(
        warehouse.spark,
        partial(merge_customers, warehouse, sources, workday),
        partial(
            merge_accounts,
            warehouse,
            get_account_extract(sources, workday),
            workday,
            run_time,
        ),
    )
    return refresh_fact(warehouse, sources, workday, release_held=True)


def _select_refresh_postings(
    scratch: ScratchSpace,
    warehouse: Warehouse,
    ledger: DataFrame,
    first_month: date,
    retry_months: DataFrame | None,
) -> DataFrame:
    """Return the ledger rows needed for a refresh, staging them if that avoids repeated scans.

    Rolling balances forward and aggregating new months require the postings that arrived after the
    balances were settled. ``retry_months`` require the full history of their accounts.
    """
    settled_date = settled_through(warehouse)
    # Without usable balances, all rows are needed. Arrival partitions already let each step prune.
    if (
        not settled_date
        or settled_date >= first_month
        or ARRIVAL_PARTITION in ledger.columns
    ):
        return ledger
    if retry_months is None:
        needs_roll_forward = settled_date < first_month - ONE_DAY
        return (
            scratch.stage(filter_posted_after(ledger, settled_date)).rows
            if needs_roll_forward
            else ledger
        )
    accounts = retry_months.selectExpr("account_id", "true AS _is_released").distinct()
    # Shuffling every ledger column would cost more than the scans it saves.
    if not fits_broadcast(accounts):
        return ledger
    flagged = lookup(ledger, accounts, "account_id")
    required_postings = flagged.filter(
        f"_is_released OR NOT {arrived_by_predicate(ledger, settled_date)}"
    )
    return scratch.stage(required_postings.select(ledger.columns)).rows


def _recompute_measures(
    months: DataFrame, ledger: DataFrame, sources: BankSources
) -> DataFrame:
    """Recompute measures for the given account-months from the full history of only their accounts."""
    accounts = months.select("account_id").distinct()
    postings = lookup(ledger, accounts, "account_id", "left_semi", spread_by="id")
    snapshot = build_monthly_snapshot(
        with_atm_flag(postings, sources), last_date="max(transaction_date)"
    )
    return snapshot.join(months, list(ACCOUNT_MONTH), "left_semi")


def _month_after(watermark: date) -> date:
    """Return the first day of the month containing the day after ``watermark``."""
    return (watermark + ONE_DAY).replace(day=1)
