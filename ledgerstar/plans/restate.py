"""Incremental load of the monthly fact by arrival date, with support for late-arriving postings.

A late-arriving posting changes its own month and every later balance of its account. To restate
those without rescanning the ledger, the warehouse stores monthly and all-time additive measures
for the postings applied so far. A balance is the account's total minus all later months, so a load
skips months before the earliest affected one and writes only changed rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import (
    activity_sum_exprs,
    combine_activity,
    monthly_activity,
    filter_posted_after,
    posted_through,
)
from ledgerstar.bank.star import (
    ACCOUNT_OWNERSHIP,
    CUSTOMER,
    DIMENSIONS,
    FACT_ACCOUNT_MONTH,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import round_to_cents
from ledgerstar.operators.calendar import in_calendar
from ledgerstar.operators.history import END_OF_TIME, WAS_VALID, backdate_first_versions
from ledgerstar.operators.joins import hint_peer_join, lookup
from ledgerstar.operators.sizing import estimate_task_count
from ledgerstar.plans.dimensions import load_missing_ownership
from ledgerstar.plans.facts import (
    REJECTED_ACCOUNT_MONTHS,
    stage_change_set,
    read_dimensions,
    upsert_fact,
    with_month_end_keys,
)
from ledgerstar.sources.tables import BankSources
from ledgerstar.storage.pruning import read_since
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import CommitMetadata, Table, TableSpec, Warehouse

# Each account's all-time totals are stored with END_OF_TIME as a sentinel date key.
ACCOUNT_MONTH_ACTIVITY = TableSpec(
    "integration",
    "account_activity",
    """account_id bigint NOT NULL, date_key date NOT NULL, known_amounts bigint,
       inflow_transactions_quantity bigint, inflow_amount decimal(28,6),
       outflow_transactions_quantity bigint, outflow_amount decimal(28,6),
       outflow_transactions_quantity_atm bigint, outflow_amount_atm decimal(28,6)""",
    partition_by="date_key",
    sort_by="account_id",
)
ARRIVAL_WATERMARK = "posted_through"
# Each load appends one row per account-month. Partitions are compacted after this many loads.
LOADS_BEFORE_COMPACTION = 16
# Metadata from the last restatement: max surrogate key per history table, and output versions.
_KEYS_SEEN = "keys_seen"
_LEFT_AT = "left_at"
_NATURAL_KEYS = {
    ACCOUNT_OWNERSHIP: "account_id",
    **{d.spec: d.natural_key for d in DIMENSIONS},
}


def require_activity(warehouse: Warehouse) -> None:
    """Raise if the fact is loaded but the activity table needed to update its balances is empty."""
    is_loaded = not warehouse.table(FACT_ACCOUNT_MONTH).is_empty
    if is_loaded and warehouse.table(ACCOUNT_MONTH_ACTIVITY).is_empty:
        raise RuntimeError(
            "Restate the fact through the day before these postings begin first"
        )


def apply_postings(
    warehouse: Warehouse,
    sources: BankSources,
    postings: DataFrame,
    marks: CommitMetadata,
    updated_customers: DataFrame | None = None,
) -> int:
    """Apply postings to the fact, restating each account from its earliest affected month.

    Each account-month references the owner, currency, officer and dimension versions valid at month
    end. If any is missing, the row is quarantined and excluded from the fact. Months affected by
    versions added since the last call, or by invalidated versions of ``updated_customers``, are
    also restated. The result is therefore independent of how postings and changes are batched.

    ``marks`` is committed as metadata on the activity table in the final write. Callers use it to
    check whether these postings were already applied; retrying before that commit is safe. Returns
    the number of fact rows written.
    """
    dimensions = read_dimensions(warehouse)
    load_missing_ownership(warehouse, sources)
    history_tables = {spec: warehouse.table(spec) for spec in _NATURAL_KEYS}
    ownership = history_tables[ACCOUNT_OWNERSHIP].read()
    activity = warehouse.table(ACCOUNT_MONTH_ACTIVITY)
    if to_compact := activity.partitions_with(LOADS_BEFORE_COMPACTION):
        activity.replace_partitions(
            combine_activity(activity.read(to_compact)), to_compact
        )
    draft = activity.write(monthly_activity(with_atm_flag(postings, sources)))
    new_activity = activity.read_draft(draft)

    versions = (
        [] if activity.is_empty else list(_added_versions(history_tables, activity))
    )
    # Only a new version or another type of load can change a month's quarantine status.
    recheck_quarantine = bool(versions) or activity.mark(_LEFT_AT) != _output_versions(
        warehouse
    )
    if updated_customers is not None:
        invalidated = (
            dimensions[CUSTOMER]
            .filter(f"NOT {WAS_VALID}")
            .select("customer_id", "valid_from")
        )
        versions.append(invalidated.join(updated_customers, "customer_id", "left_semi"))
    with ScratchSpace(warehouse.spark) as scratch:
        totals = scratch.stage(_account_totals(new_activity)).rows
        totals_draft = activity.write(totals, regroup=False)
        affected = totals.select("account_id", "since")
        if versions:
            affected_dfs = [
                affected,
                *(_accounts(version, ownership) for version in versions),
            ]
            by_account = reduce(DataFrame.union, affected_dfs).groupBy("account_id")
            affected = scratch.stage(
                by_account.agg(*named_exprs(since="min(since)"))
            ).rows
        recent = (
            read_since(activity, affected)
            .union(new_activity)
            .union(activity.conform(totals))
        )
        num_tasks = estimate_task_count(recent)
        recent = recent.repartition(num_tasks, "account_id")
        balances = _with_closing_balances(
            recent if activity.is_empty else combine_activity(recent)
        )
        owners = scratch.stage(
            ownership.join(hint_peer_join(affected), "account_id", "left_semi")
        ).rows
        changes = stage_change_set(
            scratch, with_month_end_keys(balances, owners, dimensions, num_tasks)
        )
        upsert_fact(
            warehouse,
            changes,
            may_release=recheck_quarantine,
            withdraw_held=recheck_quarantine,
        )
    max_keys = {spec.name: table.highest_key for spec, table in history_tables.items()}
    state = {
        ARRIVAL_WATERMARK: None,
        _KEYS_SEEN: max_keys,
        _LEFT_AT: _output_versions(warehouse),
    }
    activity.publish(
        draft, [*activity.version.folders, *totals_draft.folders], {**state, **marks}
    )
    return changes.counts.accepted


def restate_by_arrival(
    warehouse: Warehouse, sources: BankSources, workday: date
) -> int:
    """Apply postings that arrived since the last run, through ``workday``, for any transaction date.

    The result matches a full load of the ledger as of ``workday``. The first run is a full load.
    Returns the number of fact rows written.
    """
    activity = warehouse.table(ACCOUNT_MONTH_ACTIVITY)
    watermark = activity.day_mark(ARRIVAL_WATERMARK)
    if not (activity.is_empty or watermark):
        raise RuntimeError(
            "Postings were added in another way, which this would count again"
        )
    if watermark and workday <= watermark:
        return 0
    postings = posted_through(filter_posted_after(sources.ledger, watermark), workday)
    return apply_postings(
        warehouse, sources, postings, {ARRIVAL_WATERMARK: workday.isoformat()}
    )


def _output_versions(warehouse: Warehouse) -> list[int]:
    outputs = FACT_ACCOUNT_MONTH, REJECTED_ACCOUNT_MONTHS
    return [warehouse.table(spec).version.number for spec in outputs]


def _account_totals(activity: DataFrame) -> DataFrame:
    """Sum each account's activity across all months, with its earliest month as ``since``."""
    measures = named_exprs(
        date_key=END_OF_TIME, since="min(date_key)", **activity_sum_exprs(activity)
    )
    return activity.groupBy("account_id").agg(*measures)


def _with_closing_balances(activity: DataFrame) -> DataFrame:
    """Add ``current_balance`` to each account-month.

    The input must include all later months and the totals row for each account. Rounding to cents
    is applied last. The balance is null until the account's first non-null amount.
    """

    def cumulative_sum(measure: str) -> str:
        later_rows = (
            "ORDER BY date_key DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        signed = f"IF(date_key = {END_OF_TIME}, {measure}, -({measure}))"
        return f"sum({signed}) OVER (PARTITION BY account_id {later_rows})"

    balance = round_to_cents(cumulative_sum("inflow_amount + outflow_amount"))
    balance_or_null = (
        f"IF({cumulative_sum('known_amounts')} > 0, {balance}, NULL) AS current_balance"
    )
    return activity.selectExpr("*", balance_or_null).filter(in_calendar("date_key"))


def _added_versions(
    history_tables: dict[TableSpec, Table], activity: Table
) -> Iterator[DataFrame]:
    """Yield the natural key and ``valid_from`` of new versions, for each table that has any."""
    for spec, table in history_tables.items():
        last_key = activity.mark(_KEYS_SEEN)[spec.name]
        natural_key = _NATURAL_KEYS[spec]
        if table.highest_key > last_key:
            added = backdate_first_versions(table.read(), natural_key).filter(
                f"{spec.surrogate_key} > {last_key}"
            )
            yield added.select(natural_key, "valid_from")


def _accounts(versions: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return the accounts affected by ``versions``, with the date to restate each from."""
    natural_key = versions.columns[0]
    if natural_key == "account_id":
        return versions
    earliest_changes = versions.groupBy(natural_key).agg(
        *named_exprs(since="min(valid_from)")
    )
    join_options = {"spread_by": "account_id", "where": "since < valid_to"}
    affected = lookup(ownership, earliest_changes, natural_key, "inner", **join_options)
    return affected.select("account_id", "since")
