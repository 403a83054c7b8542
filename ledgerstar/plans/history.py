"""Merge changes into stored slowly changing dimensions (SCDs).

Nightly batch merges and streaming jobs write to the same change logs, so a late-arriving change
can be applied in the correct order regardless of which kind of load stored the later changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerstar.bank.accounts import ACCOUNT_HISTORY, OWNERSHIP_HISTORY
from ledgerstar.bank.customers import (
    EDIT_ORDER,
    NIGHTLY_CUSTOMER_HISTORY,
    with_city,
    with_validation_errors,
)
from ledgerstar.bank.star import ACCOUNT_OWNERSHIP, DIM_ACCOUNT, DIM_CUSTOMER
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import on_or_before
from ledgerstar.operators.changes import (
    delete_matching,
    last_per_group,
    update_from,
    upsert_by_key,
)
from ledgerstar.operators.constraints import ConstraintViolation, enforce
from ledgerstar.operators.history import (
    BEGINNING_OF_TIME,
    WAS_VALID,
    HistoryRules,
    apply_changes,
    history_violations,
    versions_on,
)
from ledgerstar.operators.joins import hint_peer_join
from ledgerstar.operators.ordering import assign_surrogate_keys
from ledgerstar.plans.customers import REJECTED_CUSTOMER_UPDATES
from ledgerstar.plans.deliveries import append_new_rows
from ledgerstar.plans.dimensions import enable_history
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import (
    ACCOUNT_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    BankSources,
)
from ledgerstar.storage.pruning import read_since
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import (
    PendingWrite,
    CommitMetadata,
    Table,
    TableSpec,
    Warehouse,
)

_CHANGE_LOG_COLUMNS = (
    "valid_from date NOT NULL, modified_date timestamp_ntz, load_no int NOT NULL"
)


@dataclass(frozen=True)
class ChangeLog:
    """A feed's daily change log. The last row by ``order`` applies for each natural key and day."""

    spec: TableSpec
    order: Sequence[str]

    def write(self, table: Table, changes: DataFrame) -> PendingWrite:
        """Write changes to the log table without publishing them."""
        return table.write(
            changes.selectExpr("*", f"{table.version.number} AS load_no")
        )

    def last_of_day(self, changes: DataFrame) -> DataFrame:
        """Deduplicate changes, keeping the latest row for each natural key and day."""
        return last_per_group(changes, [self.spec.sort_by, "valid_from"], self.order)


ACCOUNT_LOG = ChangeLog(
    TableSpec(
        "integration",
        "account_changes",
        f"account_id bigint NOT NULL, {ACCOUNT_ATTRIBUTES}, {_CHANGE_LOG_COLUMNS}",
        partition_by="valid_from",
        sort_by="account_id",
    ),
    order=("load_no",),
)
CUSTOMER_LOG = ChangeLog(
    TableSpec(
        "integration",
        "customer_changes",
        f"""customer_id bigint NOT NULL, update_id bigint, {CUSTOMER_ATTRIBUTES}, city_name string,
            region string, population decimal(10,3), {_CHANGE_LOG_COLUMNS}""",
        partition_by="valid_from",
        sort_by="customer_id",
    ),
    order=("modified_date", "update_id"),
)


def merge_changes(
    table: Table,
    changes: DataFrame,
    rules: HistoryRules,
    marks: CommitMetadata | None = None,
) -> int:
    """Merge one or more days of changes into a dimension and return the number of versions added.

    See :func:`ledgerstar.operators.history.apply_changes` for the rules. The merge fails if a
    natural key has multiple changes on one day, or if the result has duplicate keys or inconsistent
    validity intervals. Expired and new versions are published atomically, so every member always
    has a current version.

    The merge already scans every member, so it also compacts the dimension. The many subsequent
    reads are then plain scans that do not need to broadcast the keys of all earlier changes.
    """
    merged = apply_changes(versions_on(_versions(table), None), changes, rules)
    added_count = _upsert_versions(
        table, merged.filter("is_changed OR is_ambiguous"), rules, marks
    )
    table.fold()
    return added_count


def merge_out_of_order_changes(
    table: Table,
    changes: DataFrame,
    rules: HistoryRules,
    change_log: ChangeLog,
    log_table: Table,
    initial_rows: DataFrame,
    marks: CommitMetadata | None = None,
) -> int:
    """Merge changes that may predate entries in ``log_table``, which stores ``change_log``.

    Each member's history is rebuilt from its earliest new change, which for most members means
    applying only that change. A version whose start date is unchanged keeps its surrogate key, and
    an obsolete version is retained with an empty validity interval. ``initial_rows`` holds the
    members as initially loaded. Returns the number of versions added.
    """
    natural_key = rules.natural_key
    surrogate_key = rules.surrogate_key
    with ScratchSpace(table.spark) as scratch:
        start_dates = _find_rebuild_start_dates(scratch, changes, rules, log_table)
        source_changes = change_log.last_of_day(
            read_since(log_table, start_dates).union(changes)
        )
        affected = (
            _versions(table)
            .filter(WAS_VALID)
            .join(start_dates, natural_key)
            .filter("since <= valid_to")
        )
        existing = scratch.stage(affected).rows
        # Replay a version with no matching log entry in place of the change that created it.
        to_rebuild = existing.filter("valid_from >= since")
        unlogged = delete_matching(
            to_rebuild, source_changes, [natural_key, "valid_from"]
        )
        to_replay = _restore_initial_values(unlogged, initial_rows, rules).unionByName(
            source_changes, allowMissingColumns=True
        )
        rebuilt = apply_changes(
            existing.filter("valid_from < since"), to_replay, rules
        ).drop(surrogate_key)
        added_count = _upsert_versions(
            table, _diff_versions(existing, rebuilt, rules), rules, marks
        )
    if table.is_worth_folding():
        table.fold()
    return added_count


def merge_accounts(
    warehouse: Warehouse,
    accounts: DataFrame,
    workday: date,
    run_time: datetime | None = None,
) -> int:
    """Merge a snapshot of the account table, effective on ``workday``.

    Account number changes are overwritten (SCD Type 1), overdraft changes create a version (SCD
    Type 2), and new accounts are inserted. Accounts missing from the snapshot are not expired.
    Modified rows are stamped with ``run_time``, which defaults to now. If the ownership table
    exists, owners, currencies and officers are merged into it for the fact loads. Returns the
    number of account versions added.
    """
    changes = accounts.selectExpr(
        "*",
        f"DATE'{workday}' AS valid_from",
        f"TIMESTAMP_NTZ'{run_time or datetime.now()}' AS modified_date",
    )
    log_table = warehouse.table(ACCOUNT_LOG.spec)
    ownership = warehouse.table(ACCOUNT_OWNERSHIP)
    pending_write = ACCOUNT_LOG.write(log_table, changes)
    changes = log_table.read_draft(pending_write)
    merges = [
        partial(merge_changes, warehouse.table(DIM_ACCOUNT), changes, ACCOUNT_HISTORY)
    ]
    if ownership.exists:
        merges.append(partial(merge_changes, ownership, changes, OWNERSHIP_HISTORY))
    added_count, *_ = run_concurrently(warehouse.spark, *merges)
    log_table.append_draft(pending_write)
    return added_count


def merge_customers(warehouse: Warehouse, sources: BankSources, workday: date) -> int:
    """Merge each customer's latest update through ``workday``, effective on that day.

    Changes to the city or active flag create a version (SCD Type 2), and other columns are
    overwritten (SCD Type 1). Updates missing a required value are quarantined and never applied.
    The full feed is scanned because updates can arrive weeks late. Returns the number of versions
    added.
    """
    updates = with_validation_errors(
        sources.customer_updates.filter(on_or_before("changed_at", workday))
    )
    is_incomplete = "exists(problems, found -> found.problem = 'null')"
    log_table = warehouse.table(CUSTOMER_LOG.spec)
    complete_updates = updates.filter(f"NOT {is_incomplete}").drop("problems")
    latest = last_per_group(complete_updates, ["customer_id"], EDIT_ORDER)
    last_merged_exprs = named_exprs(
        merged="max(struct(modified_date AS changed_at, update_id))"
    )
    last_merged = (
        log_table.read().groupBy("customer_id").agg(*last_merged_exprs).hint("merge")
    )
    is_new = "merged IS NULL OR struct(changed_at, update_id) > merged"
    changes = with_city(
        latest.join(last_merged, "customer_id", "left").filter(is_new), sources.cities
    )
    dated_changes = changes.selectExpr(
        "*", f"DATE'{workday}' AS valid_from", "changed_at AS modified_date"
    )
    quarantine = warehouse.table(REJECTED_CUSTOMER_UPDATES)
    pending_write, _ = run_concurrently(
        warehouse.spark,
        lambda: CUSTOMER_LOG.write(log_table, dated_changes),
        lambda: append_new_rows(
            quarantine, updates.filter(is_incomplete).distinct(), "update_id"
        ),
    )
    dimension = warehouse.table(DIM_CUSTOMER)
    added_count = merge_changes(
        dimension, log_table.read_draft(pending_write), NIGHTLY_CUSTOMER_HISTORY
    )
    log_table.append_draft(pending_write)
    return added_count


def accounts_merged_on(warehouse: Warehouse, workday: date) -> DataFrame | None:
    """Return the account extract merged for ``workday``, or None if there was none."""
    log_table = warehouse.table(ACCOUNT_LOG.spec)
    return (
        ACCOUNT_LOG.last_of_day(log_table.read({workday}))
        if workday in log_table.partitions
        else None
    )


def _versions(table: Table) -> DataFrame:
    if "valid_to" not in table.schema.names:
        enable_history(table)
    return table.read()


def _find_rebuild_start_dates(
    scratch: ScratchSpace, changes: DataFrame, rules: HistoryRules, log_table: Table
) -> DataFrame:
    """Return the date (``since``) from which each changed member's history must be rebuilt.

    One blank value never overwrites another, so whether null or an empty string is stored depends
    on all prior changes. A member with late-arriving changes and a blank is therefore fully rebuilt.
    """
    natural_key = rules.natural_key
    any_blank = f"bool_or({rules.has_blank})"
    earliest = changes.groupBy(natural_key).agg(
        *named_exprs(since="min(valid_from)", is_blank=any_blank)
    )
    start_dates = scratch.stage(earliest, first_day="min(since)")
    if not rules.overwritten or all(
        day < start_dates.figures["first_day"] for day in log_table.partitions
    ):
        return start_dates.rows.drop("is_blank")
    late_members = (
        read_since(log_table, start_dates.rows)
        .groupBy(natural_key)
        .agg(*named_exprs(was_blank=any_blank))
    )
    since_expr = f"IF(was_blank IS NOT NULL AND (is_blank OR was_blank), {BEGINNING_OF_TIME}, since)"
    adjusted = start_dates.rows.join(late_members, natural_key, "left").select(
        natural_key, *named_exprs(since=since_expr)
    )
    return scratch.stage(adjusted).rows


def _restore_initial_values(
    versions: DataFrame, initial_rows: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Restore the original SCD Type 1 values in versions created by the initial load."""
    if not rules.overwritten:
        return versions
    is_initial = f"valid_from = {BEGINNING_OF_TIME}"
    initial_values = initial_rows.select(rules.natural_key, *rules.overwritten)
    restored = update_from(
        versions.filter(is_initial), initial_values, rules.natural_key
    )
    return restored.unionByName(versions.filter(f"NOT {is_initial}"))


def _diff_versions(
    existing: DataFrame, rebuilt: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Return the rows to upsert so that the existing versions match the rebuilt history."""
    join_keys = [rules.natural_key, "valid_from"]
    values_struct = f"struct({', '.join(rules.attributes)}, modified_date, valid_to)"
    return (
        existing.selectExpr(*join_keys, rules.surrogate_key, f"{values_struct} AS old")
        .join(
            rebuilt.selectExpr(*join_keys, "is_new_member", f"{values_struct} AS new"),
            join_keys,
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *join_keys,
            rules.surrogate_key,
            *(f"coalesce(new, old).{name} AS {name}" for name in rules.attributes),
            "coalesce(new, old).modified_date AS modified_date",
            "coalesce(new.valid_to, valid_from) AS valid_to",
            "is_new_member",
            "false AS is_ambiguous",
        )
    )


def _upsert_versions(
    table: Table, versions: DataFrame, rules: HistoryRules, marks: CommitMetadata | None
) -> int:
    """Assign missing surrogate keys, validate the affected histories, and upsert the versions."""
    natural_key = rules.natural_key
    surrogate_key = rules.surrogate_key
    existing = table.read()
    with ScratchSpace(table.spark) as scratch:
        staged = scratch.stage(
            versions,
            added=f"count_if({surrogate_key} IS NULL)",
            ambiguous=f"min(IF(is_ambiguous, {natural_key}, NULL))",
        )
        if (duplicate_key := staged.figures["ambiguous"]) is not None:
            message = (
                f"several source rows for {natural_key} {duplicate_key} on one day"
            )
            raise ConstraintViolation(f"{table.spec.name}: {message}")
        if not staged.row_count:
            table.set_marks(marks)
            return 0
        inserts = assign_surrogate_keys(
            staged.rows.filter(f"{surrogate_key} IS NULL"),
            surrogate_key,
            order_by=["valid_from", "is_new_member", natural_key],
            after=table.highest_key,
            row_count=staged.figures["added"],
        )
        updates = staged.rows.filter(f"{surrogate_key} IS NOT NULL")
        if untracked_columns := [
            name for name in existing.columns if name not in versions.columns
        ]:
            updates = hint_peer_join(updates).join(
                existing.select(surrogate_key, *untracked_columns), surrogate_key
            )
        pending_write = table.write_changes(
            updates.unionByName(inserts, allowMissingColumns=True), [surrogate_key]
        )
    written = table.read_draft(pending_write)
    histories = upsert_by_key(
        existing.join(written, natural_key, "left_semi"), written, [surrogate_key]
    )
    enforce(table.spec.name, history_violations(histories, rules))
    table.publish_changes(pending_write, marks)
    return staged.figures["added"]
