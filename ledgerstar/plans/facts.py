"""Load account-months into the fact table: key lookup, quarantine, validation and writes."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.bank.accounts import OWNERSHIP_HISTORY
from ledgerstar.bank.snapshot import ACCOUNT_MONTH, MEASURES
from ledgerstar.bank.star import (
    ACCOUNT,
    DIM_DATE,
    DIMENSIONS,
    FACT_ACCOUNT_MONTH,
    Dimension,
)
from ledgerstar.operators.constraints import (
    conform_schema,
    enforce,
    foreign_key_violations,
    primary_key_violations,
    multi_foreign_key_violations,
)
from ledgerstar.operators.history import backdate_first_versions, valid_on, versions_on
from ledgerstar.operators.joins import (
    PEER_BROADCAST_FRACTION,
    hint_peer_join,
    fits_broadcast,
    lookup,
)
from ledgerstar.operators.ordering import assign_surrogate_keys
from ledgerstar.operators.sizing import stored_bytes
from ledgerstar.session import run_concurrently, create_small_dataframe
from ledgerstar.storage.files import Folder
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import PendingWrite, Table, TableSpec, Warehouse

# Quarantine table for account-months whose latest measures could not be loaded.
REJECTED_ACCOUNT_MONTHS = TableSpec(
    "integration",
    "rejected_account_months",
    """account_id bigint NOT NULL, date_key date NOT NULL, reason string NOT NULL,
       current_balance decimal(28,2), inflow_amount decimal(28,6), outflow_amount decimal(28,6),
       load_day date""",
)

# Alternative merge keys for upserts. With MATCH_FIVE_KEYS, a month whose account has a new
# version, owner, currency or officer keeps its old row and is double-counted.
MATCH_ACCOUNT_MONTH = ACCOUNT_MONTH
MATCH_FIVE_KEYS = (*(dimension.surrogate_key for dimension in DIMENSIONS), "date_key")

# After key assignment, each task holds all months for a subset of accounts. Up to this many months
# are written directly; beyond that, another shuffle is worthwhile to avoid small files.
MAX_DIRECT_WRITE_MONTHS = 48
# Metadata key for the checkpoint of a full load that is written and validated, but not published.
_CHECKED = "checked_draft"

DimensionRows = Mapping[Dimension, DataFrame]


@dataclass(frozen=True)
class ChangeCounts:
    """Row counts for a change set. ``missing`` holds the null count for each dimension key."""

    candidates: int
    rejected: int
    missing: dict[str, int]

    @property
    def accepted(self) -> int:
        """The number of candidates with all dimension keys resolved."""
        return self.candidates - self.rejected


@dataclass(frozen=True)
class ChangeSet:
    """Staged candidate fact rows. ``months`` holds the months with at least one accepted row."""

    candidates: DataFrame
    counts: ChangeCounts
    months: frozenset[date]

    @property
    def accepted(self) -> DataFrame:
        """The rows with all dimension keys resolved."""
        return self.candidates.filter("reason IS NULL")

    @property
    def rejected(self) -> DataFrame:
        """The rows missing a dimension key, with the rejection ``reason``."""
        return self.candidates.filter("reason IS NOT NULL")

    @property
    def has_many_months(self) -> bool:
        """Whether the keyed rows should be repartitioned by month before they are written."""
        return len(self.months) > MAX_DIRECT_WRITE_MONTHS

    def keyed(self, after: int) -> DataFrame:
        """Cast accepted rows to the fact schema and assign surrogate keys by account and month."""
        key_col = FACT_ACCOUNT_MONTH.surrogate_key
        # Cast first: in a shuffle or sort, the fact's decimals are a third the size of exact totals.
        conformed_df = conform_schema(self.accepted, FACT_ACCOUNT_MONTH.schema).drop(
            key_col
        )
        return assign_surrogate_keys(
            conformed_df, key_col, ACCOUNT_MONTH, after, self.counts.accepted
        )


def read_dimensions(warehouse: Warehouse) -> DimensionRows:
    """Read the published rows of the four dimensions that have surrogate keys."""
    tables = {dimension: warehouse.table(dimension.spec) for dimension in DIMENSIONS}
    if missing_paths := [table.path for table in tables.values() if not table.exists]:
        raise FileNotFoundError(
            f"Load the dimensions before the fact: {', '.join(missing_paths)}"
        )
    return {dimension: table.read() for dimension, table in tables.items()}


def lookup_keys_as_of(
    accounts: DataFrame,
    dimensions: DimensionRows,
    day: date | None = None,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Look up each account's four surrogate keys as of ``day``, defaulting to current versions.

    A surrogate key is null if its natural key is null or unmatched. Looking keys up per account
    rather than per fact row keeps the skewed joins small. If ``accounts`` is derived, pass its
    stored source rows as ``skew_from``; otherwise each hot key detection pass recomputes it.
    """
    keyed_df = natural_keys_df = accounts.select(
        *[dimension.natural_key for dimension in DIMENSIONS]
    )
    skew_options = {
        "spread_by": "account_id",
        "skew_from": natural_keys_df if skew_from is None else skew_from,
    }
    for dimension in DIMENSIONS:
        join_key = dimension.natural_key
        keys_df = versions_on(dimensions[dimension], day).select(
            join_key, dimension.surrogate_key
        )
        if dimension is ACCOUNT:
            keyed_df = keyed_df.join(hint_peer_join(keys_df), join_key, "left")
        else:
            keyed_df = lookup(keyed_df, keys_df, join_key, is_peer=True, **skew_options)
    return keyed_df.select(
        "account_id", *[dimension.surrogate_key for dimension in DIMENSIONS]
    )


def with_keys(snapshot: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join the snapshot to the result of :func:`lookup_keys_as_of`, dropping unmatched accounts."""
    # The snapshot is already partitioned and sorted by account, so a broadcast would save nothing.
    return snapshot.join(keys_df.hint("merge"), "account_id")


def with_keys_as_of(
    snapshot: DataFrame,
    accounts: DataFrame,
    dimensions: DimensionRows,
    day: date | None = None,
) -> DataFrame:
    """Return the snapshot rows for ``accounts`` with their surrogate keys as of ``day``."""
    return with_keys(snapshot, lookup_keys_as_of(accounts, dimensions, day))


def with_month_end_keys(
    snapshot: DataFrame,
    ownership_df: DataFrame,
    dimensions: DimensionRows,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the owner, currency, officer and account surrogate keys as of each month end.

    Months before a member's first version use that version, so the keys depend only on the
    histories and not on load time. ``ownership_df`` should be staged and contain only the
    snapshot's accounts; large dimensions are filtered to the members that it references.

    The histories are first intersected into intervals in which all four of an account's keys are
    constant, so the snapshot is joined only once. If it is already partitioned by account, pass its
    partition count as ``num_partitions`` to avoid reshuffling it.
    """
    overlap_start = "greatest(valid_from, _from)"
    overlap_end = "least(valid_to, _to)"
    intervals_df = backdate_first_versions(ownership_df, "account_id")
    for dimension, history_df in dimensions.items():
        join_key = dimension.natural_key
        overlaps = f"{overlap_start} < {overlap_end}"
        if not fits_broadcast(history_df, PEER_BROADCAST_FRACTION):
            history_df = history_df.join(
                hint_peer_join(ownership_df.select(join_key).distinct()),
                join_key,
                "semi",
            )
        versions_df = backdate_first_versions(history_df, join_key).selectExpr(
            join_key, dimension.surrogate_key, "valid_from AS _from", "valid_to AS _to"
        )
        skew_options = {
            "spread_by": "account_id",
            "skew_from": ownership_df,
            "is_peer": True,
        }
        joined_df = lookup(
            intervals_df, versions_df, join_key, where=overlaps, **skew_options
        )
        intervals_df = joined_df.selectExpr(
            "* EXCEPT (valid_from, valid_to, _from, _to)",
            f"{overlap_start} AS valid_from",
            f"{overlap_end} AS valid_to",
        )
    added_cols = [
        *OWNERSHIP_HISTORY.versioned,
        *(dimension.surrogate_key for dimension in dimensions),
    ]
    intervals_df = intervals_df.selectExpr(
        "account_id AS _account", "valid_from", "valid_to", *added_cols
    )
    if num_partitions:
        intervals_df = intervals_df.repartition(num_partitions, "_account")
    join_condition = F.expr(f"account_id = _account AND {valid_on('date_key')}")
    keyed_df = snapshot.join(intervals_df.hint("merge"), join_condition, "left")
    return keyed_df.select(*snapshot.columns, *added_cols)


def stage_change_set(
    scratch: ScratchSpace, candidates_df: DataFrame, day: date | None = None
) -> ChangeSet:
    """Materialize account-months after key lookup, flagging rows with missing dimension keys.

    ``day`` is the as-of date of the lookup, if any, and is stored as ``load_day``.
    """
    key_cols = [dimension.surrogate_key for dimension in DIMENSIONS]
    missing_dims_expr = ", ".join(
        f"IF({k} IS NULL, '{k.removesuffix('_key')}', NULL)" for k in key_cols
    )
    reason_expr = f"""IF(account_key IS NULL, 'missing account',
                    'missing ' || nullif(concat_ws(', ', {missing_dims_expr}), ''))"""
    staged = scratch.stage(
        candidates_df.selectExpr(
            *ACCOUNT_MONTH,
            *key_cols,
            *MEASURES,
            f"DATE'{day}' AS load_day" if day else "CAST(NULL AS date) AS load_day",
            f"{reason_expr} AS reason",
        ),
        rejected="count(reason)",
        months="collect_set(IF(reason IS NULL, date_key, NULL))",
        **{key: f"count_if({key} IS NULL)" for key in key_cols},
    )
    metrics = staged.figures
    counts = ChangeCounts(
        staged.row_count, metrics["rejected"], {k: metrics[k] for k in key_cols}
    )
    return ChangeSet(staged.rows, counts, frozenset(metrics["months"]))


def draft_full_fact(
    fact: Table, changes: ChangeSet, dimensions: DimensionRows, calendar_df: DataFrame
) -> PendingWrite:
    """Write the accepted rows with surrogate keys starting at 1, then validate key constraints."""
    pending_write = fact.write(changes.keyed(after=0), regroup=changes.has_many_months)
    _check_keys(fact, pending_write, dimensions, calendar_df)
    return pending_write


def replace_fact(
    warehouse: Warehouse,
    snapshot: DataFrame,
    accounts: DataFrame,
    strict: bool = False,
    resume_as: str | None = None,
) -> ChangeCounts:
    """Overwrite the fact table with ``snapshot``, using keys from the current dimension versions.

    Rows with a missing dimension key are quarantined. If ``strict``, any such row aborts the load
    instead and nothing is written; the returned counts then show ``rejected`` above 0.

    ``resume_as`` identifies the load. If a load with that name stopped after validation and its
    input files are unchanged, its pending write is published instead of being recomputed.
    """
    fact = warehouse.table(FACT_ACCOUNT_MONTH)
    dimensions = read_dimensions(warehouse)
    quarantine = warehouse.table(REJECTED_ACCOUNT_MONTHS)
    fingerprint = resume_as and _fingerprint(
        resume_as, snapshot, accounts, *dimensions.values()
    )
    checkpoint = fact.mark(_CHECKED)
    if checkpoint and checkpoint["made_from"] == [
        fingerprint,
        quarantine.version.number,
    ]:
        pending_write = PendingWrite(**checkpoint["draft"])
        if all(map(Folder(fact.spark, fact.path).has, pending_write.folders)):
            fact.publish(pending_write, marks={_CHECKED: None})
            return ChangeCounts(**checkpoint["counts"])
    with ScratchSpace(warehouse.spark) as scratch:
        changes = stage_change_set(
            scratch, with_keys_as_of(snapshot, accounts, dimensions)
        )
        if not (strict and changes.counts.rejected):
            pending_write, _ = run_concurrently(
                warehouse.spark,
                lambda: draft_full_fact(
                    fact, changes, dimensions, warehouse.read(DIM_DATE)
                ),
                lambda: quarantine.replace(changes.rejected),
            )
            if fingerprint:
                checkpoint = {
                    "draft": asdict(pending_write),
                    "counts": asdict(changes.counts),
                }
                lineage = [fingerprint, quarantine.version.number]
                fact.set_marks({_CHECKED: {**checkpoint, "made_from": lineage}})
            fact.publish(pending_write, marks={_CHECKED: None})
    return changes.counts


def upsert_fact(
    warehouse: Warehouse,
    changes: ChangeSet,
    merge_keys: Sequence[str] = MATCH_ACCOUNT_MONTH,
    *,
    may_release: bool = True,
    withdraw_held: bool = False,
) -> None:
    """Upsert the accepted rows into the fact table and quarantine the rejected ones.

    Only changed rows are written, with new, higher surrogate keys. If ``may_release`` is set,
    accepted account-months are removed from the quarantine; otherwise it is not read. A rejected
    account-month keeps its existing fact row unless ``withdraw_held`` is set.
    """

    def upsert_accepted() -> None:
        fact = warehouse.table(FACT_ACCOUNT_MONTH)
        deletes_df = (
            changes.rejected if withdraw_held and changes.counts.rejected else None
        )
        if changes.counts.accepted or deletes_df is not None:
            keyed_df = changes.keyed(after=fact.highest_key)
            pending_write = fact.write_changes(
                keyed_df, merge_keys, deletes_df, changes.has_many_months
            )
            parents = read_dimensions(warehouse), warehouse.read(DIM_DATE)
            _check_keys(fact, pending_write, *parents)
            fact.publish_changes(pending_write)

    def write_rejected() -> PendingWrite:
        released_df = None
        if may_release and changes.months:
            quarantined_df = quarantine.read().filter(
                f"date_key >= DATE'{min(changes.months)}'"
            )
            accepted_df = hint_peer_join(changes.accepted.select(*ACCOUNT_MONTH))
            released_df = quarantined_df.join(
                accepted_df, list(ACCOUNT_MONTH), "left_semi"
            )
        return quarantine.write_changes(changes.rejected, ACCOUNT_MONTH, released_df)

    quarantine = warehouse.table(REJECTED_ACCOUNT_MONTHS)
    # Publish the quarantine last, so that rows leave it only once they are in the fact table.
    _, pending_write = run_concurrently(
        warehouse.spark, upsert_accepted, write_rejected
    )
    quarantine.publish_changes(pending_write)


def _fingerprint(load_name: str, *input_dfs: DataFrame) -> str | None:
    """Hash the load name with each input's file paths and size, or return None if any is unknown."""
    input_stats = [(sorted(df.inputFiles()), stored_bytes(df)) for df in input_dfs]
    if not all(files and size for files, size in input_stats):
        return None
    return hashlib.sha256(repr((load_name, input_stats)).encode()).hexdigest()


def _check_keys(
    fact: Table,
    pending_write: PendingWrite,
    dimensions: DimensionRows,
    calendar_df: DataFrame,
) -> None:
    """Raise if the written fact rows contain a duplicate primary key or an orphaned foreign key."""
    parents = {dimension.surrogate_key: df for dimension, df in dimensions.items()}
    written_df = fact.read_draft(pending_write)
    if pending_write.change_keys:
        # An upsert has about one row per account, so a combined check would only enlarge the tasks.
        fk_violations = [
            foreign_key_violations(written_df, df, key) for key, df in parents.items()
        ]
    else:
        # An account's keys repeat across monthly files, so repartition to co-locate the duplicates.
        fk_violations = [
            multi_foreign_key_violations(
                written_df.repartition(ACCOUNT.surrogate_key), parents
            )
        ]
    # The write already lists its month partitions, so there is no need to scan for them.
    partition_dates = [(date.fromisoformat(day),) for day in pending_write.partitions]
    months_df = create_small_dataframe(fact.spark, partition_dates, "date_key date")
    enforce(
        FACT_ACCOUNT_MONTH.name,
        primary_key_violations(written_df, [FACT_ACCOUNT_MONTH.surrogate_key]),
        *fk_violations,
        foreign_key_violations(months_df, calendar_df, "date_key"),
    )
