"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark writes each load to a new directory. Once the load passes validation, a small JSON manifest
lists the directories that make up the new table version::

    fact/fact_account_month/load=<id>/date_key=2019-04-30/part-....parquet
    fact/fact_account_month/_versions/0000000003.json

Readers therefore never see a partial load, a failed job leaves the table unchanged, and a job can
read a table while replacing it. Files are never overwritten or deleted. Each table supports one
writer at a time.

Upserts are merge-on-read: they write only the changed rows, which readers merge with the base data
until enough changes have accumulated to justify compaction.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cache
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgerstar.operators.changes import delete_matching, last_per_group
from ledgerstar.operators.constraints import (
    ConstraintViolation,
    conform_schema,
    required_columns,
    without_constraints,
)
from ledgerstar.storage.files import Folder
from ledgerstar.storage.parquet import write_with_metrics
from ledgerstar.storage.scratch import new_shared_path

CommitMetadata = Mapping[str, Any]

FOLDERS_PER_MERGE = 100
UPSERTS_PER_MERGE = 16
# Write amplification limit: compact when it rewrites at most this many base rows per changed row.
ROWS_REWRITTEN_PER_CHANGE = 10
# Commit metadata key for the directories that external readers still use.
PINNED_FOLDERS = "pinned_folders"
_MERGED_FOLDERS = "merged_folders"
_CHANGE_COLUMNS = "_version int, _deleted boolean"


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``ddl`` lists the columns, with ``NOT NULL`` and ``varchar(n)`` where they apply.
    ``partition_by`` names a non-nullable date column. Files are sorted by ``sort_by`` to enable
    Parquet data skipping on that column.
    """

    namespace: str
    name: str
    ddl: str
    surrogate_key: str | None = None
    partition_by: str | None = None
    sort_by: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared schema, including constraints."""
        return _parse_ddl(self.ddl)

    def with_columns(self, ddl: str) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a published table version.

    ``highest_key`` never decreases, so the surrogate keys of deleted rows are not reused. ``marks``
    holds commit metadata published with the data, such as the last micro-batch ID applied.
    ``changes`` maps the directory of each uncompacted upsert on ``change_keys`` to the partitions
    it affects. A version published in a transaction (``unit``) is visible to other readers once
    that transaction commits.
    """

    number: int
    ddl: str
    folders: Sequence[str] = ()
    highest_key: int = 0
    marks: CommitMetadata = field(default_factory=dict)
    changes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    change_keys: Sequence[str] = field(default_factory=list)
    unit: str | None = None


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but is not yet visible to the table's readers."""

    ddl: str
    folders: Sequence[str] = ()
    row_count: int = 0
    highest_key: int = 0
    figures: Mapping[str, Any] = field(default_factory=dict)
    partitions: Sequence[str] = ()
    change_keys: Sequence[str] = ()


class Table:
    """A snapshot of a table taken when opened, plus the changes made through this instance.

    The spec only supplies the initial schema; a published table takes its schema from its manifest.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.path = posixpath.join(warehouse.root, spec.namespace, spec.name)
        self._warehouse = warehouse
        self._versions = Folder(self.spark, posixpath.join(self.path, "_versions"))
        self._last_number = int(
            (self._versions.last_name("*.json") or "0").removesuffix(".json")
        )
        versions_desc = (
            TableVersion(
                **json.loads(self._versions.read_text(_version_file_name(number)))
            )
            for number in range(self._last_number, 0, -1)
        )
        visible_versions = (
            version for version in versions_desc if warehouse.sees(version.unit)
        )
        self.version = next(visible_versions, TableVersion(0, spec.ddl))

    @property
    def exists(self) -> bool:
        """Whether any version has been published, even an empty one."""
        return self.version.number > 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has neither base data nor change records."""
        return not (self.version.folders or self.version.changes)

    @property
    def schema(self) -> StructType:
        """The table's current schema, including constraints."""
        return _parse_ddl(self.version.ddl)

    @property
    def highest_key(self) -> int:
        """The highest surrogate key that the table has ever held."""
        return self.version.highest_key

    @property
    def partitions(self) -> set[date]:
        """The partition values that have base data or change records."""
        return {
            _parse_partition_date(folder) for folder in self.version.folders
        } | self._changed_partitions

    def partitions_with(self, min_loads: int) -> set[date]:
        """Return the partitions that span at least ``min_loads`` load directories."""
        load_counts = Counter(map(_parse_partition_date, self.version.folders))
        return {
            partition for partition, count in load_counts.items() if count >= min_loads
        }

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value, or ``default`` if it is unset."""
        value = self.version.marks.get(name)
        return default if value is None else value

    def day_mark(self, name: str) -> date | None:
        """Return a commit metadata value parsed as an ISO date, or ``None`` if it is unset."""
        return date.fromisoformat(iso_date) if (iso_date := self.mark(name)) else None

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally pruning to ``partitions`` before any files are listed."""
        if not self.version.changes:
            return self._read_folded(partitions)
        changes = self._read_changes()
        changed_partitions = None
        unchanged_partitions = set()
        if self.spec.partition_by:
            requested_partitions = (
                self.partitions if partitions is None else set(partitions)
            )
            changed_partitions = requested_partitions & self._changed_partitions
            unchanged_partitions = requested_partitions - changed_partitions
        base_rows = self._read_folded(changed_partitions)
        if partitions is not None:
            date_literals = ", ".join(["NULL", *(f"DATE'{day}'" for day in partitions)])
            changes = changes.filter(f"{self.spec.partition_by} IN ({date_literals})")
        upserts = self._latest(changes).filter("NOT _deleted").select(base_rows.columns)
        rows = delete_matching(base_rows, changes, self.version.change_keys).union(
            upserts
        )
        return (
            rows.union(self._read_folded(unchanged_partitions))
            if unchanged_partitions
            else rows
        )

    def read_draft(self, pending: PendingWrite) -> DataFrame:
        """Read a pending write, so that it can be validated before it is published."""
        schema = without_constraints(_parse_ddl(pending.ddl))
        if not pending.folders:
            return conform_schema(self.spark.range(0).limit(0).drop("id"), schema)
        paths = [posixpath.join(self.path, folder) for folder in pending.folders]
        rows = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return rows.selectExpr(*schema.names)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table's schema."""
        return conform_schema(rows, self.schema)

    def write(
        self,
        rows: DataFrame,
        ddl: str | None = None,
        *,
        regroup: bool = True,
        **metric_exprs: str,
    ) -> PendingWrite:
        """Write rows with the table's schema, or with ``ddl`` if given, without publishing them.

        If ``regroup`` is false, rows are not shuffled by the partition column, and each task writes
        a file to every partition it has rows for. ``metric_exprs`` are named SQL aggregate
        expressions, evaluated during the write without an extra pass over the data.
        Raises :class:`ConstraintViolation` if a non-nullable column contains a null.
        """
        return self._write(rows, ddl or self.version.ddl, metric_exprs, regroup=regroup)

    def write_changes(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        deletions: DataFrame | None = None,
        regroup: bool = True,
    ) -> PendingWrite:
        """Write the change records for an :meth:`upsert` without publishing them."""
        if self.spec.partition_by not in (None, *keys):
            raise ValueError(
                f"{self.spec.name}: the keys must include the partition column"
            )
        if self.is_empty:
            return self.write(changes, regroup=regroup)
        rows = self.conform(changes).selectExpr("*", "false AS _deleted")
        if deletions is not None:
            tombstones = self.conform(
                delete_matching(deletions.select(*keys), changes, keys)
            )
            rows = rows.union(tombstones.selectExpr("*", "true"))
        versioned_rows = rows.selectExpr("*", f"{self._last_number + 1} AS _version")
        return self._write(
            versioned_rows, f"{self.version.ddl}, {_CHANGE_COLUMNS}", {}, keys
        )

    def publish(
        self,
        pending: PendingWrite,
        retained_folders: Sequence[str] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically replace the table's contents with the pending write and ``retained_folders``.

        Raises :class:`FileExistsError` if another job has published since the table was opened.
        """
        self._publish(
            pending,
            marks,
            ddl=pending.ddl,
            folders=[*retained_folders, *pending.folders],
            changes={},
        )

    def publish_changes(
        self, pending: PendingWrite, marks: CommitMetadata | None = None
    ) -> None:
        """Publish a pending write returned by :meth:`write_changes`."""
        if not pending.change_keys:
            self.publish(pending, marks=marks)
        elif not pending.row_count:
            self.set_marks(marks)
        else:
            if set(pending.change_keys) != set(self.version.change_keys):
                self.fold()
            elif len(self.version.changes) >= UPSERTS_PER_MERGE:
                self._merge_changes()
            changes = {
                **self.version.changes,
                **dict.fromkeys(pending.folders, pending.partitions),
            }
            self._publish(
                pending, marks, changes=changes, change_keys=list(pending.change_keys)
            )

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self.publish(PendingWrite(self.version.ddl))

    def clear(self) -> None:
        """Truncate the table, clear its commit metadata and restore the spec's schema."""
        self.publish(
            PendingWrite(self.spec.ddl), marks=dict.fromkeys(self.version.marks)
        )

    def set_marks(self, marks: CommitMetadata | None) -> None:
        """Publish commit metadata without changing any data."""
        if marks:
            self._publish(PendingWrite(self.version.ddl), marks)

    def replace(self, rows: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Replace all rows and return the number of rows written."""
        return self._store(rows, (), marks)

    def append(self, rows: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Append rows and return the number of rows written."""
        pending = self.write(rows)
        self.append_draft(pending, marks)
        return pending.row_count

    def append_draft(
        self, pending: PendingWrite, marks: CommitMetadata | None = None
    ) -> None:
        """Publish a pending write as an append.

        Recent loads are compacted once there are ``FOLDERS_PER_MERGE`` of them, so that a stream
        does not leave one directory per micro-batch. Their output is not compacted again.
        """
        self.fold()
        compacted_names = set(self.mark(_MERGED_FOLDERS, []))
        compacted = [name for name in self.version.folders if name in compacted_names]
        uncompacted = [
            name for name in self.version.folders if name not in compacted_names
        ]
        if len({_parse_load_id(name) for name in uncompacted}) >= FOLDERS_PER_MERGE:
            rewrite = self.write(
                self.read_draft(PendingWrite(self.version.ddl, uncompacted))
            )
            self.publish(
                rewrite, compacted, {_MERGED_FOLDERS: [*compacted, *rewrite.folders]}
            )
        self.publish(pending, self.version.folders, marks)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[date],
        marks: CommitMetadata | None = None,
    ) -> int:
        """Truncate ``partitions``, append ``rows`` and return the number of rows written."""
        self.fold()
        return self._store(rows, self._folders_outside(partitions), marks)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        marks: CommitMetadata | None = None,
        deletions: DataFrame | None = None,
    ) -> None:
        """Update the rows that match ``changes`` on ``keys``, and insert the unmatched changes.

        Rows that match only ``deletions`` are deleted. Existing rows are not read or rewritten
        unless the upsert triggers compaction.
        """
        self.publish_changes(self.write_changes(changes, keys, deletions), marks)

    def fold(self) -> None:
        """Compact upserts into the base data of the affected partitions to avoid merge-on-read."""
        if not self.version.changes:
            return
        if self.spec.partition_by:
            partitions = self._changed_partitions
            self._store(self.read(partitions), self._folders_outside(partitions), None)
        else:
            self.replace(self.read())

    def is_worth_folding(self) -> bool:
        """Return whether there are enough changes per rewritten base row to justify compaction."""
        if not self.version.changes:
            return False
        base_rows = self._read_folded(
            self._changed_partitions if self.spec.partition_by else None
        )
        return (
            base_rows.count()
            <= ROWS_REWRITTEN_PER_CHANGE * self._read_changes().count()
        )

    def add_columns(self, ddl: str) -> None:
        """Add any missing columns, which must be nullable. They read as null for existing rows."""
        schema = self.schema
        new_columns = [
            column for column in _parse_ddl(ddl) if column.name not in schema.names
        ]
        if any(not column.nullable for column in new_columns):
            raise ValueError(f"{self.spec.name}: an added column cannot be required")
        self._alter(StructType([*schema, *new_columns]))

    def allow_nulls(self, columns: Collection[str]) -> None:
        """Drop the ``NOT NULL`` constraint from the given columns."""
        relaxed_fields = [
            StructField(
                column.name, column.dataType, column.nullable or column.name in columns
            )
            for column in self.schema
        ]
        self._alter(StructType(relaxed_fields))

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or rejected data that this version does not reference.

        They can be expired once no job is writing to the table or reading an older version.
        """
        folder = Folder(self.spark, self.path)
        referenced = {
            *self.version.folders,
            *self.version.changes,
            *self.mark(PINNED_FOLDERS, []),
        }
        referenced_loads = {_parse_load_id(name) for name in referenced}
        unreferenced = [
            load for load in folder.names("load=*") if load not in referenced_loads
        ]
        for load in referenced_loads - referenced:
            unreferenced += [
                name for name in folder.names(f"{load}/*=*") if name not in referenced
            ]
        return [posixpath.join(self.path, name) for name in sorted(unreferenced)]

    def _alter(self, schema: StructType) -> None:
        if schema != self.schema:
            self._publish(PendingWrite(schema.toDDL()), None, ddl=schema.toDDL())

    def _store(
        self,
        rows: DataFrame,
        retained_folders: Sequence[str],
        marks: CommitMetadata | None,
    ) -> int:
        pending = self.write(rows)
        self.publish(pending, retained_folders, marks)
        return pending.row_count

    def _write(
        self,
        rows: DataFrame,
        ddl: str,
        metric_exprs: Mapping[str, str],
        change_keys: Sequence[str] = (),
        regroup: bool = True,
    ) -> PendingWrite:
        schema = _parse_ddl(ddl)
        partition_col = self.spec.partition_by
        # An upsert is written to a single directory, however many partitions it affects.
        partition_by, not_deleted = (
            (None, "NOT _deleted") if change_keys else (partition_col, "true")
        )
        rows = conform_schema(rows, schema)
        if partition_by and regroup:
            # Rebalance to split large partitions across tasks and write small ones as one file.
            rows = rows.hint("rebalance", partition_by)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [partition_by, self.spec.sort_by])
            )
        required = required_columns(schema)
        all_metric_exprs = {
            "_rows": "count(*)",
            "_highest_key": f"coalesce(max({self.spec.surrogate_key or 0}), 0)",
            "_partitions": f"collect_set(string({partition_col or 'NULL'}))",
            **{
                f"_null_{name}": f"count_if({name} IS NULL AND {not_deleted})"
                for name in required
            },
            **metric_exprs,
        }
        load_dir = f"load={uuid.uuid4()}"
        metrics = write_with_metrics(
            rows, posixpath.join(self.path, load_dir), all_metric_exprs, partition_by
        )
        if null_counts := {
            name: metrics[f"_null_{name}"]
            for name in required
            if metrics[f"_null_{name}"]
        }:
            raise ConstraintViolation(
                f"{self.spec.name}: nulls in required columns: {null_counts}"
            )
        partitions = sorted(metrics["_partitions"])
        if partition_by:
            folders = [f"{load_dir}/{partition_by}={day}" for day in partitions]
        else:
            folders = [load_dir] if metrics["_rows"] else []
        custom_metrics = {name: metrics[name] for name in metric_exprs}
        return PendingWrite(
            ddl,
            folders,
            metrics["_rows"],
            metrics["_highest_key"],
            custom_metrics,
            partitions,
            change_keys,
        )

    def _publish(
        self, pending: PendingWrite, marks: CommitMetadata | None, **version_fields: Any
    ) -> None:
        if self._warehouse.before_publish:
            self._warehouse.before_publish(self.spec, pending)
        version = replace(
            self.version,
            number=self._last_number + 1,
            highest_key=max(self.highest_key, pending.highest_key),
            marks={**self.version.marks, **(marks or {})},
            unit=self._warehouse.unit,
            **version_fields,
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self.version, self._last_number = version, version.number

    @property
    def _changed_partitions(self) -> set[date]:
        return {
            date.fromisoformat(day)
            for days in self.version.changes.values()
            for day in days
        }

    def _folders_outside(self, partitions: Collection[date]) -> list[str]:
        return [
            name
            for name in self.version.folders
            if _parse_partition_date(name) not in partitions
        ]

    def _read_folded(self, partitions: Collection[date] | None) -> DataFrame:
        folders = self.version.folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in partitions
            ]
        return self.read_draft(PendingWrite(self.version.ddl, folders))

    def _read_changes(self) -> DataFrame:
        ddl = f"{self.version.ddl}, {_CHANGE_COLUMNS}"
        return self.read_draft(PendingWrite(ddl, list(self.version.changes)))

    def _latest(self, changes: DataFrame) -> DataFrame:
        if len(self.version.changes) == 1:
            return changes
        # Keys are unique within an upsert, so map-side deduplication would only add a sort.
        keys = self.version.change_keys
        return last_per_group(changes.repartition(*keys), keys, ["_version"])

    def _merge_changes(self) -> None:
        """Compact all upserts into one directory, or into the base data if they are large enough."""
        changes = self._read_changes()
        keys = self.version.change_keys
        if self.is_worth_folding():
            self.fold()
        else:
            ddl = f"{self.version.ddl}, {_CHANGE_COLUMNS}"
            merged = self._write(self._latest(changes), ddl, {}, keys)
            self._publish(
                merged, None, changes=dict.fromkeys(merged.folders, merged.partitions)
            )


class Warehouse:
    """A root directory with one subdirectory per namespace. Defaults to a new scratch directory.

    The ``before_publish`` hook receives each table spec and pending write, and can reject the write
    by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        before_publish: Callable[[TableSpec, PendingWrite], None] | None = None,
        unit: str | None = None,
    ):
        self.spark = spark
        self.root = str(root) if root else new_shared_path(spark, "warehouse")
        self.before_publish = before_publish
        self.unit = unit
        self._units = Folder(spark, posixpath.join(self.root, "integration", "_units"))

    def as_unit(self, name: str) -> Warehouse:
        """Return a transaction-scoped warehouse whose writes other readers see only after commit."""
        return Warehouse(
            self.spark, self.root, self.before_publish, quote(name, safe="")
        )

    @property
    def is_committed(self) -> bool:
        """Whether this transaction has been committed."""
        return self._units.has(self.unit)

    def commit(self) -> None:
        """Atomically commit all tables in this transaction by creating a single marker file."""
        self._units.create_text(self.unit, "")

    def sees(self, unit: str | None) -> bool:
        """Return whether versions published in transaction ``unit`` are visible to this instance."""
        return unit in (None, self.unit) or self._units.has(unit)

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version."""
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been published."""
        return self.table(spec).read()

    def tables(self) -> list[Table]:
        """List all published tables, for maintenance tasks that do not need their full specs."""
        path_parts = [
            name.split("/")
            for name in Folder(self.spark, self.root).names("*/*/_versions")
        ]
        return [
            self.table(TableSpec(namespace, name, ddl=""))
            for namespace, name, _ in path_parts
        ]

    def unused_folders(self) -> list[str]:
        """Return the :meth:`Table.unused_folders` of all published tables."""
        return [folder for table in self.tables() for folder in table.unused_folders()]


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
