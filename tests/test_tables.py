"""Tests that table writes are atomic and that scratch space deletes only its own files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerstar.operators.constraints import ConstraintViolation
from ledgerstar.session import create_small_dataframe
from ledgerstar.storage.scratch import ScratchSpace, get_shared_root, stage
from ledgerstar.storage.tables import TableSpec, Warehouse
from tests.support import get_physical_plan, to_sorted_tuples

MARCH = date(2019, 3, 31)
APRIL = date(2019, 4, 30)
SCHEMA = "key long NOT NULL, name varchar(5) NOT NULL, month date NOT NULL"
UNCONSTRAINED_SCHEMA = "key long, name string, month date"
SPEC = TableSpec("fact", "sample", SCHEMA, surrogate_key="key", partition_by="month")
INITIAL_ROWS = [(1, "a", MARCH), (2, "a", APRIL), (3, "b", APRIL)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, UNCONSTRAINED_SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(SPEC)
    table.replace(rows(*INITIAL_ROWS))
    return table


def test_unpublished_table_is_empty_with_declared_schema(warehouse):
    assert not warehouse.table(SPEC).exists
    assert warehouse.read(SPEC).dtypes == [
        ("key", "bigint"),
        ("name", "string"),
        ("month", "date"),
    ]
    assert warehouse.read(SPEC).count() == 0


def test_draft_is_not_visible_until_published(warehouse, table, rows):
    snapshot_df = table.read()
    draft = table.write(rows((9, "z", MARCH)))
    assert to_sorted_tuples(warehouse.read(SPEC)) == INITIAL_ROWS
    table.publish(draft, marks={"batch": 4})
    assert to_sorted_tuples(warehouse.read(SPEC)) == [(9, "z", MARCH)]
    assert warehouse.table(SPEC).mark("batch") == 4
    assert to_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_upsert_compaction_rewrites_only_affected_partitions(table, rows):
    march_files = table.read({MARCH}).inputFiles()
    table.upsert(rows((4, "b", APRIL)), ["name", "month"])
    assert table.unused_folders() == []
    table.fold()
    assert to_sorted_tuples(table.read()) == [
        (1, "a", MARCH),
        (2, "a", APRIL),
        (4, "b", APRIL),
    ]
    assert table.read({MARCH}).inputFiles() == march_files
    upsert_folder, replaced_folder = sorted(table.unused_folders(), key=len)
    assert replaced_folder.endswith(f"month={APRIL}")
    assert not any(
        replaced_folder in file or upsert_folder in file
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("rows_per_change", [0, 100])
def test_upserts_and_deletions_apply_in_order(
    warehouse, table, rows, monkeypatch, rows_per_change
):
    monkeypatch.setattr("ledgerstar.storage.tables.UPSERTS_PER_MERGE", 2)
    monkeypatch.setattr(
        "ledgerstar.storage.tables.ROWS_REWRITTEN_PER_CHANGE", rows_per_change
    )
    merge_keys = ["name", "month"]
    initial_folders = table.version.folders
    table.upsert(rows((4, "a", MARCH)), merge_keys, deletions=rows(*INITIAL_ROWS))
    table.upsert(rows((5, "a", MARCH), (6, "c", APRIL)), merge_keys)
    table.upsert(rows((7, "b", APRIL)), merge_keys, deletions=rows((None, "c", APRIL)))
    assert to_sorted_tuples(warehouse.read(SPEC)) == [(5, "a", MARCH), (7, "b", APRIL)]
    assert to_sorted_tuples(table.read({APRIL})) == [(7, "b", APRIL)]
    assert (table.version.folders == initial_folders) == (rows_per_change == 0)
    table.append(rows((8, "c", APRIL)))
    assert to_sorted_tuples(table.read({APRIL})) == [(7, "b", APRIL), (8, "c", APRIL)]


def test_unit_of_work_is_isolated_until_commit(warehouse, table, rows):
    abandoned_unit = warehouse.as_unit("one")
    committed_unit = warehouse.as_unit("two: 2/2")
    abandoned_unit.table(SPEC).replace(rows((8, "y", MARCH)))
    committed_unit.table(SPEC).append(rows((9, "z", MARCH)))
    assert to_sorted_tuples(warehouse.read(SPEC)) == INITIAL_ROWS
    committed_unit.commit()
    assert to_sorted_tuples(warehouse.read(SPEC)) == [*INITIAL_ROWS, (9, "z", MARCH)]


def test_appended_folders_are_compacted_only_once(warehouse, rows, monkeypatch):
    monkeypatch.setattr("ledgerstar.storage.tables.FOLDERS_PER_MERGE", 3)
    log_table = warehouse.table(TableSpec("integration", "log", SCHEMA))
    folders = []
    for batch_id in range(8):
        log_table.append(rows((batch_id, "a", MARCH)), {"batch": batch_id})
        folders.append(log_table.version.folders)
    assert [len(names) for names in folders] == [1, 2, 3, 2, 3, 4, 3, 4]
    assert folders[3][0] == folders[7][0]
    assert (to_sorted_tuples(log_table.read()), log_table.mark("batch")) == (
        [(n, "a", MARCH) for n in range(8)],
        7,
    )


def test_month_filter_prunes_partitions(table):
    plan = get_physical_plan(table.read().filter(f"month = DATE'{APRIL}'"))
    assert "PartitionFilters: [isnotnull(month" in plan


def test_highest_key_is_retained_after_rows_are_deleted(warehouse, table, rows):
    table.replace(rows())
    assert (warehouse.read(SPEC).count(), warehouse.table(SPEC).highest_key) == (0, 3)


def test_not_null_violation_rejects_write(warehouse, table, rows):
    with pytest.raises(ConstraintViolation, match="'name': 1"):
        table.append(rows((4, "ok", MARCH), (5, None, MARCH)))
    assert to_sorted_tuples(warehouse.read(SPEC)) == INITIAL_ROWS
    table.allow_nulls(["name"])
    assert table.append(rows((5, None, MARCH))) == 1


def test_add_columns_is_metadata_only_and_preserves_constraints(warehouse, table):
    files = sorted(table.read().inputFiles())
    table.add_columns("note string")
    table.add_columns("note string")
    reopened = warehouse.table(SPEC)
    assert to_sorted_tuples(reopened.read()) == [(*row, None) for row in INITIAL_ROWS]
    assert (sorted(reopened.read().inputFiles()), reopened.version.number) == (files, 2)
    assert reopened.schema.fields[:3] == SPEC.schema.fields
    with pytest.raises(ValueError, match="cannot be required"):
        table.add_columns("other int NOT NULL")


def test_stale_writer_cannot_overwrite_concurrent_commit(warehouse, table, rows):
    warehouse.table(SPEC).append(rows((4, "c", MARCH)))
    with pytest.raises(FileExistsError):
        table.append(rows((4, "d", MARCH)))
    assert to_sorted_tuples(warehouse.read(SPEC)) == [*INITIAL_ROWS, (4, "c", MARCH)]


def test_scratch_space_removes_only_its_own_files(spark):
    staged_outside = stage(spark.range(3))
    with ScratchSpace(spark) as scratch:
        staged = scratch.stage(spark.range(5), highest="max(id)")
        assert (staged.row_count, staged.figures) == (5, {"highest": 4})
        file = Path(staged.rows.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(get_shared_root(spark))
    assert not file.exists()
    assert staged_outside.rows.count() == 3


@pytest.mark.parametrize("values", [INITIAL_ROWS, []])
def test_dropped_listener_event_does_not_block_write(
    spark, tmp_path, monkeypatch, values
):
    monkeypatch.setattr("ledgerstar.storage.parquet.SECONDS_TO_WAIT_FOR_FIGURES", 0.2)
    no_listener_session = spark.newSession()
    stage(no_listener_session.range(1))
    no_listener_session._jsparkSession.listenerManager().clear()
    table = Warehouse(no_listener_session, str(tmp_path)).table(SPEC)
    assert table.replace(
        create_small_dataframe(no_listener_session, values, UNCONSTRAINED_SCHEMA)
    ) == len(values)
    assert (to_sorted_tuples(table.read()), table.highest_key) == (values, len(values))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
