"""Tests for the CLI commands, from the initial load to streaming."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from ledgerstar.bank.star import DIM_CUSTOMER, STAR_TABLES, read_star
from ledgerstar.cli import main
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import SOURCE_SCHEMAS
from ledgerstar.storage.tables import Warehouse
from ledgerstar.streaming.atm import ATM_HOURLY
from tests.banks import make_customer_update, make_tiny_bank, write_bank_sources
from tests.support import to_sorted_tuples


@pytest.fixture
def source_dir(spark, tmp_path):
    return write_bank_sources(tmp_path / "bank", make_tiny_bank())


def test_load_and_maintenance_commands_run_end_to_end(source_dir, warehouse, capsys):
    common_args = ["--sources", source_dir, "--warehouse", warehouse.root]
    assert main(["initial-load", *common_args, "--workday", "2019-03-31"]) == 0
    assert main(["refresh", *common_args, "--workday", "2019-04-15"]) == 0
    assert main(["workday", *common_args, "--workday", "2019-04-30"]) == 0
    assert main(["check", "--warehouse", warehouse.root]) == 0
    assert capsys.readouterr().out == "1 fact rows written\n3 fact rows written\n"
    assert main(["publish", "--warehouse", warehouse.root]) == 0
    assert warehouse.spark.table("fact.AccountDetails").count() == 8
    main(["unused", "--warehouse", warehouse.root])
    unused_folders = capsys.readouterr().out.splitlines()
    assert {Path(folder).parent.name for folder in unused_folders} >= {
        "dim_account",
        "fact_account_month",
    }
    active_files = [
        file for spec in STAR_TABLES for file in warehouse.read(spec).inputFiles()
    ]
    assert not [
        folder for folder in unused_folders for file in active_files if folder in file
    ]


def test_individual_steps_match_workday_and_reloads_preserve_account_changes(
    spark, tmp_path
):
    april_end = date(2019, 4, 30)
    tables = make_tiny_bank()
    tables["src_customer_update"] = [make_customer_update(1, 2, "2019-04-20")]
    tables["src_account_extract"][0] = (1, april_end, "A-001", None, 2, 1, 1)
    source_dir = write_bank_sources(tmp_path / "bank", tables)
    workday_warehouse, stepwise_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "stepwise")
    )

    def run_commands(warehouse, *commands):
        common_args = [
            "--sources",
            source_dir,
            "--warehouse",
            warehouse.root,
            "--workday",
            str(april_end),
        ]
        for name, *options in map(str.split, commands):
            main([name, *common_args, *options])

    load_command = "initial-load --workday 2019-03-31"
    run_time_option = "--run-time 2019-05-01"
    run_concurrently(
        spark,
        partial(
            run_commands, workday_warehouse, load_command, f"workday {run_time_option}"
        ),
        partial(
            run_commands,
            stepwise_warehouse,
            load_command,
            "merge-customers",
            f"merge-accounts {run_time_option}",
            "refresh",
        ),
    )
    for spec in STAR_TABLES:
        assert to_sorted_tuples(stepwise_warehouse.read(spec)) == to_sorted_tuples(
            workday_warehouse.read(spec)
        )

    backfill_command = "refresh --watermark 2019-03-31"
    run_concurrently(
        spark,
        partial(run_commands, workday_warehouse, backfill_command),
        partial(run_commands, stepwise_warehouse, "restate"),
    )
    for warehouse in (workday_warehouse, stepwise_warehouse):
        owners_df = read_star(
            warehouse, ["account_id"], {DIM_CUSTOMER: ["customer_id"]}
        )
        assert [
            row[1:] for row in to_sorted_tuples(owners_df) if row[0] == april_end
        ] == [(1, 2), (3, 1), (6, 1)]


def test_loads_accept_source_database_and_landed_ledger(
    spark, source_dir, warehouse, capsys
):
    spark.sql("CREATE DATABASE head_office")
    for name in SOURCE_SCHEMAS:
        spark.catalog.createTable(f"head_office.{name}", f"{source_dir}/{name}.parquet")
    common_args = ["--source-database", "head_office", "--warehouse", warehouse.root]
    main(["land-ledger", *common_args])
    main(["initial-load", *common_args, "--landed-ledger", "--workday", "2019-03-31"])
    main(["refresh", *common_args, "--landed-ledger", "--workday", "2019-04-15"])
    assert capsys.readouterr().out == "16 postings landed\n1 fact rows written\n"


def test_workday_exits_when_extract_is_missing(source_dir, warehouse):
    common_args = ["--sources", source_dir, "--warehouse", warehouse.root]
    with pytest.raises(SystemExit, match="has not arrived"):
        main(["workday", *common_args, "--workday", "2019-04-29"])


def test_refresh_requires_initial_load(source_dir, warehouse):
    common_args = ["--sources", source_dir, "--warehouse", warehouse.root]
    with pytest.raises(FileNotFoundError, match="dim_account"):
        main(["refresh", *common_args, "--workday", "2019-04-30"])


def test_run_writes_a_report(spark, source_dir, tmp_path):
    output_dir = str(tmp_path / "report")
    main(["run", "dormant_accounts", "--sources", source_dir, "--output", output_dir])
    assert {row.account_id for row in spark.read.parquet(output_dir).collect()} == {
        4,
        5,
    }


def test_stream_processes_one_file_per_batch(spark, source_dir, warehouse, tmp_path):
    ledger_df = spark.read.parquet(f"{source_dir}/src_ledger.parquet")
    ledger_df.repartition(2).write.parquet(str(tmp_path / "src_ledger"))
    common_args = [
        "--sources",
        source_dir,
        "--warehouse",
        warehouse.root,
        "--landing",
        str(tmp_path),
    ]
    main(["stream", "atm_hourly", *common_args, "--files-per-batch", "1"])
    assert warehouse.read(ATM_HOURLY).count() == 3


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("initial_load ") for line in lines)
    assert all(line.endswith(".") for line in lines)
