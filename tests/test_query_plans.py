"""Regression tests for the query plans that determine performance at scale."""

import re
from datetime import date

import pytest

from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import build_monthly_snapshot
from ledgerstar.jobs.sql import INITIAL_LOAD_SQL
from ledgerstar.jobs.star import initial_load
from ledgerstar.operators.ordering import ROWS_PER_SLICE_SETTING
from ledgerstar.plans.brought_forward import condensed_ledger
from ledgerstar.reports.activity import top_accounts_by_outflow
from ledgerstar.reports.balances import average_daily_balance
from ledgerstar.reports.channels import atm_monthly_cash
from ledgerstar.reports.overdrafts import overdrawn_spells
from ledgerstar.reports.people import age_band_flows
from ledgerstar.reports.periods import weekly_flows, year_over_year_flows
from ledgerstar.sources.tables import open_sources
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture
def sources(spark, awkward_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    return open_sources(spark, awkward_dir)


def test_snapshot_scans_ledger_once_with_column_pruning(sources):
    plan = get_physical_plan(
        build_monthly_snapshot(with_atm_flag(sources.ledger, sources))
    )
    assert plan.count("src_ledger.parquet") == 1
    read_schema = "account_id:bigint,transaction_date:date,amount:decimal(18,6),location_id:bigint"
    assert f"ReadSchema: struct<{read_schema}>" in plan
    assert (
        plan.count("Exchange hashpartitioning") == 2 and "SinglePartition" not in plan
    )


@pytest.mark.parametrize("report", [average_daily_balance, overdrawn_spells])
def test_per_account_steps_share_one_shuffle(spark, awkward_dir, report):
    assert (
        get_physical_plan(report(spark, awkward_dir)).count("Exchange hashpartitioning")
        == 2
    )


@pytest.mark.parametrize(
    "report", [age_band_flows, atm_monthly_cash, weekly_flows, year_over_year_flows]
)
def test_salted_joins_prune_unused_columns(
    spark, awkward_dir, sources, setting, report
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    read_schemas = "".join(
        re.findall("ReadSchema: .*", get_physical_plan(report(spark, awkward_dir)))
    )
    assert "amount" in read_schemas
    assert not re.search("account_number|allowed_overdraft|posted_at", read_schemas)


def test_top_accounts_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_accounts_by_outflow(spark, awkward_dir)
    )


@pytest.mark.parametrize("by_arrival", [False, True])
def test_opening_balances_replace_historical_postings(
    spark, warehouse, sources, tmp_path, by_arrival
):
    ledger_df = sources.ledger
    if by_arrival:
        subset_df = ledger_df.filter(
            "year(posted_at) = 2019 AND day(posted_at) NOT BETWEEN 4 AND 27"
        )
        dated_df = subset_df.selectExpr("*", "CAST(posted_at AS date) AS posted_on")
        dated_df.write.parquet(
            str(tmp_path / "src_ledger.parquet"), partitionBy="posted_on"
        )
        ledger_df = open_sources(spark, str(tmp_path)).ledger
    for month in (
        date(2019, 2, 1),
        date(2019, 5, 1),
        date(2019, 3, 1),
        date(2019, 5, 1),
    ):
        condensed_df = condensed_ledger(warehouse, ledger_df, month)
        actual_df = build_monthly_snapshot(with_atm_flag(condensed_df, sources), month)
        assert to_sorted_tuples(actual_df) == to_sorted_tuples(
            build_monthly_snapshot(with_atm_flag(ledger_df, sources), month)
        )
    assert condensed_df.count() < ledger_df.count() / 2
    assert (
        "PartitionFilters: [isnotnull(posted_on" in get_physical_plan(condensed_df)
    ) == by_arrival


def test_initial_load_with_small_slices_and_auto_broadcast_disabled(
    spark, awkward_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(ROWS_PER_SLICE_SETTING, 20)
    assert_tables_equal(
        initial_load(spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, INITIAL_LOAD_SQL),
    )
