"""Test the warehouse load lifecycle on a dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from ledgerstar.audits.fact import find_stale_rows
from ledgerstar.audits.star import build_constraint_report
from ledgerstar.bank.accounts import get_account_extract, get_all_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import MEASURES, build_monthly_snapshot
from ledgerstar.bank.star import (
    ACCOUNT,
    CUSTOMER,
    DIM_ACCOUNT,
    FACT_ACCOUNT_MONTH,
    STAR_TABLES,
    register_views,
)
from ledgerstar.jobs.recovery import run_until_publish
from ledgerstar.operators.constraints import ConstraintViolation
from ledgerstar.plans.dimensions import (
    add_inferred_accounts,
    enable_history,
    load_dimension,
    load_missing_dimensions,
)
from ledgerstar.plans.facts import (
    MATCH_FIVE_KEYS,
    REJECTED_ACCOUNT_MONTHS,
    replace_fact,
)
from ledgerstar.plans.history import merge_accounts
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.refresh import go_live, refresh_fact, run_workday
from ledgerstar.plans.restate import restate_by_arrival
from ledgerstar.plans.watermark import (
    LOAD_WATERMARK,
    read_watermark,
    seed_watermark,
    set_watermark,
)
from tests.support import to_sorted_tuples

JAN = date(2019, 1, 31)
FEB = date(2019, 2, 28)
MAR = date(2019, 3, 31)
APR = date(2019, 4, 30)
MID_APRIL = date(2019, 4, 15)
NOW = datetime(2019, 5, 1, 2)
ALWAYS, OPEN = date(1753, 1, 1), date.max

# Fact key, account ID, account key, month, balance, then count and sum of inflows, outflows and ATM withdrawals.
INITIAL_FACT_ROWS = [
    (1, 1, 1, JAN, Decimal("135.01"), 2, Decimal("120.005"), 2, -35, 1, -30),
    (2, 1, 1, MAR, Decimal("135.01"), 0, 0, 0, 0, 0, 0),
    (3, 2, 2, FEB, None, 0, 0, 0, 0, 0, 0),
    (4, 2, 2, MAR, -40, 0, 0, 1, -40, 0, 0),
    (5, 3, 3, MAR, -10, 0, 0, 1, -10, 1, -10),
]
MID_APRIL_ROW = (6, 1, 1, APR, Decimal("120.01"), 0, 0, 1, -15, 1, -15)
END_OF_APRIL_ROWS = [
    (7, 1, 6, APR, Decimal("320.01"), 1, 200, 1, -15, 1, -15),
    (8, 3, 3, APR, 49, 0, 0, 1, -1, 0, 0),
    (9, 6, 8, APR, 25, 1, 25, 0, 0, 0, 0),
]
MERGED_ACCOUNTS = [
    (1, 1, "B-001", 1000, ALWAYS, APR, NOW),
    (2, 2, "A-002", None, ALWAYS, OPEN, None),
    (3, 3, "a-003", 500, ALWAYS, OPEN, NOW),
    (4, 4, None, 0, ALWAYS, APR, NOW),
    (5, 5, "A-005", 100, ALWAYS, OPEN, None),
    (6, 1, "B-001", 2500, APR, OPEN, NOW),
    (7, 4, "", 300, APR, OPEN, NOW),
    (8, 6, "A-006", 50, APR, OPEN, NOW),
]


def fact_rows(warehouse):
    key_columns = ["account_details_key", "account_id", "account_key", "date_key"]
    return to_sorted_tuples(
        warehouse.read(FACT_ACCOUNT_MONTH).select(*key_columns, *MEASURES)
    )


def make_march_posting(posting_id, account_id, amount):
    return (
        posting_id,
        account_id,
        date(2019, 3, 2),
        Decimal(amount),
        1,
        datetime(2019, 3, 2),
    )


def test_load_then_refresh_merge_and_repair(warehouse, bank):
    sources = bank()
    run_initial_load(warehouse, sources, MAR)
    seed_watermark(warehouse)
    namespaces = {path.name for path in Path(warehouse.root).iterdir()}
    assert namespaces == {"dimension", "fact", "integration"}
    assert (fact_rows(warehouse), read_watermark(warehouse)) == (INITIAL_FACT_ROWS, MAR)
    closed_month_files = set(warehouse.read(FACT_ACCOUNT_MONTH).inputFiles())

    assert refresh_fact(warehouse, sources, MID_APRIL) == 1
    assert fact_rows(warehouse) == [*INITIAL_FACT_ROWS, MID_APRIL_ROW]

    for expected_rows_written in (3, 0):
        assert run_workday(warehouse, sources, APR, NOW) == expected_rows_written
        assert to_sorted_tuples(warehouse.read(DIM_ACCOUNT)) == MERGED_ACCOUNTS
        assert fact_rows(warehouse) == [*INITIAL_FACT_ROWS, *END_OF_APRIL_ROWS]
    assert closed_month_files < set(warehouse.read(FACT_ACCOUNT_MONTH).inputFiles())
    assert refresh_fact(warehouse, sources, MID_APRIL) == 0
    with pytest.raises(ValueError, match="would undo"):
        refresh_fact(warehouse, sources, MID_APRIL, watermark=FEB)

    rebuilt_df = build_monthly_snapshot(sources.ledger.filter("account_id = 3"))
    stale_df = find_stale_rows(warehouse.read(FACT_ACCOUNT_MONTH), rebuilt_df)
    assert to_sorted_tuples(stale_df) == [(3, MAR, "changed", -10, 50, 60, 0)]
    refresh_fact(warehouse, sources, MAR, watermark=FEB, see_later_postings=True)
    seed_watermark(warehouse)
    assert fact_rows(warehouse)[-1] == (12, 3, 3, MAR, 50, 1, 60, 1, -10, 1, -10)
    assert read_watermark(warehouse) == APR
    assert build_constraint_report(warehouse).filter("violations > 0").isEmpty()


def test_reload_applies_ledger_corrections(warehouse, bank):
    corrected_sources = bank(src_ledger=[make_march_posting(20, 1, 5)])
    for sources, expected_balance in (
        (bank(), "120.01"),
        (corrected_sources, "125.01"),
    ):
        go_live(warehouse, sources, MAR)
        refresh_fact(warehouse, sources, MID_APRIL)
        assert fact_rows(warehouse)[-1][3:5] == (APR, Decimal(expected_balance))


def test_upsert_on_five_keys_double_counts_changed_account(warehouse, bank):
    sources = bank()
    go_live(warehouse, sources, MAR)
    refresh_fact(warehouse, sources, MID_APRIL)
    run_workday(warehouse, sources, APR, NOW, MATCH_FIVE_KEYS)
    assert fact_rows(warehouse) == [
        *INITIAL_FACT_ROWS,
        MID_APRIL_ROW,
        *END_OF_APRIL_ROWS,
    ]


def test_interrupted_refresh_exposes_no_partial_writes(warehouse, bank):
    sources = bank()
    go_live(warehouse, sources, MAR)
    refresh = partial(refresh_fact, sources=sources, workday=MID_APRIL)
    assert run_until_publish(FACT_ACCOUNT_MONTH, warehouse, refresh)
    assert (fact_rows(warehouse), read_watermark(warehouse)) == (INITIAL_FACT_ROWS, MAR)
    assert run_until_publish(LOAD_WATERMARK, warehouse, refresh)
    assert (fact_rows(warehouse), read_watermark(warehouse)) == (
        [*INITIAL_FACT_ROWS, MID_APRIL_ROW],
        MAR,
    )
    refresh(warehouse)
    assert fact_rows(warehouse) == [*INITIAL_FACT_ROWS, (7, *MID_APRIL_ROW[1:])]
    assert read_watermark(warehouse) == MID_APRIL


def test_resumed_initial_load_reuses_completed_tables(spark, warehouse, bank):
    load = partial(run_initial_load, sources=bank(), load_day=MAR, load_id="first")
    assert run_until_publish(FACT_ACCOUNT_MONTH, warehouse, load)
    account_files = warehouse.as_unit("first").read(DIM_ACCOUNT).inputFiles()
    assert account_files and not fact_rows(warehouse)
    assert not warehouse.table(DIM_ACCOUNT).exists
    load(warehouse)
    assert fact_rows(warehouse) == INITIAL_FACT_ROWS
    assert warehouse.read(DIM_ACCOUNT).inputFiles() == account_files
    load(warehouse, load_id="second")
    assert fact_rows(warehouse) == INITIAL_FACT_ROWS
    register_views(warehouse)
    assert (
        spark.sql(
            "SELECT * FROM fact_account_month JOIN dim_date USING (date_key)"
        ).count()
        == 5
    )


def test_decimal_overflow_leaves_star_tables_unchanged(warehouse, bank):
    run_initial_load(warehouse, bank(), MAR)
    versions = [warehouse.table(spec).version for spec in STAR_TABLES]
    overflow_postings = [
        make_march_posting(posting_id, 1, "900000000000") for posting_id in (20, 21)
    ]
    with pytest.raises(Exception, match=r"does not fit decimal\(18,6\)"):
        run_initial_load(warehouse, bank(src_ledger=overflow_postings), MAR)
    assert [warehouse.table(spec).version for spec in STAR_TABLES] == versions


def test_rows_with_missing_members_are_rejected_in_default_and_strict_mode(
    warehouse, bank
):
    orphan_account = (7, "A-007", None, 404, 1, None)
    sources = bank(
        src_account=[orphan_account], src_ledger=[make_march_posting(20, 7, 5)]
    )
    run_initial_load(warehouse, sources, MAR)
    assert to_sorted_tuples(warehouse.read(REJECTED_ACCOUNT_MONTHS)) == [
        (7, MAR, "missing customer, employee", 5, 5, 0, None)
    ]
    snapshot_df = build_monthly_snapshot(with_atm_flag(sources.ledger, sources))
    assert (
        replace_fact(
            warehouse, snapshot_df, get_all_accounts(sources), strict=True
        ).rejected
        == 1
    )
    assert fact_rows(warehouse) == INITIAL_FACT_ROWS


def test_constraint_report_detects_violations(warehouse, bank):
    run_initial_load(warehouse, bank(src_account=[(7, "9" * 21, None, 1, 1, 1)]), MAR)
    account_table = warehouse.table(DIM_ACCOUNT)
    account_table.replace(account_table.read().replace(2, 3, "account_key"))
    assert to_sorted_tuples(
        build_constraint_report(warehouse).filter("violations > 0")
    ) == [
        ("dim_account", "primary key", 1),
        ("dim_account", "text length", 1),
        ("fact_account_month", "foreign key account_key", 1),
    ]


@pytest.mark.parametrize(
    ("dimension", "further", "message"),
    [
        (ACCOUNT, {"src_account": [(1, "again", None, 1, 1, 1)]}, "1 rows repeat"),
        (
            CUSTOMER,
            {"src_customer": [(2, None, "X", *[None] * 4, True, 1)]},
            "first_name",
        ),
    ],
)
def test_dimension_load_fails_on_invalid_members(
    warehouse, bank, dimension, further, message
):
    with pytest.raises(ConstraintViolation, match=message):
        load_dimension(warehouse, dimension, bank(**further))
    assert not Path(warehouse.root).exists()


def test_overlong_text_is_logged_and_not_truncated(warehouse, bank, caplog):
    table = load_dimension(
        warehouse, ACCOUNT, bank(src_account=[(7, "9" * 21, None, 1, 1, 1)])
    )
    assert "{'account_number': 1}" in caplog.text
    assert to_sorted_tuples(table.read())[-1][:3] == (6, 7, "9" * 21)


def test_enable_history_migrates_existing_table_and_is_idempotent(warehouse, bank):
    sources = bank()
    enable_history(load_dimension(warehouse, ACCOUNT, sources, history=False))
    merge = partial(
        merge_accounts,
        accounts=get_account_extract(sources, APR),
        workday=APR,
        run_time=NOW,
    )
    assert run_until_publish(DIM_ACCOUNT, warehouse, merge)
    assert [row[4:] for row in to_sorted_tuples(warehouse.read(DIM_ACCOUNT))] == [
        (ALWAYS, OPEN, None)
    ] * 5
    merge(warehouse)
    enable_history(warehouse.table(DIM_ACCOUNT))
    assert to_sorted_tuples(warehouse.read(DIM_ACCOUNT)) == MERGED_ACCOUNTS


def test_merge_rejects_extract_with_conflicting_rows(warehouse, bank):
    sources = bank(src_account_extract=[(2, APR, "A-002", None, 1, 1, 1)])
    version = load_dimension(warehouse, ACCOUNT, sources).version
    with pytest.raises(ConstraintViolation, match="account_id 2"):
        merge_accounts(warehouse, get_account_extract(sources, APR), APR)
    assert warehouse.table(DIM_ACCOUNT).version == version


@pytest.mark.parametrize("history", [True, False])
def test_inferred_member_is_added_once_and_populated_by_merge(warehouse, bank, history):
    sources = bank()
    load_dimension(warehouse, ACCOUNT, sources, history)
    assert [add_inferred_accounts(warehouse, sources.ledger) for _ in range(2)] == [
        2,
        0,
    ]
    merge_accounts(warehouse, get_account_extract(sources, APR), APR, NOW)
    versions_df = warehouse.read(DIM_ACCOUNT).filter("account_id = 6")
    assert to_sorted_tuples(
        versions_df.selectExpr("* EXCEPT (first_posted_at)", "first_posted_at")
    ) == [
        (6, 6, "A-006", None, ALWAYS, APR, NOW, datetime(2019, 4, 30, 12)),
        (10, 6, "A-006", 50, APR, OPEN, NOW, None),
    ]


def test_restatement_corrects_closed_months_idempotently(warehouse, bank, monkeypatch):
    monkeypatch.setattr("ledgerstar.plans.restate.LOADS_BEFORE_COMPACTION", 2)
    sources = bank()
    load_missing_dimensions(warehouse, sources)
    workdays = (MAR, MID_APRIL, MID_APRIL, APR)
    assert [restate_by_arrival(warehouse, sources, day) for day in workdays] == [
        5,
        2,
        0,
        2,
    ]
    assert [row[3:5] for row in fact_rows(warehouse) if row[1] == 3] == [
        (MAR, 50),
        (APR, 49),
    ]


def test_watermarks_are_tracked_per_table(warehouse):
    seed_watermark(warehouse)
    set_watermark(warehouse, APR, fact=DIM_ACCOUNT)
    watermarks = to_sorted_tuples(warehouse.read(LOAD_WATERMARK))
    assert watermarks == [("dim_account", APR), ("fact_account_month", None)]
