"""Test that loads keep shuffle volume, broadcast size and partition size within bounds."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from ledgerstar.bank.snapshot import closing_balances, monthly_activity
from ledgerstar.bank.star import (
    ACCOUNT,
    ACCOUNT_OWNERSHIP,
    DIM_ACCOUNT,
    DIM_DATE,
    DIMENSIONS,
    FACT_ACCOUNT_MONTH,
    read_star,
)
from ledgerstar.jobs.recovery import _read_by_name, run_until_publish
from ledgerstar.operators import joins
from ledgerstar.operators.constraints import (
    ConstraintViolation,
    multi_foreign_key_violations,
)
from ledgerstar.operators.ordering import assign_surrogate_keys
from ledgerstar.plans.dimensions import load_missing_dimensions
from ledgerstar.plans.facts import (
    REJECTED_ACCOUNT_MONTHS,
    _check_keys,
    read_dimensions,
    with_keys_as_of,
    with_month_end_keys,
)
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.names import publish_views
from ledgerstar.plans.refresh import go_live, run_night, run_workday
from ledgerstar.plans.restate import apply_postings
from ledgerstar.storage.scratch import stage
from tests.banks import make_customer_update
from tests.events import EventLog
from tests.support import get_physical_plan, to_sorted_tuples

MAR = date(2019, 3, 31)
APR = date(2019, 4, 30)
MAY = date(2019, 5, 31)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ACCOUNTS = range(100, 300)
MONTHS = [date(2016 + n // 12, n % 12 + 1, 5) for n in range(30)]
ACCOUNT_MONTHS = len(ACCOUNTS) * len(MONTHS)


@pytest.fixture(scope="module")
def sources(bank):
    """Extend the tiny bank dataset with accounts that have one posting per month in MONTHS."""
    return bank(
        src_account=[(account_id, "A", None, 1, 1, 1) for account_id in ACCOUNTS],
        src_ledger=[
            (
                day.toordinal() * 1000 + account_id,
                account_id,
                day,
                Decimal(account_id),
                1,
                datetime(2019, 1, 1),
            )
            for day in MONTHS
            for account_id in ACCOUNTS
        ],
    )


@pytest.fixture
def work_of(spark, tmp_path_factory):
    def collect_metrics(step):
        with EventLog(spark, tmp_path_factory.mktemp("events")) as event_log:
            with event_log.labelled("step"):
                step()
            return event_log.read()["step"]

    return collect_metrics


def force_evaluation(df):
    df.write.format("noop").mode("overwrite").save()


def test_key_lookup_does_not_broadcast_large_dimensions(spark, work_of):
    members_df = spark.range(200_000, numPartitions=2)
    accounts_df = members_df.selectExpr(*[f"id AS {d.natural_key}" for d in DIMENSIONS])
    dimensions = {
        d: members_df.selectExpr(
            f"id AS {d.natural_key}", f"id + 1 AS {d.surrogate_key}"
        )
        for d in DIMENSIONS
    }
    keyed_df = with_keys_as_of(
        accounts_df.select("account_id"), accounts_df, dimensions
    )
    assert work_of(lambda: force_evaluation(keyed_df)).result_bytes < 1_000_000
    keys_match_expr = " AND ".join(
        f"{d.surrogate_key} = account_id + 1" for d in DIMENSIONS
    )
    assert keyed_df.filter(keys_match_expr).count() == 200_000


def test_dimension_read_needs_no_join_after_nightly_load(warehouse, sources):
    go_live(warehouse, sources, MAR)
    run_night(warehouse, sources, APR)
    accounts_df = warehouse.read(DIM_ACCOUNT)
    assert accounts_df.filter(f"valid_from = DATE'{APR}'").count() == 3
    assert "Join" not in get_physical_plan(accounts_df)


def test_key_lookups_shuffle_account_months_once(warehouse, sources, setting, work_of):
    go_live(warehouse, sources, MAR)
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    account_months_df = warehouse.read(FACT_ACCOUNT_MONTH).select(
        "account_id", "date_key"
    )
    histories = warehouse.read(ACCOUNT_OWNERSHIP), read_dimensions(warehouse)
    keyed_df = with_month_end_keys(account_months_df, *histories)
    assert (
        work_of(lambda: force_evaluation(keyed_df)).rows_shuffled < 2 * ACCOUNT_MONTHS
    )
    key_columns = [
        *account_months_df.columns,
        *(dimension.surrogate_key for dimension in DIMENSIONS),
    ]
    assert to_sorted_tuples(keyed_df.select(key_columns)) == to_sorted_tuples(
        warehouse.read(FACT_ACCOUNT_MONTH).select(key_columns)
    )


def test_totals_do_not_reshuffle_account_months(warehouse, sources, setting, work_of):
    load_missing_dimensions(warehouse, sources)
    setting("spark.sql.files.minPartitionNum", "1")
    metrics = work_of(lambda: apply_postings(warehouse, sources, sources.ledger, {}))
    assert metrics.rows_shuffled < 6.8 * ACCOUNT_MONTHS
    fact_df = warehouse.read(FACT_ACCOUNT_MONTH).filter("account_id = 100")
    assert to_sorted_tuples(fact_df.selectExpr("count(*)", "max(current_balance)")) == [
        (30, 3000)
    ]


def postings(spark, count):
    date_expr = "DATE'2019-01-05' + int(id % 90) AS transaction_date"
    return spark.range(count).selectExpr("id AS account_id", date_expr, "1.5 AS amount")


def assert_partitions_scale_with_postings(spark, transform):
    small_df, large_df = (transform(postings(spark, count)) for count in (4096, 40_960))
    plan = get_physical_plan(large_df)
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
    assert large_df.rdd.getNumPartitions() == 10 * small_df.rdd.getNumPartitions()


def test_monthly_activity_partitions_scale_with_input(spark, setting):
    setting(ADVISORY_PARTITION_SIZE_KEY, "64k")
    assert_partitions_scale_with_postings(spark, monthly_activity)


def test_resumed_load_publishes_validated_fact_without_rewrite(
    warehouse, sources, work_of
):
    def load(target):
        run_initial_load(target, sources, MAR, "first")

    assert run_until_publish(FACT_ACCOUNT_MONTH, warehouse, load)
    assert work_of(lambda: load(warehouse)).rows_written == 0
    assert warehouse.read(FACT_ACCOUNT_MONTH).count() == ACCOUNT_MONTHS + 5


def test_resumed_load_rebuilds_fact_when_ledger_changes(warehouse, sources):
    def load(target, ledger_df=sources.ledger):
        run_initial_load(
            target, sources.with_tables(src_ledger=ledger_df), MAR, "first"
        )

    assert run_until_publish(FACT_ACCOUNT_MONTH, warehouse, load)
    load(warehouse, stage(sources.ledger.filter("account_id = 100")).rows)
    assert warehouse.read(FACT_ACCOUNT_MONTH).count() == len(MONTHS)


def test_surrogate_key_assignment_uses_more_partitions_for_wide_rows(spark, setting):
    setting(ADVISORY_PARTITION_SIZE_KEY, "64k")
    narrow_df = spark.range(16_384)
    wide_df = narrow_df.selectExpr(
        "id", *[f"id + {n} AS measure_{n}" for n in range(11)]
    )
    for df, expected_partitions in ((narrow_df, 1), (wide_df, 12)):
        keyed_df = assign_surrogate_keys(df, "key", ["id"])
        assert keyed_df.rdd.getNumPartitions() == expected_partitions
        assert keyed_df.filter("key = id + 1").count() == 16_384


def test_closing_balance_partitions_scale_with_input(spark, setting):
    setting(ADVISORY_PARTITION_SIZE_KEY, "64k")
    assert_partitions_scale_with_postings(spark, closing_balances)


def test_foreign_key_check_does_not_explode_rows(spark):
    child_df = spark.range(10).selectExpr(
        "id AS first_key", "nullif(id % 4, 0) AS second_key"
    )
    parents = {"first_key": spark.range(9), "second_key": spark.range(1, 3)}
    violations_df = multi_foreign_key_violations(
        child_df, {key: df.toDF(key) for key, df in parents.items()}
    )
    assert "Generate" not in get_physical_plan(violations_df)
    assert to_sorted_tuples(violations_df) == [
        ("unknown first_key", "9"),
        ("unknown second_key", "3"),
    ]


def test_months_without_upserts_are_read_without_a_shuffle(
    warehouse, sources, setting, work_of
):
    go_live(warehouse, sources, MAR)
    assert run_workday(warehouse, sources, APR) == 3
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    fact_df = warehouse.read(FACT_ACCOUNT_MONTH)
    assert work_of(lambda: force_evaluation(fact_df)).rows_shuffled < 10
    assert fact_df.count() == ACCOUNT_MONTHS + 8


@pytest.mark.parametrize("owner_arrives", ["2019-04-02", "2019-05-02"])
def test_nightly_load_scans_ledger_once(warehouse, bank, work_of, owner_arrives):
    def make_posting(posting_id, account_id, transaction_date, amount, posted_at):
        transaction_date = transaction_date and date(2019, *transaction_date)
        amount = amount and Decimal(amount)
        return (
            posting_id,
            account_id,
            transaction_date,
            amount,
            None,
            posted_at and datetime(2019, *posted_at),
        )

    # Synthetic data: a large history, plus edge cases for an account with a late-arriving owner.
    historical_postings = [
        make_posting(n, 1, (1, 5), 1, (1, 5)) for n in range(100, 30_100)
    ]
    edge_case_postings = [
        make_posting(20, 7, (1, 2), None, (1, 2)),
        *[make_posting(21, 7, (2, 2), 5, (2, 2))] * 2,
        make_posting(22, 7, (2, 3), 1, (4, 3)),
        make_posting(23, 7, (5, 4), 30, (4, 4)),
        *[make_posting(24, 7, (5, 5), 200, (5, 5))] * 2,
        make_posting(25, 7, None, 1000, (5, 5)),
        make_posting(26, 7, (5, 5), 1000, None),
        make_posting(27, None, (5, 5), 1000, (5, 5)),
        make_posting(28, 7, (5, 5), 1000, (6, 1)),
    ]
    account_attrs = ("A-007", None, 2, 1, 1)
    sources = bank(
        src_account=[(7, *account_attrs)],
        src_account_extract=[
            (7, APR, *account_attrs),
            (7, MAY, *account_attrs),
            (1, MAY, "A", None, 1, 1, 1),
        ],
        src_ledger=historical_postings + edge_case_postings,
        src_customer_update=[make_customer_update(1, 2, owner_arrives)],
    )
    go_live(warehouse, sources, MAR)
    for workday in (APR, MAY):
        assert work_of(
            partial(run_night, warehouse, sources, workday)
        ).rows_read < 2 * len(historical_postings)
    fact_df = warehouse.read(FACT_ACCOUNT_MONTH).filter(
        f"account_id = 7 OR date_key = DATE'{MAY}'"
    )
    select_exprs = (
        "account_id",
        "month(date_key)",
        "current_balance",
        "inflow_transactions_quantity",
    )
    assert to_sorted_tuples(fact_df.selectExpr(*select_exprs)) == [
        (1, 5, Decimal("30329.01"), 1),
        (7, 1, None, 0),
        (7, 2, 11, 3),
        (7, 5, 441, 3),
    ]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_multiple_foreign_keys_are_validated_independently(spark, setting, limit):
    setting(BROADCAST_THRESHOLD_KEY, limit)
    # Synthetic data: duplicates, nulls, and values found only in the other key's parent table.
    child_df = spark.sql(
        """VALUES (1L, 2L, 'a'), (2L, 1L, 'b'), (2L, 1L, 'b'), (2L, NULL, NULL), (NULL, 3L, 'a'),
                  (NULL, NULL, NULL) AS keys(left_key, right_key, code)"""
    )
    parents = {
        "left_key": spark.sql("VALUES 1L, 1L, NULL AS parent(left_key)"),
        "right_key": spark.sql("VALUES 2L AS parent(right_key)"),
        "code": spark.sql("VALUES 'a' AS parent(code)"),
    }
    assert to_sorted_tuples(multi_foreign_key_violations(child_df, parents)) == [
        ("unknown code", "b"),
        ("unknown left_key", "2"),
        ("unknown right_key", "1"),
        ("unknown right_key", "3"),
    ]
    assert multi_foreign_key_violations(child_df.limit(0), parents).isEmpty()


def test_all_fact_keys_are_validated_in_two_scans(warehouse, sources, work_of):
    run_initial_load(warehouse, sources, MAR)
    fact_table = warehouse.table(FACT_ACCOUNT_MONTH)
    calendar_df = warehouse.read(DIM_DATE)
    staged_version = fact_table.write(fact_table.read())
    dimensions = read_dimensions(warehouse)
    metrics = work_of(
        lambda: _check_keys(fact_table, staged_version, dimensions, calendar_df)
    )
    assert metrics.rows_read - calendar_df.count() < 2.5 * ACCOUNT_MONTHS

    incomplete_dimensions = {
        **dimensions,
        ACCOUNT: dimensions[ACCOUNT].filter("account_key <> 1"),
    }
    with pytest.raises(
        ConstraintViolation, match=f"account_key: 1; unknown date_key: {MAR}$"
    ):
        _check_keys(
            fact_table,
            staged_version,
            incomplete_dimensions,
            calendar_df.filter(f"date_key <> DATE'{MAR}'"),
        )


def test_reading_published_views_skips_hot_key_detection(
    warehouse, sources, setting, work_of
):
    run_initial_load(warehouse, sources, MAR)
    publish_views(warehouse)
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    metrics = work_of(lambda: _read_by_name(warehouse.spark, load_no=1))
    assert metrics.rows_read - warehouse.read(DIM_DATE).count() < 5.5 * ACCOUNT_MONTHS
    assert metrics.rows_written == ACCOUNT_MONTHS + 5


def test_account_dimension_join_scans_fact_once(warehouse, sources, setting, work_of):
    def read_fact_with_accounts():
        return read_star(
            warehouse, ["account_id"], {DIM_ACCOUNT: ["account_id AS found"]}
        )

    run_initial_load(warehouse, sources, MAR)
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    assert (
        work_of(lambda: force_evaluation(read_fact_with_accounts())).rows_read
        < 1.5 * ACCOUNT_MONTHS
    )
    assert (
        read_fact_with_accounts().filter("found = account_id").count()
        == ACCOUNT_MONTHS + 5
    )


def test_workday_load_detects_hot_keys_on_unaggregated_accounts(
    warehouse, bank, setting, monkeypatch
):
    def hot_keys_spy(df, key, num_partitions):
        plans_by_key[key] = get_physical_plan(df)
        return original_hot_keys(df, key, num_partitions)

    # Synthetic data: an account with all-null dimension references, duplicated in the extract.
    sources = bank(
        src_account_extract=[(7, APR, *[None] * 5)] * 2,
        src_ledger=[(20, 7, APR, Decimal(5), None, datetime(2019, 4, 30))],
    )
    go_live(warehouse, sources, MAR)
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    plans_by_key = {}
    original_hot_keys = joins._hot_keys
    monkeypatch.setattr(joins, "_hot_keys", hot_keys_spy)
    assert run_workday(warehouse, sources, APR) == 3
    assert "Aggregate" not in plans_by_key["customer_id"] + plans_by_key["employee_id"]
    rejected_df = warehouse.read(REJECTED_ACCOUNT_MONTHS).select("account_id", "reason")
    assert to_sorted_tuples(rejected_df) == [
        (7, "missing customer, currency, employee")
    ]
