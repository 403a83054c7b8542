"""Tests that streaming results match batch results regardless of arrival order or failures."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerstar.audits.star import build_constraint_report
from ledgerstar.bank.schedule import END_OF_APRIL, INITIAL_LOAD_DAY, MID_APRIL, MID_MAY
from ledgerstar.bank.snapshot import filter_posted_after
from ledgerstar.bank.sql import POSTING, build_snapshot_cte
from ledgerstar.bank.star import DIM_ACCOUNT, DIM_CUSTOMER, FACT_ACCOUNT_MONTH
from ledgerstar.jobs.recovery import Interruption
from ledgerstar.jobs.sql import MERGE_DIM_CUSTOMER_SQL
from ledgerstar.operators.ordering import ROWS_PER_SLICE_SETTING
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.refresh import go_live, run_workday
from ledgerstar.plans.restate import restate_by_arrival
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import Warehouse
from ledgerstar.streaming import sql
from ledgerstar.streaming.atm import AtmBurstStream, AtmHourlyStream
from ledgerstar.streaming.dimensions import (
    AccountHistoryStream,
    CurrentCustomerStream,
    CustomerHistoryStream,
)
from ledgerstar.streaming.facts import (
    FactStream,
    WarehouseStream,
    stream_whole_warehouse,
)
from ledgerstar.streaming.ledger_lines import LedgerLineStream
from ledgerstar.streaming.overdrafts import OverdraftAlertStream
from tests.banks import make_customer_update, make_tiny_bank, write_bank_sources
from tests.support import assert_tables_equal, run_sql, to_sorted_tuples

# Exclude surrogate keys because they depend on arrival order.
EXPECTED_SQL = {
    FactStream: sql.STREAM_FACT_MONTHLY_SQL,
    AccountHistoryStream: f"SELECT * EXCLUDE account_key FROM ({sql.STREAM_MERGE_DIM_ACCOUNT_SQL})",
    CustomerHistoryStream: f"SELECT * EXCLUDE customer_key FROM ({MERGE_DIM_CUSTOMER_SQL})",
    CurrentCustomerStream: sql.STREAM_CURRENT_CUSTOMERS_SQL,
    LedgerLineStream: sql.STREAM_APPEND_LEDGER_LINES_SQL,
    AtmHourlyStream: sql.STREAM_ATM_HOURLY_SQL,
    AtmBurstStream: sql.STREAM_ATM_BURSTS_SQL,
    OverdraftAlertStream: sql.STREAM_OVERDRAFT_ALERTS_SQL,
}


def run_with_failures(job_class, sources, folder):
    """Stream the feed in three random batches, injecting one failure per table in the second."""
    (feed,) = job_class.feeds
    feed_df = sources.table(feed).selectExpr("*", "int(rand(1) * 3) AS part")
    failed_tables = set()

    def fail_once(spec, draft):
        if spec.name not in failed_tables:
            failed_tables.add(spec.name)
            raise Interruption

    def run_stream(before_publish=None):
        warehouse = Warehouse(sources.spark, str(folder / "warehouse"), before_publish)
        job = job_class(warehouse, sources)
        job.start(str(folder)).awaitTermination()
        return job

    for batch_id in range(3):
        feed_df.filter(f"part = {batch_id}").drop("part").write.parquet(
            str(folder / feed), mode="append"
        )
        while True:
            try:
                job = run_stream(fail_once if batch_id == 1 else None)
                break
            except StreamingQueryException as error:
                assert "Interruption" in str(error)
    assert failed_tables
    return job.result().toArrow()


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    sources = open_sources(spark, awkward_dir)
    make_temp_dir = tmp_path_factory.mktemp
    runs = [
        partial(run_with_failures, job, sources, make_temp_dir(job.name))
        for job in EXPECTED_SQL
    ]
    spark.conf.set(ROWS_PER_SLICE_SETTING, 300)
    try:
        return dict(zip(EXPECTED_SQL, run_concurrently(spark, *runs), strict=True))
    finally:
        spark.conf.unset(ROWS_PER_SLICE_SETTING)


@pytest.mark.parametrize("job_class", EXPECTED_SQL)
def test_stream_matches_batch_despite_out_of_order_data_and_failures(
    results, awkward_dir, job_class
):
    expected = run_sql(awkward_dir, EXPECTED_SQL[job_class])
    assert_tables_equal(results[job_class].select(expected.column_names), expected)


def test_surrogate_keys_are_stable_across_batches(spark, awkward_dir, warehouse):
    sources = open_sources(spark, awkward_dir)
    job = AccountHistoryStream(warehouse, sources)
    job.prepare()
    keys_by_version = {}
    for batch_id, month in enumerate((4, 6, 5)):
        job.apply(
            batch_id, sources.account_extracts.filter(f"month(workday) = {month}")
        )
        for row in warehouse.read(DIM_ACCOUNT).collect():
            version = row.account_id, row.valid_from
            assert (
                keys_by_version.setdefault(version, row.account_key) == row.account_key
            )
    assert len(set(keys_by_version.values())) == len(keys_by_version)


def test_stream_preserves_scd2_versions_from_nightly_loads(warehouse, bank):
    may_extracts = [
        (n, MID_MAY, "M", overdraft, 1, 1, 1)
        for n, overdraft in ((1, 2500), (4, 9), (6, 50))
    ]
    late_extract = (3, MID_APRIL, "A-003", 900, 1, 1, 1)
    sources = bank(src_account_extract=[*may_extracts, late_extract])
    go_live(warehouse, sources, INITIAL_LOAD_DAY)
    run_workday(warehouse, sources, END_OF_APRIL)
    columns = ["account_key", "account_id", "valid_from", "allowed_overdraft"]
    existing_versions = to_sorted_tuples(warehouse.read(DIM_ACCOUNT).select(columns))

    job = AccountHistoryStream(warehouse, sources)
    job.prepare()
    feed_df = sources.account_extracts.filter(f"workday <> DATE'{END_OF_APRIL}'")
    for batch_id, batch_filter in enumerate(("id = 6", "id <> 6")):
        job.apply(batch_id, feed_df.filter(batch_filter))
    new_versions = [
        (9, 3, MID_APRIL, 900),
        (10, 3, END_OF_APRIL, 500),
        (11, 4, MID_MAY, 9),
    ]
    assert (
        to_sorted_tuples(job.result().select(columns))
        == existing_versions + new_versions
    )
    assert build_constraint_report(warehouse).filter("violations > 0").isEmpty()


def test_monthly_fact_reflects_late_arriving_dimension_changes(warehouse, bank):
    city_change = make_customer_update(1, 1, "2019-04-10 09:00", city=2)
    city_revert = make_customer_update(2, 1, "2019-04-10 17:00")
    owner_change = (3, date(2019, 3, 25), "A-003", 500, 404, 1, 1)
    sources = bank(
        src_customer_update=[city_change, city_revert],
        src_account_extract=[owner_change],
    )
    job = WarehouseStream(warehouse, sources)
    job.prepare()

    def apply_and_get_customer_keys(batch_id, *conditions):
        feeds = (
            sources.table(f).filter(c)
            for f, c in zip(job.feeds, conditions, strict=True)
        )
        job.apply(batch_id, *feeds)
        fact_df = warehouse.read(FACT_ACCOUNT_MONTH)
        return to_sorted_tuples(fact_df.selectExpr("month(date_key)", "customer_key"))

    assert apply_and_get_customer_keys(
        0, "update_id = 1", "false", "account_id = 3"
    ) == [(3, 1), (4, 2)]
    assert apply_and_get_customer_keys(1, "update_id = 2", "false", "false") == [
        (3, 1),
        (4, 1),
    ]
    reverted_version = warehouse.read(DIM_CUSTOMER).filter("customer_key = 2").first()
    assert reverted_version.valid_from == reverted_version.valid_to
    assert apply_and_get_customer_keys(2, "false", "id = 3", "false") == [(4, 1)]
    status_df = job.result().selectExpr("month(date_key)", "status", "current_balance")
    assert to_sorted_tuples(status_df) == [(3, "held", 50), (4, "loaded", 49)]


def test_warehouse_stream_covers_every_month_regardless_of_batching(
    spark, awkward_dir, warehouse
):
    def run_in_arbitrary_batches():
        job = WarehouseStream(warehouse, open_sources(spark, awkward_dir))
        job.prepare()
        for batch_id in range(3):
            batch_filter = f"pmod(hash(*), 3) = {batch_id}"
            job.apply(
                batch_id,
                *(job.sources.table(feed).filter(batch_filter) for feed in job.feeds),
            )
        return job.result()

    run_in_order = partial(stream_whole_warehouse, spark, awkward_dir)
    in_order_df, out_of_order_df = run_concurrently(
        spark, run_in_order, run_in_arbitrary_batches
    )
    assert to_sorted_tuples(out_of_order_df) == to_sorted_tuples(in_order_df)
    assert (
        build_constraint_report(warehouse)
        .filter("violations > 0 AND rule <> 'text length'")
        .isEmpty()
    )
    columns = [
        "account_id",
        "date_key",
        "current_balance",
        "inflow_amount",
        "outflow_amount",
    ]
    expected_sql = f"WITH {POSTING}, {build_snapshot_cte('fact')} SELECT {', '.join(columns)} FROM fact"
    assert_tables_equal(
        in_order_df.select(*columns).toArrow(), run_sql(awkward_dir, expected_sql)
    )
    status_df = in_order_df.selectExpr("status", "reason IS NULL").distinct()
    assert to_sorted_tuples(status_df) == [("held", False), ("loaded", True)]


def test_posting_is_held_until_account_and_customer_arrive(spark, warehouse, tmp_path):
    sources = open_sources(
        spark, write_bank_sources(tmp_path / "bank", make_tiny_bank())
    )
    posting_df = sources.ledger.filter("account_id = 6")
    extract_df = sources.account_extracts.filter("id = 6").replace(1, 2, "customer_id")
    update_df = sources.customers.selectExpr(
        "1L AS update_id",
        "2L AS customer_id",
        "TIMESTAMP_NTZ'2019-05-01' AS changed_at",
        "* EXCEPT (id)",
    )
    job = WarehouseStream(warehouse, sources)
    job.prepare()
    states = []
    for batch_id, incoming_df in enumerate((posting_df, extract_df, update_df)):
        feeds = [
            df if df is incoming_df else df.limit(0)
            for df in (update_df, extract_df, posting_df)
        ]
        job.apply(batch_id, *feeds)
        states += to_sorted_tuples(
            job.result().select("current_balance", "status", "reason")
        )
    assert states == [
        (25, "held", "missing account"),
        (25, "held", "missing customer"),
        (25, "loaded", None),
    ]
    keys_df = warehouse.read(FACT_ACCOUNT_MONTH).select("customer_key", "account_key")
    assert to_sorted_tuples(keys_df) == [(2, 6)]
    assert build_constraint_report(warehouse).filter("violations > 0").isEmpty()


def test_batch_to_stream_cutover_requires_restatement(spark, warehouse, tmp_path):
    folder = write_bank_sources(tmp_path / "bank", make_tiny_bank())
    sources = open_sources(spark, folder)
    job = FactStream(warehouse, sources)
    run_initial_load(warehouse, sources, INITIAL_LOAD_DAY)
    with pytest.raises(RuntimeError, match="Restate the fact"):
        job.prepare()
    restate_by_arrival(warehouse, sources, INITIAL_LOAD_DAY)
    job.prepare()
    job.apply(0, filter_posted_after(sources.ledger, INITIAL_LOAD_DAY))
    assert_tables_equal(
        job.result().toArrow(), run_sql(folder, sql.STREAM_FACT_MONTHLY_SQL)
    )
    with pytest.raises(RuntimeError, match="would count again"):
        restate_by_arrival(warehouse, sources, END_OF_APRIL)


def test_running_stream_picks_up_new_files(spark, awkward_dir, warehouse, tmp_path):
    sources = open_sources(spark, awkward_dir)
    job = CurrentCustomerStream(warehouse, sources)
    query = job.start(str(tmp_path / "landing zone"), interval="1 second")
    try:
        feed_dir = str(tmp_path / "landing zone" / "src_customer_update")
        sources.customer_updates.write.parquet(feed_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.result().toArrow(), run_sql(awkward_dir, sql.STREAM_CURRENT_CUSTOMERS_SQL)
    )
