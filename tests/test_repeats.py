"""Test that posting and customer jobs can be rerun or resumed without data loss or duplicates."""

from datetime import date, datetime
from functools import partial

import pytest

from ledgerstar.bank.star import FACT_ACCOUNT_MONTH
from ledgerstar.jobs.customers import upsert_customers
from ledgerstar.jobs.postings import (
    archive_vanished_accounts,
    assign_ledger_keys,
    backfill_ledger_channel,
)
from ledgerstar.jobs.recovery import run_until_publish, interrupt_before_publish
from ledgerstar.plans import customers, postings
from ledgerstar.plans.dimensions import load_missing_dimensions
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.restate import restate_by_arrival
from ledgerstar.sources.tables import open_sources
from tests.support import to_sorted_tuples


@pytest.fixture
def sources(spark, awkward_dir):
    return open_sources(spark, awkward_dir)


@pytest.mark.parametrize(
    "job", [archive_vanished_accounts, assign_ledger_keys, backfill_ledger_channel]
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    first_result = to_sorted_tuples(job(spark, awkward_dir, warehouse.root))
    assert to_sorted_tuples(job(spark, awkward_dir, warehouse.root)) == first_result


def test_archiving_resumes_after_interruption_between_writes(warehouse, sources):
    warehouse.table(postings.LEDGER_COPY).replace(sources.ledger)
    busiest_account_df = sources.spark.sql("SELECT 1L AS account_id")
    archive = partial(postings.archive_accounts, accounts=busiest_account_df)
    assert run_until_publish(postings.LEDGER_COPY, warehouse, archive)
    assert warehouse.read(postings.LEDGER_COPY).count() == sources.ledger.count()
    archive(warehouse)
    archived_df = warehouse.read(postings.LEDGER_ARCHIVE)
    assert to_sorted_tuples(archived_df) == to_sorted_tuples(
        sources.ledger.filter("account_id = 1")
    )
    assert to_sorted_tuples(
        archived_df.union(warehouse.read(postings.LEDGER_COPY))
    ) == to_sorted_tuples(sources.ledger)


def test_every_posting_is_loaded_or_quarantined(warehouse, sources):
    postings.load_transaction_fact(warehouse, sources)
    loaded_df = warehouse.read(postings.FACT_TRANSACTION)
    rejected_df = warehouse.read(postings.REJECTED_POSTINGS)
    stored_ids_df = loaded_df.select("id").union(rejected_df.select("id"))
    assert to_sorted_tuples(stored_ids_df) == to_sorted_tuples(
        sources.ledger.select("id")
    )
    reasons = {row.reason for row in rejected_df.collect()}
    assert reasons == {
        "no account",
        "no date",
        "outside calendar",
        "no account version",
    }


def test_malformed_lines_are_quarantined_unchanged(warehouse, sources):
    for batch_filter in ("line_id % 3 < 2", "line_id % 3 > 0"):
        postings.ingest_lines(warehouse, sources.ledger_lines.filter(batch_filter))
    accepted_df = warehouse.read(postings.DELIVERED_POSTINGS)
    assert accepted_df.count() == accepted_df.distinct().count()
    malformed_df = sources.ledger_lines.join(accepted_df, "line_id", "left_anti")
    assert to_sorted_tuples(
        warehouse.read(postings.REJECTED_LINES).drop("status")
    ) == to_sorted_tuples(malformed_df)


def test_customer_validation_is_lossless_and_upsert_is_idempotent(
    spark, awkward_dir, warehouse, sources
):
    upsert_customers(spark, awkward_dir, warehouse.root)
    customers.validate_updates(
        warehouse, sources.customer_updates.filter("update_id % 2 = 0")
    )
    valid_df = warehouse.read(customers.VALID_CUSTOMER_UPDATES)
    invalid_df = warehouse.read(customers.REJECTED_CUSTOMER_UPDATES).drop("problems")
    assert to_sorted_tuples(valid_df.union(invalid_df)) == to_sorted_tuples(
        sources.customer_updates.distinct()
    )
    table = warehouse.table(customers.CURRENT_CUSTOMERS)
    rows_before = to_sorted_tuples(table.read())
    customers.upsert_latest_updates(table, valid_df)
    assert to_sorted_tuples(table.read()) == rows_before


def test_landing_rewrites_only_partitions_with_new_postings(warehouse, bank):
    ledger_df = bank().ledger
    folders = []
    for batch_filter, expected_count in (
        ("id <= 3", 3),
        ("id >= 2", 13),
        ("id >= 2", 0),
    ):
        assert (
            postings.land_postings(warehouse, ledger_df.filter(batch_filter))
            == expected_count
        )
        folders.append(set(warehouse.table(postings.LANDED_LEDGER).version.folders))
    (rewritten,) = folders[0] - folders[1]
    assert rewritten.endswith("posted_on=2019-01-15")
    assert folders[2] == folders[1]
    assert len(folders[2]) == len(warehouse.table(postings.LANDED_LEDGER).partitions)


def test_delivery_is_loaded_into_fact_table_exactly_once(warehouse, bank):
    # A resent posting, a late-arriving one, its duplicate with another amount, and a malformed line.
    raw_lines = [
        "9,3,2019-03-20,-10,2",
        "30,3,20190301,5,1",
        "30,3,20190301,7,1",
        "31;3",
    ]
    sources = bank(
        src_ledger_line=[
            (line_id, "july.csv", text) for line_id, text in enumerate(raw_lines)
        ]
    )
    load_missing_dimensions(warehouse, sources)
    restate_by_arrival(warehouse, sources, date(2019, 6, 30))
    deliver = partial(
        postings.load_delivery, sources=sources, lines=sources.ledger_lines
    )
    assert run_until_publish(FACT_ACCOUNT_MONTH, warehouse, deliver)
    assert deliver(warehouse) == 2
    versions = [table.version for table in warehouse.tables()]
    assert deliver(warehouse) == 0
    assert [table.version for table in warehouse.tables()] == versions
    monthly_df = warehouse.read(FACT_ACCOUNT_MONTH).filter("account_id = 3")
    assert to_sorted_tuples(
        monthly_df.selectExpr("month(date_key)", "current_balance")
    ) == [(3, 55), (4, 54)]
    rejected_df = warehouse.read(postings.REJECTED_LINES)
    assert to_sorted_tuples(rejected_df) == [(3, "july.csv", "31;3", "bad_field_count")]
    overflow_df = sources.ledger_lines.replace("31;3", "32,3,20190301,999999999999,1")
    with pytest.raises(Exception, match="does not fit"):
        deliver(warehouse, lines=overflow_df)
    assert warehouse.table(FACT_ACCOUNT_MONTH).version in versions


def test_delivery_after_reload_adds_only_postings_missing_from_ledger(warehouse, bank):
    lines = [
        (1, "july.csv", "30,5,20190701,5,1"),
        (2, "july.csv", "31,5,20190701,70,1"),
    ]
    overlapping_postings = [(30, 5, date(2019, 7, 1), 5, 1, datetime(2019, 7, 1))]
    for postings_in_ledger in ([], overlapping_postings):
        sources = bank(src_ledger_line=lines, src_ledger=postings_in_ledger)
        run_initial_load(warehouse, sources)
        restate_by_arrival(warehouse, sources, date(2019, 7, 31))
        postings.load_delivery(warehouse, sources, sources.ledger_lines)
        july_df = warehouse.read(FACT_ACCOUNT_MONTH).filter("account_id = 5")
        assert to_sorted_tuples(july_df.select("current_balance")) == [(75,)]


def test_interrupt_before_publish_raises_when_not_triggered(warehouse, sources):
    def bypass_interrupt(_):
        warehouse.table(postings.LEDGER_COPY).replace(sources.ledger)

    with pytest.raises(RuntimeError, match="did not stop"):
        interrupt_before_publish(postings.LEDGER_COPY, warehouse, bypass_interrupt)
