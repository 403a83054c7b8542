"""Tests that surrogate keys, running totals and ranks match their window function equivalents."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext

from ledgerstar.operators.ordering import (
    ROWS_PER_SLICE_SETTING,
    assign_surrogate_keys,
    dense_ranks,
    running_totals,
)
from ledgerstar.session import create_small_dataframe
from ledgerstar.storage.tables import TableSpec
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def postings(spark):
    """Return skewed postings in which one hot account holds half of the rows.

    The hot account's timestamps are nearly identical and its earliest amounts are null.
    """
    rng = random.Random(1)
    start = datetime(2019, 1, 1)
    rows = []
    for posting_id in range(4000):
        is_hot_key = posting_id % 2
        account = 7 if is_hot_key else rng.choice([None, *range(40)])
        offset = timedelta(
            microseconds=posting_id // 1000 if is_hot_key else rng.randrange(10**9)
        )
        is_null = (is_hot_key and posting_id < 1500) or rng.random() < 0.1
        amount = None if is_null else Decimal(rng.randint(-9, 9))
        rows.append((posting_id, account, start + offset, amount))
    rng.shuffle(rows)
    return create_small_dataframe(
        spark, rows, "id long, account long, at timestamp_ntz, amount decimal(18,6)"
    )


@pytest.mark.parametrize("rows_per_slice", [10_000, 2000, 130])
def test_keys_are_consecutive_in_sort_order(postings, setting, rows_per_slice):
    setting(ROWS_PER_SLICE_SETTING, rows_per_slice)
    keyed_df = assign_surrogate_keys(
        postings.repartition(5), "key", ["account", "at", "id"], 2**40
    )
    expected_df = postings.selectExpr(
        "*", f"{2**40} + row_number() OVER (ORDER BY account, at, id)"
    )
    assert to_sorted_tuples(keyed_df) == to_sorted_tuples(expected_df)


def test_keys_and_counts_are_correct_after_task_retries(postings, setting, warehouse):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    setting(ROWS_PER_SLICE_SETTING, 1000)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    keyed_df = assign_surrogate_keys(postings.select("id"), "key", ["id"])
    table = warehouse.table(
        TableSpec("fact", "keyed", "id long, key long", surrogate_key="key")
    )
    assert (
        table.replace(keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema)) == 4000
    )
    assert table.highest_key == 4000
    assert to_sorted_tuples(table.read()) == [(n, n + 1) for n in range(4000)]


def test_downstream_filter_does_not_change_keys(postings, setting):
    setting(ROWS_PER_SLICE_SETTING, 500)
    keyed_df = assign_surrogate_keys(postings, "key", ["id"])
    assert to_sorted_tuples(keyed_df.filter("id IN (0, 3999)").select("key")) == [
        (1,),
        (4000,),
    ]


@pytest.mark.parametrize("kept", [0, 3])
def test_inaccurate_row_count_does_not_change_keys(postings, kept):
    keyed_df = assign_surrogate_keys(
        postings.filter(f"id < {kept}"), "key", ["id"], row_count=10**7
    )
    assert to_sorted_tuples(keyed_df.select("id", "key")) == [
        (n, n + 1) for n in range(kept)
    ]


@pytest.mark.parametrize("rows_per_slice", [10_000, 2000, 130])
def test_running_totals_match_window_function(postings, setting, rows_per_slice):
    setting(ROWS_PER_SLICE_SETTING, rows_per_slice)
    df = postings.filter("account IS NOT NULL")
    window = "OVER (PARTITION BY account ORDER BY at, id)"
    expected_df = df.selectExpr("*", f"row_number() {window}", f"sum(amount) {window}")
    assert to_sorted_tuples(
        running_totals(df, "account", ["at", "id"], "amount")
    ) == to_sorted_tuples(expected_df)


def test_skewed_key_is_spread_across_partitions(postings, setting):
    setting(ROWS_PER_SLICE_SETTING, 250)
    df = postings.filter("account IS NOT NULL")
    totals_df = running_totals(df, "account", ["at", "id"], "amount")
    partition_counts_df = (
        totals_df.selectExpr("position", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in to_sorted_tuples(partition_counts_df)) < 500


def test_dense_ranks_match_window_function(postings):
    df = postings.selectExpr("id", "account", "id div 300 AS size")
    expected_df = df.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY account ORDER BY size DESC)"
    )
    assert to_sorted_tuples(
        dense_ranks(df, "rank", "account", "size")
    ) == to_sorted_tuples(expected_df)
