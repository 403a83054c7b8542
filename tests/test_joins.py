"""Test that broadcast and shuffle lookups match plain joins and stay balanced under skew."""

import pytest

from ledgerstar.operators.joins import as_of_join, lookup
from ledgerstar.session import create_small_dataframe
from tests.support import get_physical_plan, to_sorted_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE pmod(id, 3) WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id div 10 END"
    return spark.range(30_000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def names(spark):
    return spark.range(2000).selectExpr("id AS key", "concat('n', id) AS name")


@pytest.mark.parametrize("limit", ["10MB", "100"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(skewed, names, setting, how, limit):
    setting(BROADCAST_THRESHOLD_KEY, limit)
    joined_df = lookup(skewed, names, "key", how)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(names, "key", how).select(*joined_df.columns)
    )


def test_lookup_broadcasts_only_within_threshold(skewed, names, setting):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup(skewed, names, "key")
    )
    setting(BROADCAST_THRESHOLD_KEY, "100")
    assert "SortMergeJoin" in get_physical_plan(lookup(skewed, names, "key"))


def test_hot_and_null_keys_are_spread_across_partitions(skewed, names, setting):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup(skewed, names, "key").selectExpr(
        "key", "name", "spark_partition_id() AS task"
    )
    assert (
        max(
            count
            for *_, count in to_sorted_tuples(joined_df.groupBy("key", "task").count())
        )
        < 7000
    )


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_lookup_with_range_condition(spark, setting, limit):
    setting(BROADCAST_THRESHOLD_KEY, limit)
    left_df = create_small_dataframe(
        spark, [(1, 4), (1, 5), (1, 9), (2, 5)], "key long, day int"
    )
    versions_df = create_small_dataframe(
        spark, [(1, 0, 5), (1, 5, 9)], "key long, since int, until int"
    )
    joined_df = lookup(
        left_df, versions_df, "key", where="since <= day AND day < until"
    )
    assert to_sorted_tuples(joined_df.drop("until")) == [
        (1, 4, 0),
        (1, 5, 5),
        (1, 9, None),
        (2, 5, None),
    ]


def test_as_of_join_takes_the_latest_change_even_if_null(spark):
    left_rows = [(1, 1), (1, 3), (1, 6), (2, 1), (2, 2), (None, 9)]
    change_rows = [(1, None, "a"), (1, 3, "b"), (1, 5, None), (2, 2, "c")]
    left_df = create_small_dataframe(spark, left_rows, "key long, day int")
    changes_df = create_small_dataframe(
        spark, change_rows, "key long, day int, value string"
    )
    assert to_sorted_tuples(as_of_join(left_df, changes_df, "key", "day")) == [
        (None, 9, None),
        (1, 1, "a"),
        (1, 3, "b"),
        (1, 6, None),
        (2, 1, None),
        (2, 2, "c"),
    ]
