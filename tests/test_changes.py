"""Tests for the update, delete and upsert operators."""

import pytest

from ledgerstar.operators import changes
from ledgerstar.session import create_small_dataframe
from tests.support import to_sorted_tuples

SCHEMA = "id long, a string, b string"


@pytest.fixture
def rows(spark):
    return create_small_dataframe(
        spark, [(1, "x", "p"), (2, "y", "q"), (None, "z", "r")], SCHEMA
    )


def test_update_where_uses_pre_update_values(rows):
    swapped_df = changes.update_where(rows, "id = 1", {"a": "b", "b": "a"})
    assert to_sorted_tuples(swapped_df) == [
        (None, "z", "r"),
        (1, "p", "x"),
        (2, "y", "q"),
    ]


def test_update_from_can_set_null(spark, rows):
    source_df = create_small_dataframe(
        spark, [(2, None), (3, "new")], "id long, a string"
    )
    updated_df = changes.update_from(rows, source_df, "id")
    assert to_sorted_tuples(updated_df) == [
        (None, "z", "r"),
        (1, "x", "p"),
        (2, None, "q"),
    ]


def test_upsert_matches_on_full_composite_key(spark, rows):
    incoming_df = create_small_dataframe(
        spark, [(1, "x", "new"), (2, "other", "new")], SCHEMA
    )
    assert to_sorted_tuples(changes.upsert_by_key(rows, incoming_df, ["id", "a"])) == [
        (None, "z", "r"),
        (1, "x", "new"),
        (2, "other", "new"),
        (2, "y", "q"),
    ]


def test_first_and_last_per_group_sort_nulls_first(spark):
    values = [(1, None, "p"), (1, "a", "q"), (1, "b", None), (2, None, "r")]
    df = create_small_dataframe(spark, values, SCHEMA)
    assert to_sorted_tuples(changes.first_per_group(df, ["id"], ["a"])) == [
        (1, None, "p"),
        (2, None, "r"),
    ]
    assert to_sorted_tuples(changes.last_per_group(df, ["id"], ["a"])) == [
        (1, "b", None),
        (2, None, "r"),
    ]
