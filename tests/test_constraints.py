"""Tests for schema conformance and key constraints."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from ledgerstar.operators import constraints
from ledgerstar.session import create_small_dataframe
from tests.support import to_sorted_tuples


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id long NOT NULL, name varchar(2), amount decimal(4,2)")


def test_conform_rounds_half_away_from_zero_and_fills_missing_columns(spark, schema):
    df = create_small_dataframe(
        spark, [(Decimal("-0.005"), 1), (None, 2)], "amount decimal(9,3), id int"
    )
    conformed_df = constraints.conform_schema(df, schema)
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("amount", "decimal(4,2)"),
    ]
    assert to_sorted_tuples(conformed_df) == [
        (1, None, Decimal("-0.01")),
        (2, None, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_in_either_ansi_mode(spark, schema, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    df = create_small_dataframe(spark, [(Decimal("99.995"),)], "amount decimal(9,3)")
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        constraints.conform_schema(df, schema).collect()


def test_profile_counts_length_in_code_points(spark, schema):
    df = create_small_dataframe(
        spark, [(1, "𠮷𠮷"), (1, "ab "), (None, None)], "id long, name string"
    )
    profile = constraints.profile_rows(df, schema, "id")
    assert profile == constraints.Profile(3, 1, nulls={"id": 1}, too_long={"name": 1})


def test_enforce_reports_violating_values(spark):
    df = create_small_dataframe(spark, [(1,), (1,), (7,), (None,), (None,)], "id long")
    message = r"t: repeated id: \{1\}; unknown id: 7$"
    with pytest.raises(constraints.ConstraintViolation, match=message):
        constraints.enforce(
            "t",
            constraints.primary_key_violations(df, ["id"]),
            constraints.foreign_key_violations(df, spark.range(3), "id"),
        )
