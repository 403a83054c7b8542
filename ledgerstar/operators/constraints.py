"""Spark checks for the key, null and length constraints that Parquet cannot enforce.

Column constraints are declared in the schema: ``NOT NULL`` for a required column and
``varchar(n)`` for a length limit in code points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import cast_or_fail
from ledgerstar.operators.joins import PEER_BROADCAST_FRACTION, fits_broadcast, lookup
from ledgerstar.storage.scratch import stage

EXAMPLES_IN_ERROR = 5


class ConstraintViolation(Exception):
    """Raised when rows violate a declared constraint, before any data is published."""


def required_columns(schema: StructType) -> list[str]:
    """Return the columns declared ``NOT NULL``."""
    return [field.name for field in schema if not field.nullable]


def length_limits(schema: StructType) -> dict[str, int]:
    """Return the declared length of each ``varchar`` column."""
    return {
        f.name: f.dataType.length for f in schema if isinstance(f.dataType, VarcharType)
    }


def without_constraints(schema: StructType) -> StructType:
    """Return the schema as stored in Parquet, with all columns nullable and no length limits."""
    limits = length_limits(schema)
    return StructType(
        [
            StructField(f.name, StringType() if f.name in limits else f.dataType)
            for f in schema
        ]
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, as an INSERT does.

    Missing columns are filled with null. Numbers are rounded to scale, and overflow fails the
    job. Strings are never truncated.
    """
    source_types = dict(df.dtypes)
    columns = []
    for field in without_constraints(schema):
        name = f"`{field.name}`"
        target_type = field.dataType.simpleString()
        if field.name not in source_types:
            columns.append(f"CAST(NULL AS {target_type}) AS {name}")
        elif source_types[field.name] != target_type:
            columns.append(f"{cast_or_fail(name, target_type)} AS {name}")
        else:
            columns.append(name)
    return df.selectExpr(*columns)


def column_problems(schema: StructType) -> Column:
    """Build an array of ``(column_name, problem, actual_length)``, one per violation in a row."""

    def violation_sql(condition: str, name: str, kind: str, length: str) -> str:
        fields = (
            f"'column_name', '{name}', 'problem', '{kind}', 'actual_length', {length}"
        )
        return f"CASE WHEN {condition} THEN named_struct({fields}) END"

    checks = [
        violation_sql(f"{name} IS NULL", name, "null", "CAST(NULL AS int)")
        for name in required_columns(schema)
    ] + [
        violation_sql(f"length({name}) > {limit}", name, "too_long", f"length({name})")
        for name, limit in length_limits(schema).items()
    ]
    return F.expr(f"array_compact(array({', '.join(checks)}))")


@dataclass(frozen=True)
class Profile:
    """Data quality metrics against a schema. The mappings count invalid rows per column."""

    row_count: int
    repeated_keys: int
    nulls: dict[str, int]
    too_long: dict[str, int]


def profile_rows(df: DataFrame, schema: StructType, key: str) -> Profile:
    """Count rows, duplicate ``key`` values and column constraint violations in one job."""
    null_checks = {name: f"{name} IS NULL" for name in required_columns(schema)}
    length_checks = {
        name: f"length({name}) > {n}" for name, n in length_limits(schema).items()
    }

    def violation_counts_sql(conditions: dict[str, str]) -> str:
        counts = [
            f"'{n}', count_if({cond})"
            for n, cond in conditions.items()
            if n in df.columns
        ]
        return f"map({', '.join(counts)})"

    metrics = df.agg(
        *named_exprs(
            row_count="count(*)",
            repeated_keys=f"count({key}) - count(DISTINCT {key})",
            nulls=violation_counts_sql(null_checks),
            too_long=violation_counts_sql(length_checks),
        )
    ).first()
    return Profile(
        metrics.row_count,
        metrics.repeated_keys,
        {name: count for name, count in metrics.nulls.items() if count},
        {name: count for name, count in metrics.too_long.items() if count},
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``."""
    counts = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*named_exprs(row_count="count(*)"))
    )
    return counts.filter("row_count > 1")


def incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, adding a comma-separated ``null_columns``."""
    names = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in columns)
    has_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return df.filter(has_null).selectExpr(
        "*", f"concat_ws(',', {names}) AS null_columns"
    )


def find_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose ``column`` is not null and has no matching parent key."""
    parent_keys = parent_df.selectExpr(f"{parent_key} AS {column}")
    if fits_broadcast(parent_keys):
        return lookup(
            df.filter(f"{column} IS NOT NULL"), parent_keys, column, "left_anti"
        )
    # The unmatched keys are usually few enough to broadcast, which avoids shuffling the rows.
    return lookup(
        df,
        stage(_find_unmatched_keys(df, parent_keys, column)).rows,
        column,
        "left_semi",
    )


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``(rule, value)`` row for each duplicate key, for :func:`enforce`."""
    columns = ", ".join(keys)
    return repeated_keys(df, keys).selectExpr(
        f"'repeated {columns}' AS rule", f"CAST(struct({columns}) AS string) AS value"
    )


def foreign_key_violations(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return a ``(rule, value)`` row for each orphaned ``key`` value, for :func:`enforce`."""
    return _find_unmatched_keys(df, parent_df, key).selectExpr(
        f"'unknown {key}' AS rule", f"CAST({key} AS string) AS value"
    )


def multi_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return :func:`foreign_key_violations` for several keys, using one pass per key data type.

    Key combinations are deduplicated first, so each is unpivoted and looked up only once.
    """
    dtypes = dict(df.dtypes)
    parents_by_type = defaultdict(dict)
    for key, parent_df in parents.items():
        parents_by_type[dtypes[key]][key] = parent_df
    return reduce(
        DataFrame.union,
        (
            _foreign_key_violations_for_type(df, group)
            for group in parents_by_type.values()
        ),
    )


def enforce(subject: str, *violations: DataFrame) -> None:
    """Evaluate all checks in one job, and raise :class:`ConstraintViolation` if any has a row."""
    sample = (
        reduce(DataFrame.union, violations)
        .orderBy("rule", "value")
        .take(EXAMPLES_IN_ERROR)
    )
    if sample:
        examples = "; ".join(f"{row.rule}: {row.value}" for row in sample)
        raise ConstraintViolation(f"{subject}: {examples}")


def _foreign_key_violations_for_type(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    keys = list(parents)
    references = df.select(keys).distinct().unpivot([], keys, "name", "value")
    parent_keys = (
        parents[key].selectExpr(f"'{key}' AS name", f"{key} AS value") for key in keys
    )
    unmatched = _find_unmatched_keys(
        references, reduce(DataFrame.union, parent_keys), "value", "name"
    )
    return unmatched.selectExpr(
        "'unknown ' || name AS rule", "CAST(value AS string) AS value"
    )


def _find_unmatched_keys(df: DataFrame, parent_df: DataFrame, *keys: str) -> DataFrame:
    child_keys = df.select(*keys).dropna().distinct()
    parent_keys = parent_df.select(*keys)
    if fits_broadcast(parent_keys, PEER_BROADCAST_FRACTION):
        return child_keys.join(parent_keys, list(keys), "left_anti")
    # Use a left join: Spark may push an anti join below distinct, sending a hot key to one task.
    joined = child_keys.join(
        parent_keys.withColumn("_known", F.lit(True)).hint("merge"), list(keys), "left"
    )
    return joined.filter("_known IS NULL").select(*keys)
