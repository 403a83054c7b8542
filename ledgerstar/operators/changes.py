"""UPDATE, DELETE and upsert as transformations: each returns the table's new contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.joins import lookup


def update_where(
    df: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Set columns to SQL expressions on the rows that satisfy ``condition``.

    All expressions are evaluated against the pre-update values.
    """
    return df.withColumns(
        {
            name: F.expr(f"IF({condition}, {value}, {name})")
            for name, value in assignments.items()
        }
    )


def update_from(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Overwrite columns with the values of the matching ``source`` row, including nulls.

    ``source`` must have one row per key. Unmatched rows are unchanged.
    """
    columns = [name for name in source.columns if name != key]
    joined = lookup(target, source.select(key, F.struct(*columns).alias("_new")), key)
    assignments = {name: f"_new.{name}" for name in columns}
    return update_where(joined, "_new IS NOT NULL", assignments).drop("_new")


def delete_matching(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows whose composite key occurs in ``changes``."""
    return target.join(changes.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` by composite key, replacing matching rows and inserting the rest."""
    return delete_matching(target, changes, keys).unionByName(
        changes.select(*target.columns)
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Partial aggregation avoids skew from large groups."""
    return _one_per_group(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group; see :func:`first_per_group`."""
    return _one_per_group(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _one_per_group(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
