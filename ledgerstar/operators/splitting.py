"""Split a table into consecutive ranges so that it can be loaded one batch at a time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_at(
    df: DataFrame, column: str, boundaries: Sequence[object]
) -> list[DataFrame]:
    """Split ``df`` into ``[start, end)`` ranges at ascending boundaries of a non-null column."""
    boundary_literals = [
        F.lit(str(value)).cast(df.schema[column].dataType) for value in boundaries
    ]
    batches = []
    for start, end in pairwise([None, *boundary_literals, None]):
        batch_df = df if start is None else df.filter(F.col(column) >= start)
        batches.append(
            batch_df if end is None else batch_df.filter(F.col(column) < end)
        )
    return batches


def split_evenly(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null column with roughly equal row counts."""
    if num_batches == 1:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (boundaries,) = df.select(
        F.percentile_approx(column, quantiles, 100).cast("array<string>")
    ).first()
    return split_at(df, column, boundaries or [])
