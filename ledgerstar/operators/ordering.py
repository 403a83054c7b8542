"""Surrogate keys, running totals and dense ranks without a single-partition global sort.

Surrogate keys and running totals range-partition the rows into slices at sampled boundaries,
compute within each slice, and add an offset for the preceding slices. The boundaries are collected
as literals up front, so a row's slice depends only on its own values. Task retries are therefore
deterministic, and no intermediate result needs to be materialized.

The input is scanned up to four times, so it should be a stored table or a staged result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.operators.sizing import advised_bytes

ROWS_PER_SLICE_SETTING = "spark.ledgerstar.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 2_000_000
# Caps a slice at this multiple of the advisory partition size, so wide rows get smaller slices.
PARTITIONS_PER_SLICE = 2
BYTES_PER_VALUE = 8
# Below this row count, scheduling overhead outweighs the cost of sorting a slice.
MIN_ROWS_PER_SLICE = 50_000
# Limits the boundary count, the sample size and the size of every broadcast in this module.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 50
# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
POSITION_MASK = (1 << 33) - 1
RANK_SALTS = 64
_MICROSECOND_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``key_col`` with values ``after + 1, after + 2, ...`` in ascending order, nulls first.

    ``order_by`` must uniquely identify each row. Pass ``row_count`` if it is known to avoid a
    count; it is only used to size the slices.
    """
    row_count = df.count() if row_count is None else row_count
    num_slices = _slice_count(df, row_count)
    position_expr = f"{after}L + (monotonically_increasing_id() & {POSITION_MASK}) + 1"
    if num_slices == 1:
        # The row count is small enough to sort in a single partition.
        return (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .withColumn(key_col, F.expr(position_expr))
        )

    sliced_df = _with_slice(
        df, order_by, _sample_slice_boundaries(df, order_by, num_slices, row_count)
    )
    # The unpartitioned window and the broadcast hold only one row per slice.
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .count()
        .select("_slice", F.sum("count").over(preceding_window).alias("_rows_before"))
    )
    return (
        sliced_df.join(F.broadcast(offsets_df), "_slice", "left")
        .repartitionById(num_slices, "_slice")
        .sortWithinPartitions(*order_by)
        .withColumn(key_col, F.expr(f"coalesce(_rows_before, 0) + {position_expr}"))
        .drop("_slice", "_rows_before")
    )


def running_totals(
    df: DataFrame,
    group: str,
    order_by: Sequence[str],
    amount_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` and ``running_total`` within its group.

    Equivalent to a window partitioned by ``group``, but large groups are spread across tasks.
    ``group`` must not be null, and ``order_by`` must be unique within a group. The total is null
    until the first non-null amount.
    """
    row_count = df.count() if row_count is None else row_count
    num_slices = _slice_count(df, row_count)
    if num_slices == 1:
        return _with_running_totals(df, [group], order_by, amount_col)

    sort_cols = [group, *order_by]
    boundaries = _sample_slice_boundaries(df, sort_cols, num_slices, row_count)
    sliced_df = _with_slice(df, sort_cols, boundaries)

    # Only groups containing a boundary span slices, so there are at most two offsets per boundary.
    boundary_keys = F.inline(_boundaries_literal(df, sort_cols, boundaries))
    boundary_groups_df = (
        df.sparkSession.range(0, 1, numPartitions=1).select(boundary_keys).select(group)
    )
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.join(F.broadcast(boundary_groups_df), group, "left_semi")
        .groupBy(group, "_slice")
        .agg(F.count("*").alias("_rows"), F.sum(amount_col).alias("_total"))
        .select(
            F.col("_slice").alias("_into_slice"),
            F.col(group).alias("_continued"),
            F.sum("_rows").over(preceding_window).alias("_rows_before"),
            F.sum("_total").over(preceding_window).alias("_total_before"),
        )
        .filter("_rows_before > 0")
    )
    # The group comes first because Spark sorts fastest when the leading key varies within a task.
    slice_totals_df = _with_running_totals(
        sliced_df.repartitionById(num_slices, "_slice"),
        [group, "_slice"],
        order_by,
        amount_col,
    )
    join_condition = F.expr(f"_slice = _into_slice AND {group} = _continued")
    return slice_totals_df.join(
        F.broadcast(offsets_df), join_condition, "left"
    ).selectExpr(
        *df.columns,
        "position + coalesce(_rows_before, 0) AS position",
        "coalesce(_total_before + running_total, running_total, _total_before) AS running_total",
    )


def dense_ranks(
    df: DataFrame, rank_col: str, group: str, highest_first: str
) -> DataFrame:
    """Add ``rank_col``, the descending dense rank of a count column within ``group``.

    Null is treated as its own group. Only distinct counts are ranked, and there are few of them
    even in a large group. Each is ranked once per salt to avoid skew when the ranks are joined back.
    """
    salt = F.pmod(F.hash(*df.columns), F.lit(RANK_SALTS)).alias("salt")
    salted_df = df.withColumn("_tie", F.struct(group, highest_first, salt))
    rank_window = Window.partitionBy(f"_tie.{group}").orderBy(
        F.desc(f"_tie.{highest_first}")
    )
    ranks_df = (
        salted_df.select("_tie")
        .distinct()
        .withColumn(rank_col, F.dense_rank().over(rank_window))
    )
    return salted_df.join(ranks_df, "_tie").drop("_tie")


def _with_running_totals(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            "position": F.count("*").over(window),
            "running_total": F.sum(amount_col).over(window),
        }
    )


def _slice_count(df: DataFrame, row_count: int) -> int:
    """Choose the number of slices from the row count, row width and cluster parallelism."""
    spark = df.sparkSession
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    slices_by_rows = math.ceil(row_count / rows_per_slice)
    row_bytes = BYTES_PER_VALUE * len(df.columns)
    slices_by_bytes = math.ceil(
        row_count * row_bytes / (PARTITIONS_PER_SLICE * advised_bytes(spark))
    )
    slices_by_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_SLICE
    )
    return min(max(slices_by_rows, slices_by_bytes, slices_by_cores, 1), MAX_SLICES)


def _sample_slice_boundaries(
    df: DataFrame, order_by: Sequence[str], num_slices: int, row_count: int
) -> list[str]:
    """Return up to ``num_slices - 1`` ascending sort keys, as JSON, that split the rows evenly."""
    fraction = min(1.0, SAMPLES_PER_SLICE * num_slices / row_count)
    quantiles_expr = f"""transform(sequence(1L, {num_slices - 1}),
                                  cut -> get(sample, int(cut * size(sample) div {num_slices})))"""
    boundaries_df = (
        df.select(*order_by)
        .sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("sample"))
        .selectExpr(f"explode(array_compact({quantiles_expr})) AS cut")
        .select(F.to_json("cut", _MICROSECOND_JSON_OPTIONS))
    )
    return [boundary for (boundary,) in boundaries_df.collect()]


def _boundaries_literal(
    df: DataFrame, order_by: Sequence[str], boundaries: Sequence[str]
) -> Column:
    key_type = StructType([df.schema[name] for name in order_by])
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), f"array<{key_type.simpleString()}>"
    )


def _with_slice(
    df: DataFrame, order_by: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries less than or equal to the row's sort key.

    Uses a binary search, unrolled to one bit per step so that Spark can generate code for it.
    """
    sort_key = F.struct(*order_by)
    slice_id = F.col("_slice")
    sliced_df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = _boundaries_literal(
            df, order_by, boundaries[2**power - 1 :: 2 ** (power + 1)]
        )
        bit = F.when(F.get(midpoints, slice_id) <= sort_key, 1).otherwise(0)
        sliced_df = sliced_df.withColumn("_slice", slice_id * 2 + bit)
    return sliced_df
