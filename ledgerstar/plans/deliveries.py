"""Idempotent ingestion of batches that may overlap or be redelivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerstar.operators.changes import delete_matching
from ledgerstar.operators.joins import fits_broadcast
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import Table

IDS_PER_BLOCK = 100_000


def append_new_rows(table: Table, df: DataFrame, key_col: str) -> int:
    """Append rows whose integer ``key_col`` is not yet in the table, and return their count."""
    if table.is_empty:
        return table.append(df)
    with ScratchSpace(table.spark) as scratch:
        existing_df = build_id_filter(scratch, df, key_col)(table.read())
        pending_write = table.write(delete_matching(df, existing_df, [key_col]))
    if pending_write.row_count:
        table.append_draft(pending_write)
    return pending_write.row_count


def build_id_filter(
    scratch: ScratchSpace, batch_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a much larger table to a batch's IDs without a full shuffle.

    IDs tend to increase over time, so a range filter enables Parquet data skipping. If an outlier
    widens the range, a semi join on the batch's few ID blocks still prunes nearly every row.
    """
    bounds = {
        "lowest": f"coalesce(min({key_col}), 0)",
        "highest": f"coalesce(max({key_col}), -1)",
    }
    ids = scratch.stage(batch_df.select(key_col).dropna().distinct(), **bounds)
    block_expr = f"{key_col} div {IDS_PER_BLOCK} AS block"
    can_broadcast = fits_broadcast(ids.rows)
    id_blocks = (
        None
        if can_broadcast
        else scratch.stage(ids.rows.selectExpr(block_expr).distinct())
    )

    def filter_by_ids(df: DataFrame) -> DataFrame:
        pruned_df = df.filter(
            f"{key_col} BETWEEN {ids.figures['lowest']} AND {ids.figures['highest']}"
        )
        if id_blocks:
            pruned_df = pruned_df.selectExpr("*", block_expr).join(
                id_blocks.rows, "block", "left_semi"
            )
        return pruned_df.join(ids.rows, key_col, "left_semi")

    return filter_by_ids
