"""Pack token chunks into training sequences using hierarchical best-fit bin packing.

Chunks are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Nearly full bins are final. The remaining open bins become the items of the next level,
which merges several partitions and packs them again, until only one partition remains. Only lengths
are shuffled between levels; chunk contents are joined to their placements at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.llm.tasks import Columns, Workspace, map_groups
from ledgerstar.storage.scratch import stage

# ``open_fill`` is set on the first item of each bin that is passed to the next level.
_PLACEMENT_SCHEMA = "part bigint, bin bigint, offset bigint, open_fill bigint"
_ITEM_PLACEMENT_SCHEMA = f"item bigint, {_PLACEMENT_SCHEMA}"


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 2048,
    keys: Sequence[str] = ("doc_id", "piece"),
    *,
    fill_threshold: float = 0.99,
    partition_items: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, replacing existing columns of those names.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Chunks of equal length are
    ordered by ``keys``, so the result is independent of the input partitioning. Each task packs
    about ``partition_items`` items, and each level merges ``fan_in`` partitions. Empty input
    returns an empty DataFrame.

    ``keys`` must be unique, as in the output of :func:`~ledgerstar.llm.pieces.tokenize_and_chunk`.
    Raises :class:`ValueError` if a key is null or ``length`` is not between 1 and ``capacity``.
    """
    if not 2 <= fan_in <= partition_items:
        raise ValueError("fan_in must be from 2 to partition_items")
    packer = _Packer(capacity, fill_threshold, partition_items // fan_in, tuple(keys))
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    with Workspace(chunks.sparkSession) as workspace:
        staged = stage(
            chunks.drop("sequence_id", "offset"),
            sound=f"count_if(length BETWEEN 1 AND {capacity} AND {keys_not_null})",
        )
        if staged.figures["sound"] < staged.row_count:
            raise ValueError(
                f"Every piece needs its keys and a length from 1 to {capacity}"
            )
        num_partitions = max(-(-staged.row_count // partition_items), 1)
        partition_id = F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).alias("part")
        grouped = staged.rows.select(*keys, "length", partition_id).groupBy("part")
        key_schema = StructType([staged.rows.schema[key] for key in keys]).toDDL()
        packed = workspace.stage(
            map_groups(
                grouped, packer.pack_pieces, f"{key_schema}, {_PLACEMENT_SCHEMA}"
            )
        ).rows

        levels = [packed]
        while num_partitions > 1:
            num_partitions = -(-num_partitions // fan_in)
            open_bins = (
                levels[-1]
                .filter("open_fill > 0")
                .selectExpr(
                    f"part div {fan_in} AS part", "bin AS item", "open_fill AS length"
                )
            )
            merged = map_groups(
                open_bins.groupBy("part"), packer.pack_bins, _ITEM_PLACEMENT_SCHEMA
            )
            levels.append(workspace.stage(merged).rows)
        resolved = levels.pop()
        while levels:
            resolved = _resolve_nested_placements(levels.pop(), resolved)
        placements = stage(
            resolved.select(*keys, F.col("bin").alias("sequence_id"), "offset")
        ).rows
    return staged.rows.join(placements, list(keys))


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bin ids and offsets."""
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, num_bins = [], [], 0
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bin_ids), np.array(offsets)


@dataclass(frozen=True)
class _Packer:
    """Packs one partition, passing at most its ``max_open`` emptiest bins to the next level.

    The limit keeps partition sizes bounded at every level. Best fit leaves at most one bin half
    empty, and two fuller bins can never be merged, so the emptiest are the most useful later.
    """

    capacity: int
    nearly_full: float
    max_open: int
    keys: tuple[str, ...]

    def pack_pieces(self, chunks: pa.Table) -> Columns:
        """Pack chunks into new bins, whose ids combine the partition id and local bin index."""
        chunks, placements = self._pack(chunks, self.keys)
        bin_ids = chunks["part"].to_numpy() << 32 | placements["bin"]
        return {**{key: chunks[key] for key in self.keys}, **placements, "bin": bin_ids}

    def pack_bins(self, bins: pa.Table) -> Columns:
        """Merge open bins. Each merged bin inherits the id of the bin at offset 0."""
        bins, placements = self._pack(bins, ["item"])
        bin_ids = bins["item"].to_numpy()[placements["offset"] == 0]
        return {"item": bins["item"], **placements, "bin": bin_ids[placements["bin"]]}

    def _pack(self, items: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, Columns]:
        items = items.sort_by(
            [("length", "descending"), *((key, "ascending") for key in keys)]
        )
        lengths = items["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), self.capacity)
        bin_fill = np.bincount(bin_ids, lengths).astype(np.int64)
        is_open = bin_fill < self.nearly_full * self.capacity
        is_open[np.argsort(bin_fill, kind="stable")[self.max_open :]] = False
        open_fill = np.where(is_open[bin_ids] & (offsets == 0), bin_fill[bin_ids], 0)
        placements = {"bin": bin_ids, "offset": offsets, "open_fill": open_fill}
        return items, {"part": items["part"], **placements}


def _resolve_nested_placements(
    placements: DataFrame, parent_placements: DataFrame
) -> DataFrame:
    """Update the bin and offset of items whose bin was merged into another at the parent level."""
    bin_mapping = parent_placements.selectExpr(
        "item AS bin", "bin AS _into", "offset AS _shift"
    )
    updates = {
        "bin": F.coalesce("_into", "bin"),
        "offset": F.expr("offset + coalesce(_shift, 0)"),
    }
    return (
        placements.join(bin_mapping, "bin", "left")
        .withColumns(updates)
        .drop("_into", "_shift")
    )
