"""Hash partitioning for many small entries, shuffling one row per bucket instead of per entry.

Each task batches its entries for a bucket into one row of arrays, called a *packet*. This is much
smaller and faster to shuffle than individual rows, provided packets hold many entries. With very
many buckets they would not, so entries are first shuffled to intermediate *relay* partitions that
each cover a range of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.arrays import list_array, run_start_mask
from ledgerstar.llm.tasks import Columns, map_blocks, map_groups, task_count

BUCKETS_PER_TASK = 32
MAX_ADDRESSES = 16_384
ENTRIES_PER_RELAY_BLOCK = 1_000_000


@dataclass(frozen=True)
class BucketLayout:
    """The bucket count, task count and number of buckets per relay for a shuffle."""

    count: int
    tasks: int
    per_relay: int

    @classmethod
    def sized(
        cls, spark: SparkSession, total_size: int, bucket_size: int
    ) -> BucketLayout:
        """Create a layout that splits ``total_size`` into buckets of at most ``bucket_size``."""
        num_tasks = task_count(spark, total_size, bucket_size * BUCKETS_PER_TASK)
        num_buckets = num_tasks * max(
            math.ceil(total_size / bucket_size / num_tasks), 1
        )
        return cls(
            num_buckets,
            num_tasks,
            math.isqrt(num_buckets) if num_buckets > MAX_ADDRESSES else 1,
        )

    def ddl(self, **entry_types: str) -> str:
        """Return the packet schema as DDL, given the entry column names and types."""
        columns = (
            {**entry_types, "bucket": "int"} if self.per_relay > 1 else entry_types
        )
        return ", ".join(
            [
                "address int",
                *(f"{name} array<{dtype}>" for name, dtype in columns.items()),
            ]
        )

    def pack(self, hashes: np.ndarray, **entries: np.ndarray) -> Columns:
        """Group entries into packets by the upper 32 bits of their 64-bit hashes."""
        bucket = ((hashes >> 32) % self.count).astype(np.min_scalar_type(self.count))
        payload = {**entries, "bucket": bucket} if self.per_relay > 1 else entries
        return group_into_lists("address", bucket // self.per_relay, payload)

    def apply(
        self, packets: DataFrame, func: Callable[[Columns], Columns], schema: str
    ) -> DataFrame:
        """Call ``func`` with all entries of each bucket. Its output must match ``schema``."""
        if self.per_relay > 1:
            packets = map_blocks(
                packets.hint("rebalance", "address"),
                _regroup_by_bucket,
                packets.drop("bucket").schema.toDDL(),
                sized_by="bucket",
                block_size=ENTRIES_PER_RELAY_BLOCK,
            )
        buckets = packets.repartitionById(self.tasks, "address").groupBy("address")
        return map_groups(
            buckets, lambda bucket: func(_flatten_packets(bucket)), schema
        )


def group_into_lists(key_column: str, keys: np.ndarray, entries: Columns) -> Columns:
    """Return one row per distinct key (in ``key_column``), collecting entry columns into lists."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(starts, len(order))
    list_columns = {
        column: list_array(offsets, values[order]) for column, values in entries.items()
    }
    return {key_column: keys[order[starts]], **list_columns}


def _flatten_packets(packets: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    names = [name for name in packets.column_names if name != "address"]
    return {name: np.asarray(pc.list_flatten(packets[name])) for name in names}


def _regroup_by_bucket(packets: pa.RecordBatch) -> Columns:
    entries = _flatten_packets(packets)
    return group_into_lists("address", entries.pop("bucket"), entries)
