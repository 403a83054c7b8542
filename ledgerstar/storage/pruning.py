"""Partition pruning and predicate pushdown to read only the history a batch needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerstar.operators.joins import lookup
from ledgerstar.storage.tables import Table

KEYS_PER_FILTER = 1000


def read_since(table: Table, start_dates: DataFrame) -> DataFrame:
    """Return each key's rows from the partitions on or after its start date.

    ``start_dates`` has one row per key: the table's ``sort_by`` column and a ``since`` date. It is
    read twice, so it should be staged. Partitions before the earliest date are pruned. The keys
    with the earliest start dates are pushed down to Parquet as a filter, so a few late-arriving
    rows do not force a batch to scan the history of every key.
    """
    key = table.spec.sort_by
    start_dates = start_dates.select(table.spec.sort_by, "since")
    earliest = (
        [] if table.is_empty else start_dates.orderBy("since").take(KEYS_PER_FILTER + 1)
    )
    if not earliest:
        return table.read(())
    partitions = {day for day in table.partitions if day >= earliest[0].since}
    has_more_keys = len(earliest) > KEYS_PER_FILTER
    full_scan_partitions = {
        day for day in partitions if has_more_keys and day >= earliest[-1].since
    }
    key_literals = ", ".join(f"{row[key]}L" for row in earliest)
    df = (
        table.read(partitions - full_scan_partitions)
        .filter(f"{key} IN ({key_literals})")
        .union(table.read(full_scan_partitions))
    )
    return lookup(
        df, start_dates, key, "left_semi", where=f"{table.spec.partition_by} >= since"
    )
