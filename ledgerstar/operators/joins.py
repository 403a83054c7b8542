"""Lookup and as-of joins for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import create_small_dataframe

# Fraction of rows sampled to detect hot keys. Affects performance only, never results.
SKEW_SAMPLE = 0.01
# A hot key must account for more than 1 / 10,000 of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 10_000
# Split hot keys into salt buckets a quarter the size of a shuffle partition to balance the load.
PARTS_PER_PARTITION = 4
# Broadcasts go through the driver and save little when both tables are of similar size, so such
# joins only broadcast a table within this fraction of the session's broadcast threshold.
PEER_BROADCAST_FRACTION = 1 / 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str | Sequence[str] | None = None,
    where: str | None = None,
    skew_from: DataFrame | None = None,
    is_peer: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table``, which has one or a few rows for each value of ``key``.

    The table is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise both sides are shuffled, with hot and null keys salted across many tasks; detecting
    hot keys takes one pass over the key column. The salt is a hash of the ``spread_by`` columns,
    which should uniquely identify a row. The default is all columns, which prevents column
    pruning.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. ``where`` is an extra join condition
    on the columns of both sides. When chaining lookups, pass the original input as ``skew_from``
    so that hot key detection does not run the earlier joins. Set ``is_peer`` if the table may be
    about as large as ``rows``; see :func:`hint_peer_join`.
    """
    table = table.withColumnRenamed(key, "_table_key")
    condition = f"{key} = _table_key AND ({where or 'true'})"
    if fits_broadcast(table, PEER_BROADCAST_FRACTION if is_peer else 1):
        return rows.join(F.broadcast(table), F.expr(condition), how).drop("_table_key")

    parts = PARTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = F.broadcast(
        _hot_keys(rows if skew_from is None else skew_from, key, parts)
    )
    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    num_salts = F.expr(f"IF({key} IS NULL, {parts}, coalesce(_salts, 1))")
    hash_cols = [spread_by] if isinstance(spread_by, str) else spread_by or rows.columns
    salted = rows.join(hot_keys, key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*hash_cols), num_salts).alias("_salt")
    )
    replicated = (
        table.join(hot_keys.withColumnRenamed(key, "_table_key"), "_table_key", "left")
        .withColumn(
            "_table_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        )
        .drop("_salts")
    )
    replicated = replicated.hint("merge") if is_peer else replicated
    joined = salted.join(
        replicated, F.expr(f"_salt = _table_salt AND {condition}"), how
    )
    return joined.drop("_table_key", "_table_salt", "_salt")


def as_of_join(
    rows: DataFrame, changes: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each row to the latest change for its key at or before its ``time_col``.

    The added columns are null if there is no match. ``changes`` must have at most one row per key
    and time; a change with a null time applies from the start. Both sides are sorted together and
    scanned once, so unlike a range join, the cost is not multiplied by the changes per key. Each
    key is processed by a single task, so aggregate ``rows`` to daily grain first.
    """
    attributes = [name for name in changes.columns if name not in (key, time_col)]
    timeline = rows.selectExpr("*", "true AS _is_row").unionByName(
        changes.select(key, time_col, F.struct(*attributes).alias("_change")),
        allowMissingColumns=True,
    )
    latest = f"""last(_change, true) OVER (PARTITION BY {key} ORDER BY {time_col}, _is_row NULLS FIRST
                                           ROWS UNBOUNDED PRECEDING)"""
    filled = timeline.selectExpr("*", f"{latest} AS _latest")
    return filled.filter("_is_row").select(*rows.columns, "_latest.*")


def hint_peer_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for tables of similar size, unless ``table`` is very small."""
    return (
        table if fits_broadcast(table, PEER_BROADCAST_FRACTION) else table.hint("merge")
    )


def fits_broadcast(table: DataFrame, fraction: float = 1) -> bool:
    """Whether the estimated size is within a share of ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = fraction * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def _hot_keys(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Find keys with over ``1 / parts`` of the rows, with their salt bucket count as ``_salts``."""
    counts = rows.select(key).sample(SKEW_SAMPLE, seed=0).dropna().groupBy(key).count()
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.filter("count > 1").filter(
        fraction > 1 / min(parts, MAX_HOT_KEYS)
    )
    # Collect the result so that both sides of the join use the same sample.
    salt_counts = hot_keys.select(key, F.ceil(fraction * parts)).collect()
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, _salts bigint"
    return create_small_dataframe(rows.sparkSession, salt_counts, schema)
