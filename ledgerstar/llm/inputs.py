"""Input loading and cleaning for the corpus operators."""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Vocabularies are broadcast to every executor, so their size is limited.
MAX_VOCABULARY_BYTES = 64 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(str(source_dir), f"{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def deduplicate_by_key(df: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """Select ``key`` as a long plus ``columns``, dropping null keys and deduplicating by key.

    For duplicate keys, the row whose columns sort last is kept. The check for duplicates shuffles
    only the keys.
    """
    valid_df = df.select(F.col(key).cast("long"), *columns).filter(
        F.col(key).isNotNull()
    )
    if valid_df.groupBy(key).count().filter("count > 1").count() == 0:
        return valid_df
    max_row = F.max(F.struct(*valid_df.columns[1:])).alias("last")
    return valid_df.groupBy(key).agg(max_row).select(key, "last.*")


def bounded_sample(df: DataFrame, key: str, max_rows: int, row_count: int) -> DataFrame:
    """Sample at most ``max_rows`` of ``row_count`` rows by key hash, independent of row order."""
    unit_hash = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52)
    return (
        df.filter(unit_hash < 2 * max_rows / max(row_count, 1))
        .orderBy(unit_hash, key)
        .limit(max_rows)
    )


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read a tokenizer file, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return file.read_text(encoding="utf-8")
