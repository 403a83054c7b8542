"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstar.llm.arrays import run_start_mask
from ledgerstar.storage.files import Folder
from ledgerstar.storage.scratch import ScratchSpace, new_shared_path

Columns = Mapping[str, Any]

MEGABYTE = 1 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


class Workspace(ScratchSpace):
    """Scratch space that cleans up each step's shuffle files once its result is written."""

    def __enter__(self) -> Workspace:
        super().__enter__()
        self._earlier_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, self._earlier_setting)
        super().__exit__(*exc_info)

    def stage_in_turn(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Stage DataFrames sequentially so shuffle files do not accumulate, then union them."""
        return reduce(DataFrame.union, [self.stage(df).rows for df in dfs])


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    *,
    carry: Iterable[str] = (),
    sized_by: str | None = None,
    block_size: int = 2 * MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to blocks of rows. It must return the columns declared in ``ddl``.

    A block holds about ``block_size`` bytes or elements of the ``sized_by`` column, and rows are
    never split. If ``func`` returns one row per input row, ``carry`` names columns to pass through.
    """
    passthrough_cols = list(carry)
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            for block in (
                _split_batch(batch, sized_by, block_size) if sized_by else [batch]
            ):
                columns = {
                    **{name: block[name] for name in passthrough_cols},
                    **func(block),
                }
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which must yield the columns declared in ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    _ship_library(groups.session)
    return groups.applyInArrow(
        lambda table: pa.Table.from_pydict(func(table), arrow_schema), schema
    )


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count that respects ``max_per_task``, or the shuffle partition count if higher."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // max_per_task),
    )


def _split_batch(
    batch: pa.RecordBatch, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(end_offsets // target_size)), len(batch)]
    ):
        yield batch.slice(start, stop - start)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_shared_path(spark, "library"))
    archive_name = f"{posixpath.basename(folder.path)}.zip"
    folder.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(posixpath.join(folder.uri, archive_name))
    _contexts_with_library.add(spark.sparkContext)
