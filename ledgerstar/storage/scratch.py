"""Stage intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.storage.files import TemporaryFolder
from ledgerstar.storage.parquet import write_with_metrics


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerstar-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for output that must persist after the job ends."""
    return posixpath.join(
        get_shared_root(spark), f"ledgerstar-{label}-{uuid.uuid4().hex}"
    )


@dataclass(frozen=True)
class StagedData:
    """A DataFrame materialized in scratch space, with the metrics collected during the write."""

    rows: DataFrame
    row_count: int
    figures: dict[str, Any]


def stage(rows: DataFrame, path: str | None = None, **metric_exprs: str) -> StagedData:
    """Materialize ``rows`` so that downstream steps read the same data without recomputing it.

    ``metric_exprs`` are aggregate SQL expressions, evaluated in the same pass as the write.
    """
    spark = rows.sparkSession
    path = path or new_shared_path(spark, "staged")
    metrics = write_with_metrics(rows, path, {"_rows": "count(*)", **metric_exprs})
    return StagedData(
        spark.read.schema(rows.schema).parquet(path), metrics.pop("_rows"), metrics
    )


class ScratchSpace:
    """A context manager for temporary staged data, which is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> ScratchSpace:
        self._folder = TemporaryFolder(
            self._spark, get_shared_root(self._spark), "ledgerstar-scratch"
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def stage(self, rows: DataFrame, **metric_exprs: str) -> StagedData:
        """Materialize ``rows`` in this scratch space using :func:`stage`."""
        return stage(
            rows, posixpath.join(self._folder.path, uuid.uuid4().hex), **metric_exprs
        )
