"""Write Parquet and collect metrics in a single pass."""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation

from ledgerstar.functions.columns import named_exprs

SECONDS_TO_WAIT_FOR_FIGURES = 10


def write_with_metrics(
    df: DataFrame,
    path: str,
    metric_exprs: Mapping[str, str],
    partition_by: str | None = None,
) -> dict[str, Any]:
    """Write ``df`` to a new directory and return metrics defined by aggregate SQL expressions.

    Spark reports observed metrics through a listener event, which a busy application may drop.
    If the wait times out, the metrics are computed from the written files instead.
    """
    observation = Observation()
    aggregates = named_exprs(**metric_exprs)
    df.observe(observation, *aggregates).write.parquet(path, partitionBy=partition_by)
    if _wait_for_observation(observation):
        return observation.get
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.agg(*aggregates).first().asDict()


def _wait_for_observation(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + SECONDS_TO_WAIT_FOR_FIGURES
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.005)
    return future.isCompleted()
