"""Replay stored source tables through a streaming job for backfills or testing."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerstar.operators.splitting import split_evenly
from ledgerstar.session import run_concurrently
from ledgerstar.storage.files import TemporaryFolder
from ledgerstar.storage.scratch import get_shared_root
from ledgerstar.streaming.job import StreamJob

# Column that defines the arrival order of each feed.
ARRIVAL_ORDER_COLUMNS = {
    "src_ledger": "posted_at",
    "src_account_extract": "workday",
    "src_customer_update": "update_id",
    "src_ledger_line": "line_id",
}
DEFAULT_NUM_BATCHES = 3


def replay(job: StreamJob, batches: Iterable[Sequence[DataFrame]]) -> DataFrame:
    """Write each batch (one DataFrame per feed) to a landing directory and run the job on it.

    The stream is stopped after every batch and resumed from its checkpoint for the next.
    Returns the job's result.
    """
    landing_dir = TemporaryFolder(
        job.spark, get_shared_root(job.spark), "ledgerstar-landing"
    )
    feed_paths = [posixpath.join(landing_dir.path, feed) for feed in job.feeds]
    for batch in batches:
        write_tasks = [
            partial(df.write.parquet, path, mode="append")
            for df, path in zip(batch, feed_paths, strict=True)
        ]
        run_concurrently(job.spark, *write_tasks)
        job.start(landing_dir.path).awaitTermination()
    landing_dir.remove()
    return job.result()


def replay_in_order(
    job: StreamJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Split the job's source tables into batches and replay them in arrival order."""
    feed_batches = [
        split_evenly(job.sources.table(feed), ARRIVAL_ORDER_COLUMNS[feed], num_batches)
        for feed in job.feeds
    ]
    return replay(job, zip(*feed_batches, strict=True))
