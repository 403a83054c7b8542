"""Base class for streaming jobs: file sources, checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerstar.sources.tables import SOURCE_SCHEMAS, BankSources
from ledgerstar.storage.files import Folder
from ledgerstar.storage.tables import CommitMetadata, Table, Warehouse


class StreamJob(ABC):
    """A streaming job that ingests Parquet files arriving in ``<landing_dir>/<source table>``.

    After a failure, Spark replays the unfinished micro-batch. To stay idempotent, a job publishes
    the batch ID with each table's data and skips tables that have already recorded it. The state
    that the job computes from is published last, so a replayed batch starts from the same state.
    """

    name: str
    feeds: tuple[str, ...]

    def __init__(
        self,
        warehouse: Warehouse,
        sources: BankSources,
        part_of: StreamJob | None = None,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.sources = sources
        # A nested job uses the batch IDs of its parent's query.
        self._batch_mark = f"{(part_of or self).name}_batch"

    def prepare(self) -> None:
        """Initialize any missing state that the first micro-batch depends on."""

    @abstractmethod
    def apply(self, batch_id: int, *batches: DataFrame) -> None:
        """Process one micro-batch, given as one DataFrame per entry in ``feeds``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        Without a trigger ``interval`` such as '1 minute', process the available data and stop.
        """
        self.prepare()
        streams = [
            self._read_feed(landing_dir, feed, max_files_per_trigger)
            for feed in self.feeds
        ]

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            feed_batches = [
                batch.filter(f"{feed} IS NOT NULL").select(f"{feed}.*")
                for feed in self.feeds
            ]
            self.apply(batch_id, *feed_batches)

        # Batch IDs are specific to a checkpoint, so store it with the tables that record them.
        checkpoint = posixpath.join(self.warehouse.root, "_checkpoints", self.name)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def lacks(self, table: Table, batch_id: int) -> bool:
        """Return whether the micro-batch has yet to be applied to the table."""
        return table.mark(self._batch_mark, -1) < batch_id

    def marks(self, batch_id: int) -> CommitMetadata:
        """Return the commit metadata that records a micro-batch as applied."""
        return {self._batch_mark: batch_id}

    def _read_feed(
        self, landing_dir: str, feed: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        folder = Folder(self.spark, posixpath.join(landing_dir, feed))
        folder.make()
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[feed])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder.path).selectExpr(f"struct(*) AS {feed}")
