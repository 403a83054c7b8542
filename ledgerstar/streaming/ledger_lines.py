"""Streaming ingestion of posting files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.operators.changes import first_per_group
from ledgerstar.plans.deliveries import build_id_filter
from ledgerstar.plans.postings import (
    DELIVERED_POSTING_COLUMNS,
    REJECTED_LINE_COLUMNS,
    parse_for_storage,
)
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.scratch import ScratchSpace, StagedData
from ledgerstar.storage.tables import TableSpec, Warehouse
from ledgerstar.streaming.job import StreamJob
from ledgerstar.streaming.replay import replay_in_order

NEW_POSTINGS = TableSpec("integration", "new_postings", DELIVERED_POSTING_COLUMNS)
REJECTED_LINES = TableSpec("integration", "unreadable_lines", REJECTED_LINE_COLUMNS)


class LedgerLineStream(StreamJob):
    """Ingests postings not yet in the ledger, deduplicating by ID and keeping the earliest line."""

    name = "ledger_lines"
    feeds = ("src_ledger_line",)

    def apply(self, batch_id: int, lines: DataFrame) -> None:
        with ScratchSpace(self.spark) as scratch:
            parsed = scratch.stage(parse_for_storage(lines), postings="count(id)")
            run_concurrently(
                self.spark,
                lambda: self._quarantine(batch_id, parsed),
                lambda: self._keep_new_postings(batch_id, parsed, scratch),
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(NEW_POSTINGS)

    def _quarantine(self, batch_id: int, parsed: StagedData) -> None:
        table = self.warehouse.table(REJECTED_LINES)
        if self.lacks(table, batch_id):
            table.append(parsed.rows.filter("status <> 'ok'"), self.marks(batch_id))

    def _keep_new_postings(
        self, batch_id: int, parsed: StagedData, scratch: ScratchSpace
    ) -> None:
        table = self.warehouse.table(NEW_POSTINGS)
        if not parsed.figures["postings"] or not self.lacks(table, batch_id):
            return
        valid_postings = table.conform(parsed.rows.filter("status = 'ok'"))
        filter_by_id = build_id_filter(scratch, valid_postings, "id")
        existing_postings = filter_by_id(table.read()).selectExpr(
            "id", "line_id AS stored_line_id"
        )
        changes = scratch.stage(
            first_per_group(valid_postings, ["id"], ["line_id"])
            .join(filter_by_id(self.sources.ledger), "id", "left_anti")
            .join(existing_postings, "id", "left")
            .filter("stored_line_id IS NULL OR line_id < stored_line_id"),
            displacing="count(stored_line_id)",
        )
        if changes.figures["displacing"]:
            table.upsert(changes.rows, ["id"], marks=self.marks(batch_id))
        else:
            table.append(changes.rows, self.marks(batch_id))


def stream_append_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all delivered lines, and return the new postings with their source line IDs."""
    return replay_in_order(
        LedgerLineStream(Warehouse(spark), open_sources(spark, source_dir))
    )
