"""Streaming jobs that maintain the monthly fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.snapshot import ACCOUNT_MONTH, FLOW_AMOUNTS, MEASURES
from ledgerstar.bank.star import (
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    FACT_ACCOUNT_MONTH,
    read_star,
)
from ledgerstar.plans.dimensions import load_missing_dimensions
from ledgerstar.plans.facts import REJECTED_ACCOUNT_MONTHS
from ledgerstar.plans.restate import (
    ACCOUNT_MONTH_ACTIVITY,
    apply_postings,
    require_activity,
)
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import BankSources, open_sources
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import Warehouse
from ledgerstar.streaming.dimensions import AccountHistoryStream, CustomerHistoryStream
from ledgerstar.streaming.job import StreamJob
from ledgerstar.streaming.replay import replay_in_order


class FactStream(StreamJob):
    """Applies streamed postings to the fact table, restating earlier months for late arrivals."""

    name = "fact_monthly"
    feeds = ("src_ledger",)

    def prepare(self) -> None:
        require_activity(self.warehouse)
        load_missing_dimensions(self.warehouse, self.sources)

    def apply(self, batch_id: int, postings: DataFrame) -> None:
        if self.lacks(self.warehouse.table(ACCOUNT_MONTH_ACTIVITY), batch_id):
            apply_postings(self.warehouse, self.sources, postings, self.marks(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.read(FACT_ACCOUNT_MONTH).select(*ACCOUNT_MONTH, *MEASURES)


class WarehouseStream(StreamJob):
    """Maintains both SCD Type 2 dimensions and the fact table from three feeds.

    The feeds share one query, so every table has a single writer and each micro-batch merges its
    dimension changes before its postings. A posting with a late-arriving account or customer is
    quarantined, then loaded in the first micro-batch where both exist. Each month is attributed to
    the owner, currency and officer as of month end, so the fact table does not depend on
    micro-batch boundaries.
    """

    name = "whole_warehouse"
    feeds = ("src_customer_update", "src_account_extract", "src_ledger")

    def __init__(self, warehouse: Warehouse, sources: BankSources):
        super().__init__(warehouse, sources)
        self._customers = CustomerHistoryStream(warehouse, sources, part_of=self)
        self._accounts = AccountHistoryStream(warehouse, sources, part_of=self)

    def prepare(self) -> None:
        FactStream(self.warehouse, self.sources).prepare()
        self._customers.prepare()
        self._accounts.prepare()

    def apply(
        self,
        batch_id: int,
        updates: DataFrame,
        extracts: DataFrame,
        postings: DataFrame,
    ) -> None:
        if not self.lacks(self.warehouse.table(ACCOUNT_MONTH_ACTIVITY), batch_id):
            return
        with ScratchSpace(self.spark) as scratch:
            # Stage the updates, since each scan of one feed reads the batch's files for all three.
            updates = scratch.stage(updates).rows
            run_concurrently(
                self.spark,
                partial(self._customers.apply, batch_id, updates),
                partial(self._accounts.apply, batch_id, extracts),
            )
            updated_customer_ids = updates.select("customer_id").distinct()
            apply_postings(
                self.warehouse,
                self.sources,
                postings,
                self.marks(batch_id),
                updated_customer_ids,
            )

    def result(self) -> DataFrame:
        """Return every account-month: 'loaded' with its business keys, or 'held' with a reason."""
        measure_columns = ["current_balance", *FLOW_AMOUNTS]
        dimension_columns = {
            DIM_CUSTOMER: ["customer_id"],
            DIM_CURRENCY: ["currency_id"],
            DIM_EMPLOYEE: ["employee_id"],
        }
        loaded = read_star(
            self.warehouse, ["account_id", *measure_columns], dimension_columns
        )
        rejected = self.warehouse.read(REJECTED_ACCOUNT_MONTHS)
        return rejected.selectExpr(
            *ACCOUNT_MONTH, *measure_columns, "'held' AS status", "reason"
        ).unionByName(
            loaded.selectExpr("*", "'loaded' AS status"), allowMissingColumns=True
        )


def stream_fact_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the whole ledger into the monthly fact table, and return its rows."""
    return replay_in_order(
        FactStream(Warehouse(spark), open_sources(spark, source_dir))
    )


def stream_whole_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream customer updates, account extracts and postings together, each in arrival order.

    Returns the balance and flows of every account-month, and whether it is 'loaded' in the fact
    table or still 'held' because a dimension member is missing.
    """
    return replay_in_order(
        WarehouseStream(Warehouse(spark), open_sources(spark, source_dir))
    )
