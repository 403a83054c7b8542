"""Streaming jobs that maintain dimension tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import (
    ACCOUNT_HISTORY,
    OWNERSHIP_HISTORY,
    extracts_to_changes,
)
from ledgerstar.bank.customers import (
    CUSTOMER_HISTORY,
    EDIT_ORDER,
    get_daily_changes,
    with_city,
)
from ledgerstar.bank.star import (
    ACCOUNT,
    ACCOUNT_OWNERSHIP,
    CUSTOMER,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    Dimension,
)
from ledgerstar.operators.changes import last_per_group
from ledgerstar.operators.history import WAS_VALID, HistoryRules
from ledgerstar.plans.customers import LAST_UPDATE_COLUMNS, upsert_latest_updates
from ledgerstar.plans.dimensions import load_dimension, load_missing_ownership
from ledgerstar.plans.history import (
    ACCOUNT_LOG,
    CUSTOMER_LOG,
    ChangeLog,
    merge_out_of_order_changes,
)
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import TableSpec, Warehouse
from ledgerstar.streaming.job import StreamJob
from ledgerstar.streaming.replay import replay_in_order

DIM_CURRENT_CUSTOMER = TableSpec(
    "dimension",
    "dim_current_customer",
    f"""customer_id bigint NOT NULL, first_name string, last_name string, phone_number string,
        is_active boolean, city_name string, region string, {LAST_UPDATE_COLUMNS}""",
)


class HistoryStream(StreamJob):
    """Maintains an SCD Type 2 dimension from a feed whose rows may arrive out of order.

    It shares its change log with the nightly merges, so it can take over a warehouse they loaded.
    ``targets`` are the tables that the feed updates, including the dimension itself.
    """

    dimension: Dimension
    log: ChangeLog
    targets: Mapping[TableSpec, HistoryRules]

    @abstractmethod
    def changes(self, feed_rows: DataFrame) -> DataFrame:
        """Convert feed rows to change records, at most one per business key and day."""

    def prepare(self) -> None:
        spec = self.dimension.spec
        if not self.warehouse.table(spec).exists:
            load_dimension(self.warehouse, self.dimension, self.sources)
        self.warehouse.table(spec).allow_nulls(self.targets[spec].attributes)

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        log_table = self.warehouse.table(self.log.spec)
        commit_metadata = self.marks(batch_id)
        if not self.lacks(log_table, batch_id):
            return
        pending = self.log.write(log_table, self.changes(batch))
        if not pending.row_count:
            return
        changes = log_table.read_draft(pending)
        source_rows = self.dimension.source_rows(self.sources)

        def merge_into_target(spec: TableSpec, rules: HistoryRules) -> None:
            if self.lacks(table := self.warehouse.table(spec), batch_id):
                merge_out_of_order_changes(
                    table,
                    changes,
                    rules,
                    self.log,
                    log_table,
                    source_rows,
                    commit_metadata,
                )

        run_concurrently(
            self.spark,
            *[partial(merge_into_target, *target) for target in self.targets.items()],
        )
        log_table.append_draft(pending, commit_metadata)

    def result(self) -> DataFrame:
        return self.warehouse.read(self.dimension.spec).filter(WAS_VALID)


class AccountHistoryStream(HistoryStream):
    """Maintains the account dimension and each account's owner and officer history from extracts."""

    name = "account_history"
    feeds = ("src_account_extract",)
    dimension = ACCOUNT
    log = ACCOUNT_LOG
    targets = {DIM_ACCOUNT: ACCOUNT_HISTORY, ACCOUNT_OWNERSHIP: OWNERSHIP_HISTORY}

    def prepare(self) -> None:
        super().prepare()
        load_missing_ownership(self.warehouse, self.sources)

    def changes(self, feed_rows: DataFrame) -> DataFrame:
        return extracts_to_changes(feed_rows)


class CustomerHistoryStream(HistoryStream):
    """Maintains the customer dimension from a stream of updates."""

    name = "customer_history"
    feeds = ("src_customer_update",)
    dimension = CUSTOMER
    log = CUSTOMER_LOG
    targets = {DIM_CUSTOMER: CUSTOMER_HISTORY}

    def changes(self, feed_rows: DataFrame) -> DataFrame:
        return get_daily_changes(feed_rows, self.sources.cities)


class CurrentCustomerStream(StreamJob):
    """Maintains the latest record per customer (SCD Type 1), even if updates arrive out of order."""

    name = "current_customers"
    feeds = ("src_customer_update",)

    def prepare(self) -> None:
        table = self.warehouse.table(DIM_CURRENT_CUSTOMER)
        if not table.exists:
            table.replace(CUSTOMER.source_rows(self.sources))

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        table = self.warehouse.table(DIM_CURRENT_CUSTOMER)
        if self.lacks(table, batch_id):
            latest = last_per_group(updates, ["customer_id"], EDIT_ORDER)
            upsert_latest_updates(
                table, with_city(latest, self.sources.cities), self.marks(batch_id)
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(DIM_CURRENT_CUSTOMER).drop("update_id")


def stream_merge_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all account extracts into the dimension, and return its overdraft history."""
    job = AccountHistoryStream(Warehouse(spark), open_sources(spark, source_dir))
    return replay_in_order(job).drop("account_number", "modified_date")


def stream_current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all customer updates, and return each customer's current record."""
    return replay_in_order(
        CurrentCustomerStream(Warehouse(spark), open_sources(spark, source_dir))
    )
