"""Validate the customer change feed and maintain the latest record for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerstar.bank.customers import (
    CUSTOMER_COLUMNS,
    EDIT_ORDER,
    with_validation_errors,
)
from ledgerstar.operators.changes import last_per_group
from ledgerstar.plans.deliveries import append_new_rows
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import CUSTOMER_ATTRIBUTES
from ledgerstar.storage.tables import CommitMetadata, Table, TableSpec, Warehouse

_UPDATE_COLUMNS = "update_id bigint NOT NULL, customer_id bigint NOT NULL, changed_at timestamp_ntz NOT NULL"
# Identifies the update that produced a row; null for rows from the source customer table.
LAST_UPDATE_COLUMNS = "changed_at timestamp_ntz, update_id bigint"

VALID_CUSTOMER_UPDATES = TableSpec(
    "integration", "valid_customer_updates", f"{_UPDATE_COLUMNS}, {CUSTOMER_COLUMNS}"
)
REJECTED_CUSTOMER_UPDATES = TableSpec(
    "integration",
    "rejected_customer_updates",
    f"""{_UPDATE_COLUMNS}, {CUSTOMER_ATTRIBUTES},
        problems array<struct<column_name: string, problem: string, actual_length: int>>""",
)
CURRENT_CUSTOMERS = TableSpec(
    "integration",
    "current_customers",
    f"customer_id bigint NOT NULL, {CUSTOMER_COLUMNS}, {LAST_UPDATE_COLUMNS}",
)


def validate_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Validate and deduplicate a batch of updates, appending each to the valid or rejected table.

    Rejected updates are stored untruncated, along with their validation errors.
    """
    validated_df = with_validation_errors(updates_df)
    valid_df = validated_df.filter("size(problems) = 0").drop("problems").distinct()
    invalid_df = validated_df.filter("size(problems) > 0").distinct()
    run_concurrently(
        warehouse.spark,
        lambda: append_new_rows(
            warehouse.table(VALID_CUSTOMER_UPDATES), valid_df, "update_id"
        ),
        lambda: append_new_rows(
            warehouse.table(REJECTED_CUSTOMER_UPDATES), invalid_df, "update_id"
        ),
    )


def upsert_latest_updates(
    table: Table, updates_df: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert updates into a table with one row per customer and ``LAST_UPDATE_COLUMNS``.

    The existing row is ranked together with the updates, so an older update never overwrites a
    newer one and the upsert is idempotent. Only the updated customers are shuffled and written.
    """
    existing_df = table.read().join(
        updates_df.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    latest_df = last_per_group(
        existing_df.union(table.conform(updates_df)), ["customer_id"], EDIT_ORDER
    )
    table.upsert(latest_df, ["customer_id"], metadata)
