"""Jobs that validate and apply a batch of customer updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.plans.customers import (
    CURRENT_CUSTOMERS,
    REJECTED_CUSTOMER_UPDATES,
    VALID_CUSTOMER_UPDATES,
    upsert_latest_updates,
    validate_updates,
)
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import Warehouse


def conform_customer_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the customer feed into valid and quarantined updates; return one row per violation.

    ``problem`` is 'null' for a missing required value and 'too_long' for a string that exceeds its
    maximum length.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validate_updates(warehouse, open_sources(spark, source_dir).customer_updates)
    return (
        warehouse.read(REJECTED_CUSTOMER_UPDATES)
        .selectExpr("update_id", "customer_id", "inline(problems)")
        .select("update_id", "column_name", "customer_id", "problem", "actual_length")
    )


def upsert_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer table and upsert each customer's latest valid update.

    Invalid updates are quarantined. ``action`` indicates whether a row was 'inserted', 'replaced'
    or 'kept', and ``update_id`` identifies the update that was applied.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    existing_df = sources.customers.withColumnRenamed("id", "customer_id")
    table = warehouse.table(CURRENT_CUSTOMERS)
    run_concurrently(
        spark,
        lambda: table.replace(existing_df),
        lambda: validate_updates(warehouse, sources.customer_updates),
    )
    upsert_latest_updates(table, warehouse.read(VALID_CUSTOMER_UPDATES))
    return (
        table.read()
        .join(
            existing_df.selectExpr("customer_id", "true AS registered"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (changed_at, update_id, registered)",
            """CASE WHEN update_id IS NULL THEN 'kept'
                    WHEN registered THEN 'replaced'
                    ELSE 'inserted' END AS action""",
            "update_id",
        )
    )
