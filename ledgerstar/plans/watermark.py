"""Control table that tracks the load watermark of each fact table."""

from __future__ import annotations

from datetime import date

from ledgerstar.bank.star import FACT_ACCOUNT_MONTH
from ledgerstar.storage.tables import TableSpec, Warehouse

LOAD_WATERMARK = TableSpec(
    "integration",
    "load_watermark",
    "fact_name varchar(50) NOT NULL, last_aggregation date",
)


def read_watermark(
    warehouse: Warehouse, fact: TableSpec = FACT_ACCOUNT_MONTH
) -> date | None:
    """Return a fact's watermark, or None if nothing has been loaded."""
    row = warehouse.read(LOAD_WATERMARK).filter(f"fact_name = '{fact.name}'").first()
    return row.last_aggregation if row else None


def set_watermark(
    warehouse: Warehouse, day: date | None, fact: TableSpec = FACT_ACCOUNT_MONTH
) -> None:
    """Upsert a fact's watermark, leaving other facts' watermarks unchanged."""
    control_table = warehouse.table(LOAD_WATERMARK)
    new_watermark = warehouse.spark.sql(
        "SELECT :name AS fact_name, CAST(:day AS date) AS last_aggregation",
        args={"name": fact.name, "day": day and day.isoformat()},
    )
    other_watermarks = control_table.read().filter(f"fact_name <> '{fact.name}'")
    control_table.replace(other_watermarks.union(new_watermark).coalesce(1))


def seed_watermark(warehouse: Warehouse, fact: TableSpec = FACT_ACCOUNT_MONTH) -> None:
    """Initialize a fact's watermark to its latest date key, unless it already has one.

    A single future-dated posting moves that key into the future, making refreshes up to that date
    no-ops. If the ledger can contain such rows, set the watermark to the load date instead.
    """
    if warehouse.read(LOAD_WATERMARK).filter(f"fact_name = '{fact.name}'").isEmpty():
        set_watermark(
            warehouse, max(warehouse.table(fact).partitions, default=None), fact
        )
