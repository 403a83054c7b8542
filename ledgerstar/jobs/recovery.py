"""Recovery drills: inject a failure into a real load, restart it, and return the stored result.

A drill interrupts a load after it writes a table's files but before it publishes them, which is
the last possible point of failure. The restarted load receives no state other than the warehouse
location.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.audits.star import compute_star_stats
from ledgerstar.bank.accounts import get_account_extract, get_latest_accounts
from ledgerstar.bank.schedule import END_OF_APRIL, INITIAL_LOAD_DAY, MID_APRIL
from ledgerstar.bank.snapshot import ACCOUNT_MONTH, FLOW_AMOUNTS
from ledgerstar.bank.star import (
    ACCOUNT,
    DIM_ACCOUNT,
    FACT_ACCOUNT_MONTH,
    get_skew_candidates,
)
from ledgerstar.operators.joins import lookup
from ledgerstar.plans.dimensions import load_dimension
from ledgerstar.plans.history import merge_accounts
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.names import publish_views
from ledgerstar.plans.refresh import go_live, refresh_fact
from ledgerstar.plans.watermark import LOAD_WATERMARK, read_watermark
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.scratch import stage
from ledgerstar.storage.tables import PendingWrite, TableSpec, Warehouse


class Interruption(Exception):
    """Raised inside a load to simulate a failure."""


def with_failure_injection(warehouse: Warehouse, table: TableSpec) -> Warehouse:
    """Return a handle to the same warehouse that raises before publishing rows to ``table``."""

    def inject_failure(spec: TableSpec, pending_write: PendingWrite) -> None:
        if spec.name == table.name and pending_write.row_count:
            raise Interruption(f"stopped before publishing {spec.name}")

    return Warehouse(warehouse.spark, warehouse.root, before_publish=inject_failure)


def run_until_publish(
    table: TableSpec, warehouse: Warehouse, load: Callable[[Warehouse], object]
) -> bool:
    """Run a load until it is about to publish rows to ``table``; return True if interrupted."""
    try:
        load(with_failure_injection(warehouse, table))
    except Interruption:
        return True
    return False


def drill(
    warehouse: Warehouse, load: Callable[[Warehouse], object], *tables: TableSpec
) -> None:
    """Interrupt a load before it publishes each of ``tables``, then run it to completion."""
    for table in tables:
        interrupt_before_publish(table, warehouse, load)
    load(warehouse)


def interrupt_before_publish(
    table: TableSpec, warehouse: Warehouse, load: Callable[[Warehouse], object]
) -> None:
    """Like :func:`run_until_publish`, but raise if an uninterrupted load wrote to ``table``."""

    def get_published_folders() -> set[str]:
        version = warehouse.table(table).version
        return {*version.folders, *version.changes}

    folders_before = get_published_folders()
    if (
        not run_until_publish(table, warehouse, load)
        and get_published_folders() - folders_before
    ):
        raise RuntimeError(
            f"The drill did not stop the load before it published {table.name}"
        )


def initial_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt the initial load between dimensions and fact, resume, and audit all six tables."""
    warehouse = Warehouse(spark)
    load = partial(
        run_initial_load, sources=open_sources(spark, source_dir), load_id="drill"
    )
    drill(warehouse, load, FACT_ACCOUNT_MONTH)
    return compute_star_stats(warehouse)


def merge_dim_account_restart(
    spark: SparkSession,
    source_dir: str,
    previous_workday: date = MID_APRIL,
    workday: date = END_OF_APRIL,
) -> DataFrame:
    """Interrupt the second of two account merges, rerun it, and return the dimension."""
    warehouse = Warehouse(spark)
    sources = open_sources(spark, source_dir)
    load_dimension(warehouse, ACCOUNT, sources)
    merge_accounts(
        warehouse, get_account_extract(sources, previous_workday), previous_workday
    )
    merge = partial(
        merge_accounts, accounts=get_account_extract(sources, workday), workday=workday
    )
    drill(warehouse, merge, DIM_ACCOUNT)
    return warehouse.read(DIM_ACCOUNT).drop("modified_date")


def refresh_fact_restart(
    spark: SparkSession,
    source_dir: str,
    load_day: date = INITIAL_LOAD_DAY,
    previous_workday: date = MID_APRIL,
    workday: date = END_OF_APRIL,
) -> DataFrame:
    """Interrupt a refresh at the fact write, then at the watermark update, then let it finish.

    Returns the fact rows with the stored watermark.
    """
    warehouse = Warehouse(spark)
    sources = open_sources(spark, source_dir)
    go_live(warehouse, sources, load_day)
    refresh_fact(warehouse, sources, previous_workday)
    refresh = partial(refresh_fact, sources=sources, workday=workday)
    drill(warehouse, refresh, FACT_ACCOUNT_MONTH, LOAD_WATERMARK)
    return warehouse.read(FACT_ACCOUNT_MONTH).selectExpr(
        *ACCOUNT_MONTH,
        "current_balance",
        *FLOW_AMOUNTS,
        f"DATE'{read_watermark(warehouse)}' AS last_aggregation",
    )


def publish_star_by_name(
    spark: SparkSession, source_dir: str, load_day: date = INITIAL_LOAD_DAY
) -> DataFrame:
    """Publish the star schema as catalog views and query them during and after a reload.

    The reload uses the latest account extract and the full ledger. The first read (``load_no`` 1)
    happens while the reload is interrupted between dimensions and fact, and the second after it
    completes. The views in the session catalog are left pointing at the drill's warehouse.
    """
    warehouse = Warehouse(spark)
    sources = open_sources(spark, source_dir)
    reload_sources = sources.with_tables(src_account=get_latest_accounts(sources))

    def reload(target: Warehouse) -> None:
        run_initial_load(target, reload_sources, load_id="reload")

    run_initial_load(warehouse, sources, load_day)
    publish_views(warehouse)
    interrupt_before_publish(FACT_ACCOUNT_MONTH, warehouse, reload)
    first_read = _read_by_name(spark, load_no=1)
    reload(warehouse)
    publish_views(warehouse)
    return first_read.union(_read_by_name(spark, load_no=2))


def _read_by_name(spark: SparkSession, load_no: int) -> DataFrame:
    """Join the fact and dimension catalog views and materialize the current result."""
    columns_by_view = {
        "dimension.Date": ("date_key",),
        "dimension.Currency": ("currency_key", "currency_id"),
        "dimension.Employee": ("employee_key", "employee_id"),
        "dimension.Customer": ("customer_key", "customer_id"),
        "dimension.Account": ("account_key", "account_id", "account_number"),
    }
    joined = fact = spark.table("fact.AccountDetails").drop("account_id")
    for view_name, (key, *columns) in columns_by_view.items():
        members = spark.table(view_name).select(key, *columns)
        skew_options = {
            "spread_by": "account_details_key",
            "skew_from": get_skew_candidates(fact, key),
        }
        joined = lookup(joined, members, key, "inner", **skew_options)
    result = joined.selectExpr(
        f"{load_no} AS load_no",
        *ACCOUNT_MONTH,
        "account_key",
        "account_number",
        "customer_id",
        "currency_id",
        "employee_id",
        "current_balance",
    )
    return stage(result).rows
