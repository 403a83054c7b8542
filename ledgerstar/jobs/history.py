"""Jobs that maintain the slowly changing dimensions (SCD) for accounts and customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import (
    ACCOUNT_HISTORY,
    get_account_extract,
    get_all_accounts,
    extracts_to_changes,
)
from ledgerstar.bank.customers import CUSTOMER_HISTORY, get_daily_changes
from ledgerstar.bank.schedule import END_OF_APRIL, MID_APRIL, MID_MAY, nightly_run_time
from ledgerstar.bank.star import ACCOUNT, CUSTOMER, DIM_ACCOUNT, DIMENSIONS, Dimension
from ledgerstar.operators.history import detect_changes, versions_on
from ledgerstar.plans.dimensions import enable_history, load_dimension
from ledgerstar.plans.history import merge_accounts, merge_changes
from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import Warehouse

# (extract workday, effective date): two merges effective on the same date, then a backdated one.
OUT_OF_ORDER_MERGES = (
    (MID_APRIL, END_OF_APRIL),
    (END_OF_APRIL, END_OF_APRIL),
    (MID_MAY, date(2019, 4, 20)),
)


def enable_dimension_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four surrogate-keyed dimensions, then add and backfill their history columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)

    def migrate_dimension(dimension: Dimension) -> DataFrame:
        table = load_dimension(warehouse, dimension, sources, history=False)
        enable_history(table)
        return table.read().selectExpr(
            f"'{dimension.spec.name}' AS table_name",
            f"{dimension.natural_key} AS member_id",
            f"{dimension.surrogate_key} AS member_key",
            "valid_from",
            "valid_to",
            "modified_date",
        )

    migrated_dfs = run_concurrently(
        spark, *[partial(migrate_dimension, dimension) for dimension in DIMENSIONS]
    )
    return reduce(DataFrame.union, migrated_dfs)


def detect_account_changes(
    spark: SparkSession, source_dir: str, workday: date = END_OF_APRIL
) -> DataFrame:
    """Preview a merge by returning the new, missing and changed accounts in a workday's extract."""
    sources = open_sources(spark, source_dir)
    changes_df = detect_changes(
        get_all_accounts(sources),
        get_account_extract(sources, workday),
        ACCOUNT_HISTORY,
    )
    return changes_df.selectExpr(
        "account_id",
        """CASE WHEN old IS NULL THEN 'new'
                WHEN new IS NULL THEN 'gone'
                WHEN overwrites AND versions THEN 'both'
                WHEN overwrites THEN 'number'
                ELSE 'overdraft' END AS change_type""",
        "old.account_number AS old_number",
        "new.account_number AS new_number",
        "old.allowed_overdraft AS old_overdraft",
        "new.allowed_overdraft AS new_overdraft",
    )


def merge_dim_account(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    workday: date = END_OF_APRIL,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the account dimension and merge one workday's extract; return one row per version.

    Account numbers are overwritten (SCD Type 1), overdraft limits are versioned (SCD Type 2) and
    new accounts are inserted. ``run_time`` is the modification timestamp for the affected rows and
    defaults to the workday's nightly run time.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_dimension(warehouse, ACCOUNT, sources)
    run_time = run_time or nightly_run_time(workday)
    merge_accounts(warehouse, get_account_extract(sources, workday), workday, run_time)
    return warehouse.read(DIM_ACCOUNT)


def merge_dim_account_out_of_order(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    merges: Sequence[tuple[date, date]] = OUT_OF_ORDER_MERGES,
) -> DataFrame:
    """Merge extracts with repeated or out-of-order effective dates, keeping history consistent.

    A second change on the same date leaves a version with an empty validity interval. A merge
    skips accounts whose current version starts after the merge's effective date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_dimension(warehouse, ACCOUNT, sources)
    for workday, effective_date in merges:
        merge_accounts(warehouse, get_account_extract(sources, workday), effective_date)
    return warehouse.read(DIM_ACCOUNT).drop("modified_date")


def replay_account_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the account dimension's history from all extracts in a single pass."""
    sources = open_sources(spark, source_dir)
    table = load_dimension(Warehouse(spark, warehouse_dir), ACCOUNT, sources)
    merge_changes(table, extracts_to_changes(sources.account_extracts), ACCOUNT_HISTORY)
    return table.read().selectExpr(
        "* EXCEPT (modified_date)", "CAST(modified_date AS date) AS modified_on"
    )


def dim_account_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = MID_MAY,
) -> DataFrame:
    """Rebuild the account history and return each account's version as of ``day``."""
    return versions_on(replay_account_history(spark, source_dir, warehouse_dir), day)


def merge_dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension and merge the change feed; return one row per version.

    Only the latest update per customer per day is applied. Names and the phone number are
    overwritten (SCD Type 1), while the city and the active flag are versioned (SCD Type 2). The
    feed is applied without validation, including null values.
    """
    sources = open_sources(spark, source_dir)
    table = load_dimension(Warehouse(spark, warehouse_dir), CUSTOMER, sources)
    table.allow_nulls(CUSTOMER_HISTORY.attributes)
    merge_changes(
        table,
        get_daily_changes(sources.customer_updates, sources.cities),
        CUSTOMER_HISTORY,
    )
    return table.read().select(
        "customer_key",
        "customer_id",
        *CUSTOMER_HISTORY.overwritten,
        *CUSTOMER_HISTORY.versioned,
        "valid_from",
        "valid_to",
    )
