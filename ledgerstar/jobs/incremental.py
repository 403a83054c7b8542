"""Jobs that incrementally refresh the monthly fact table for each workday."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import list_extract_workdays, filter_known_accounts
from ledgerstar.bank.schedule import (
    END_OF_APRIL,
    INITIAL_LOAD_DAY,
    MID_APRIL,
    MID_JUNE,
    MID_MAY,
    REPORT_DAY,
    nightly_run_time,
)
from ledgerstar.bank.snapshot import ACCOUNT_MONTH, FLOW_AMOUNTS, MEASURES
from ledgerstar.bank.star import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    FACT_ACCOUNT_MONTH,
    read_star,
)
from ledgerstar.plans.dimensions import load_missing_dimensions
from ledgerstar.plans.facts import MATCH_FIVE_KEYS
from ledgerstar.plans.refresh import (
    go_live,
    refresh_fact,
    run_night,
    run_workday,
    touched_months,
)
from ledgerstar.plans.restate import restate_by_arrival
from ledgerstar.plans.watermark import read_watermark, set_watermark
from ledgerstar.session import create_small_dataframe
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import TableSpec, Warehouse

TOUCHED_MONTHS = TableSpec(
    "integration",
    "touched_months",
    """account_id bigint NOT NULL, date_key date NOT NULL, first_new_date date NOT NULL,
       new_rows bigint NOT NULL, month_rows bigint NOT NULL""",
)

# Simulates a scheduler catching up after an outage, with one rerun and one out-of-order workday.
CATCH_UP_WORKDAYS = (
    INITIAL_LOAD_DAY,
    date(2019, 4, 10),
    date(2019, 4, 10),
    date(2019, 4, 5),
    date(2019, 5, 20),
    REPORT_DAY,
)


def stage_touched_months(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    watermark: date = MID_APRIL,
    workday: date = MID_JUNE,
) -> DataFrame:
    """Stage the account-months that a refresh from ``watermark`` to ``workday`` must recompute."""
    sources = open_sources(spark, source_dir)
    affected_months_df = touched_months(sources.ledger, watermark, workday)
    table = Warehouse(spark, warehouse_dir).table(TOUCHED_MONTHS)
    table.replace(filter_known_accounts(affected_months_df, sources))
    return table.read()


def refresh_fact_monthly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
    workdays: Sequence[date] = (MID_APRIL, MID_MAY),
) -> DataFrame:
    """Load the star schema as of ``load_day``, refresh each workday and return the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    go_live(warehouse, sources, load_day)
    for workday in workdays:
        refresh_fact(warehouse, sources, workday)
    fact_df = warehouse.read(FACT_ACCOUNT_MONTH)
    return fact_df.select("account_details_key", *ACCOUNT_MONTH, *MEASURES)


def run_workday_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
    workdays: Sequence[date] = (MID_APRIL, END_OF_APRIL, MID_JUNE),
) -> DataFrame:
    """Load the star schema, then merge accounts and refresh the fact table for each workday.

    Returns each fact row with the owner, account officer and account version it references.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    go_live(warehouse, sources, load_day)
    for workday in workdays:
        run_workday(warehouse, sources, workday, nightly_run_time(workday))
    attributes = {
        DIM_CUSTOMER: ["customer_id"],
        DIM_EMPLOYEE: ["employee_id"],
        DIM_ACCOUNT: ["account_id", "valid_from", "allowed_overdraft"],
    }
    return read_star(warehouse, ["current_balance"], attributes).select(
        *ACCOUNT_MONTH,
        "customer_id",
        "employee_id",
        "valid_from",
        "allowed_overdraft",
        "current_balance",
    )


def run_nightly_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
) -> DataFrame:
    """Load the star schema, then run the full nightly pipeline for every workday with an extract.

    Returns each fact row with its dimension attributes as of the run that last wrote it: the owner
    (with city and active flag), currency, account officer and overdraft limit.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    go_live(warehouse, sources, load_day)
    for workday in list_extract_workdays(sources):
        run_night(warehouse, sources, workday, nightly_run_time(workday))
    attributes = {
        DIM_CURRENCY: ["currency_id"],
        DIM_EMPLOYEE: ["employee_id"],
        DIM_CUSTOMER: ["customer_id", "city_id", "is_active"],
        DIM_ACCOUNT: [
            "account_id",
            "coalesce(allowed_overdraft, 0) AS allowed_overdraft",
        ],
    }
    return read_star(warehouse, ["current_balance"], attributes).select(
        *ACCOUNT_MONTH,
        "customer_id",
        "currency_id",
        "employee_id",
        "allowed_overdraft",
        "city_id",
        "is_active",
        "current_balance",
    )


def refresh_fact_five_key_match(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    watermark: date = INITIAL_LOAD_DAY,
    workdays: Sequence[date] = (MID_APRIL, END_OF_APRIL),
) -> DataFrame:
    """Run workday loads that upsert on all five dimension keys, and flag double-counted months.

    This demonstrates the drawback of that merge key: if an account's version, owner, currency or
    officer changes mid-month, the existing row no longer matches and remains as a duplicate.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_missing_dimensions(warehouse, sources)
    set_watermark(warehouse, watermark)
    for workday in workdays:
        run_workday(
            warehouse, sources, workday, nightly_run_time(workday), MATCH_FIVE_KEYS
        )
    return warehouse.read(FACT_ACCOUNT_MONTH).selectExpr(
        "account_id",
        "load_day AS workday",
        "current_balance",
        "count(*) OVER (PARTITION BY account_id, date_key) > 1 AS double_counted",
    )


def catch_up_refreshes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    workdays: Sequence[date] = CATCH_UP_WORKDAYS,
) -> DataFrame:
    """Backfill an empty fact table using only incremental refreshes; return one log row per run."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_missing_dimensions(warehouse, sources)
    run_log = []
    count_before = warehouse.read(FACT_ACCOUNT_MONTH).count()
    for run_no, workday in enumerate(workdays, 1):
        rows_written = refresh_fact(warehouse, sources, workday)
        count_after = (
            warehouse.read(FACT_ACCOUNT_MONTH).count() if rows_written else count_before
        )
        rows_added = count_after - count_before
        run_log.append(
            (
                run_no,
                workday,
                rows_written - rows_added,
                rows_added,
                count_after,
                read_watermark(warehouse),
            )
        )
        count_before = count_after
    return create_small_dataframe(
        spark,
        run_log,
        """run_no int, workday date, rows_replaced bigint, rows_added bigint, fact_rows bigint,
           watermark date""",
    )


def reprocess_from_watermark(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
    watermark: date = date(2019, 1, 31),
) -> DataFrame:
    """Load the star schema, then reprocess months after ``watermark`` to include late postings."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    go_live(warehouse, sources, load_day)
    refresh_fact(
        warehouse, sources, load_day, watermark=watermark, see_later_postings=True
    )
    fact_df = warehouse.read(FACT_ACCOUNT_MONTH)
    return fact_df.select(*ACCOUNT_MONTH, "current_balance", *FLOW_AMOUNTS)


def restate_late_months(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
    workday: date = END_OF_APRIL,
) -> DataFrame:
    """Load the fact table, then apply all postings that arrived on or before ``workday``.

    Postings are applied regardless of transaction date. ``restated`` flags the rows written by the
    second load: the months with new postings and all later months for the same accounts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_missing_dimensions(warehouse, sources)
    restate_by_arrival(warehouse, sources, load_day)
    last_loaded_key = warehouse.table(FACT_ACCOUNT_MONTH).highest_key
    restate_by_arrival(warehouse, sources, workday)
    return warehouse.read(FACT_ACCOUNT_MONTH).selectExpr(
        *ACCOUNT_MONTH,
        "current_balance",
        *FLOW_AMOUNTS,
        f"account_details_key > {last_loaded_key} AS restated",
    )
