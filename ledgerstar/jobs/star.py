"""Jobs that load the star schema, or one of its tables, from scratch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts, get_complete_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.schedule import INITIAL_LOAD_DAY
from ledgerstar.bank.snapshot import build_monthly_snapshot
from ledgerstar.bank.star import (
    ACCOUNT,
    CURRENCY,
    CUSTOMER,
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    EMPLOYEE,
    FACT_ACCOUNT_MONTH,
    Dimension,
    read_star,
)
from ledgerstar.plans.dimensions import (
    add_inferred_accounts,
    load_dimension,
    load_missing_dimensions,
)
from ledgerstar.plans.facts import replace_fact
from ledgerstar.plans.initial import run_initial_load
from ledgerstar.plans.watermark import LOAD_WATERMARK, seed_watermark
from ledgerstar.session import create_small_dataframe
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import Warehouse


def initial_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema and return each fact row with attributes of its five dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_initial_load(warehouse, open_sources(spark, source_dir))
    attributes = {
        DIM_DATE: ["month_year"],
        DIM_CURRENCY: ["code AS currency_code"],
        DIM_EMPLOYEE: ["employee_id", "city_name AS employee_city"],
        DIM_CUSTOMER: ["customer_id", "city_name AS customer_city"],
        DIM_ACCOUNT: ["account_id", "account_number"],
    }
    measures = [
        "current_balance",
        "inflow_amount",
        "outflow_amount",
        "outflow_amount_atm",
    ]
    return read_star(warehouse, measures, attributes).select(
        "account_id",
        "date_key",
        "month_year",
        "account_number",
        "customer_id",
        "customer_city",
        "employee_id",
        "employee_city",
        "currency_code",
        *measures,
    )


def load_dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension with surrogate keys in id order and denormalized city columns."""
    return _load(spark, source_dir, warehouse_dir, CUSTOMER).select(
        "customer_key",
        "customer_id",
        "first_name",
        "last_name",
        "gender",
        "national_id_number",
        "date_of_birth",
        "region_name",
        "phone_number",
        "is_active",
        "city_name",
        "region",
        "population",
    )


def load_dim_currency(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the currency dimension with surrogate keys in id order."""
    return _load(spark, source_dir, warehouse_dir, CURRENCY)


def load_dim_employee(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the employee dimension with surrogate keys in id order and denormalized city columns."""
    return _load(spark, source_dir, warehouse_dir, EMPLOYEE)


def load_dim_account(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the account dimension with surrogate keys in id order."""
    return _load(spark, source_dir, warehouse_dir, ACCOUNT)


def insert_inferred_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the account dimension and add inferred members for accounts found only in postings."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_dimension(warehouse, ACCOUNT, sources, history=False)
    add_inferred_accounts(warehouse, sources.ledger)
    return warehouse.read(DIM_ACCOUNT).selectExpr(
        *DIM_ACCOUNT.schema.names,
        "first_posted_at IS NOT NULL AS is_inferred",
        "first_posted_at",
    )


def load_fact_monthly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the monthly snapshot fact: five keys, the closing balance and six flow measures.

    An account has a row for each calendar month in which it has a posting. Accounts whose
    customer, currency or employee is missing are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_initial_load(warehouse, open_sources(spark, source_dir))
    return warehouse.read(FACT_ACCOUNT_MONTH).drop("account_id", "load_day")


def load_fact_all_or_nothing(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the fact table in strict mode, rejecting all rows if any dimension member is missing.

    Returns one row per attempt. The first attempt uses every account, and the second only those
    whose dimension members all exist.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_missing_dimensions(warehouse, sources)
    warehouse.table(FACT_ACCOUNT_MONTH).create()
    attempts = []
    with ScratchSpace(spark) as scratch:
        snapshot = scratch.stage(
            build_monthly_snapshot(with_atm_flag(sources.ledger, sources))
        ).rows
        for attempt, accounts in enumerate(
            (get_all_accounts(sources), get_complete_accounts(sources)), 1
        ):
            counts = replace_fact(warehouse, snapshot, accounts, strict=True)
            missing = [
                counts.missing[d.surrogate_key] for d in (CUSTOMER, CURRENCY, EMPLOYEE)
            ]
            stored_rows = warehouse.read(FACT_ACCOUNT_MONTH).count()
            attempts.append(
                (attempt, counts.candidates, *missing, not counts.rejected, stored_rows)
            )
    return create_small_dataframe(
        spark,
        attempts,
        """attempt int, candidate_rows bigint, missing_customer bigint, missing_currency bigint,
           missing_employee bigint, published boolean, stored_rows bigint""",
    )


def seed_load_watermark(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
) -> DataFrame:
    """Load the star schema as of ``load_day`` and seed the watermark with the max fact date key."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_initial_load(warehouse, open_sources(spark, source_dir), load_day)
    seed_watermark(warehouse)
    return warehouse.read(LOAD_WATERMARK).filter(
        f"fact_name = '{FACT_ACCOUNT_MONTH.name}'"
    )


def _load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    dimension: Dimension,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    return load_dimension(warehouse, dimension, sources, history=False).read()
