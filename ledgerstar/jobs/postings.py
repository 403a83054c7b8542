"""Jobs for the posting-grain tables, the largest in the warehouse."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_account_extract, get_all_accounts
from ledgerstar.bank.schedule import INITIAL_LOAD_DAY
from ledgerstar.bank.snapshot import (
    ACCOUNT_MONTH,
    FLOW_AMOUNTS,
    filter_posted_after,
    posted_through,
)
from ledgerstar.bank.star import FACT_ACCOUNT_MONTH
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import sum_or_zero
from ledgerstar.operators.splitting import split_at, split_evenly
from ledgerstar.plans.dimensions import load_missing_dimensions
from ledgerstar.plans.postings import (
    DELIVERED_POSTINGS,
    FACT_TRANSACTION,
    KEYED_LEDGER,
    LANDED_LEDGER,
    LEDGER_ARCHIVE,
    LEDGER_COPY,
    REJECTED_LINES,
    append_keyed_postings,
    archive_accounts,
    backfill_channels,
    ingest_lines,
    land_postings,
    load_delivery,
    load_transaction_fact,
)
from ledgerstar.plans.restate import ACCOUNT_MONTH_ACTIVITY, apply_postings
from ledgerstar.sources.ledger_lines import FIELDS
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import Warehouse


def ingest_ledger_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse raw ledger lines into typed postings and return each line's status and values."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_lines(warehouse, open_sources(spark, source_dir).ledger_lines)
    accepted = warehouse.read(DELIVERED_POSTINGS).selectExpr(
        "line_id", "'ok' AS status", *FIELDS
    )
    rejected = warehouse.read(REJECTED_LINES).select("line_id", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def load_fact_from_deliveries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    num_deliveries: int = 3,
) -> DataFrame:
    """Load the fact table from the ledger, then apply the delivered lines in batches.

    Duplicate and malformed lines are skipped. Valid lines restate their month and later balances.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    load_missing_dimensions(warehouse, sources)
    if warehouse.table(ACCOUNT_MONTH_ACTIVITY).is_empty:
        apply_postings(warehouse, sources, sources.ledger, marks={})
    for lines in split_evenly(sources.ledger_lines, "line_id", num_deliveries):
        load_delivery(warehouse, sources, lines)
    fact = warehouse.read(FACT_ACCOUNT_MONTH)
    return fact.select(*ACCOUNT_MONTH, "current_balance", *FLOW_AMOUNTS)


def land_ledger_by_arrival_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2019, 4, 1, 12),
) -> DataFrame:
    """Write the ledger to a landing table partitioned by arrival day and return the stored rows.

    Postings before ``cutoff`` are written first. The rest are written twice to simulate a retry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    earlier, later = split_at(
        open_sources(spark, source_dir).ledger, "posted_at", [cutoff]
    )
    for postings in (earlier, later, later):
        land_postings(warehouse, postings)
    return warehouse.read(LANDED_LEDGER)


def assign_ledger_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_day: date = INITIAL_LOAD_DAY,
) -> DataFrame:
    """Assign consecutive surrogate keys to postings in two loads, split after ``load_day``."""
    warehouse = Warehouse(spark, warehouse_dir)
    ledger = open_sources(spark, source_dir).ledger
    append_keyed_postings(warehouse, posted_through(ledger, load_day), load_no=1)
    append_keyed_postings(warehouse, filter_posted_after(ledger, load_day), load_no=2)
    return warehouse.read(KEYED_LEDGER).select("id", "load_no", "ledger_key")


def archive_vanished_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive postings of accounts missing from the latest extract and return control totals.

    The ledger is copied into the warehouse first if no copy exists.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    _ensure_ledger_copy(warehouse, sources.ledger)
    (latest_workday,) = sources.account_extracts.selectExpr("max(workday)").first()
    if latest_workday:
        latest_extract = get_account_extract(sources, latest_workday)
        missing_accounts = get_all_accounts(sources).join(
            latest_extract, "account_id", "left_anti"
        )
        archive_accounts(warehouse, missing_accounts)

    def select_amounts(df: DataFrame, is_archived: bool) -> DataFrame:
        return df.selectExpr("posted_at", "amount", f"{is_archived} AS archived")

    return (
        select_amounts(warehouse.read(LEDGER_COPY), False)
        .union(select_amounts(warehouse.read(LEDGER_ARCHIVE), True))
        .groupBy(*named_exprs(posted_month="last_day(CAST(posted_at AS date))"))
        .agg(
            *named_exprs(
                kept_rows="count_if(NOT archived)",
                kept_amount=sum_or_zero("amount", "NOT archived"),
                archived_rows="count_if(archived)",
                archived_amount=sum_or_zero("amount", "archived"),
            )
        )
    )


def backfill_ledger_channel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add ``channel`` and ``is_atm`` to the stored ledger and backfill them from the locations.

    The ledger is copied into the warehouse first if no copy exists.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(spark, source_dir)
    _ensure_ledger_copy(warehouse, sources.ledger)
    backfill_channels(warehouse, sources)
    return warehouse.read(LEDGER_COPY).select(
        "id", "location_id", "amount", "channel", "is_atm"
    )


def load_fact_transaction(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one fact row per posting, with its channel and the overdraft as of its date."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_transaction_fact(warehouse, open_sources(spark, source_dir))
    return warehouse.read(FACT_TRANSACTION).drop("date_key")


def _ensure_ledger_copy(warehouse: Warehouse, ledger: DataFrame) -> None:
    table = warehouse.table(LEDGER_COPY)
    if not table.exists:
        table.replace(ledger)
