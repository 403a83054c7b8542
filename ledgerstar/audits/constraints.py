"""Constraint checks on the source tables. Each check returns its violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.operators.calendar import in_calendar
from ledgerstar.operators.constraints import (
    incomplete_rows,
    find_orphans,
    repeated_keys,
)
from ledgerstar.sources.tables import open_sources

# Check name: (table, key columns)
UNIQUE_KEYS = {
    "ledger_id": ("src_ledger", ["id"]),
    "account_number": ("src_account", ["account_number"]),
    "national_id": ("src_customer", ["national_id_number"]),
    "update_id": ("src_customer_update", ["update_id"]),
    "extract_key": ("src_account_extract", ["workday", "id"]),
}

# (child table, foreign key column, parent table whose id it references)
FOREIGN_KEYS = (
    ("src_ledger", "account_id", "src_account"),
    ("src_ledger", "location_id", "src_location"),
    ("src_account", "customer_id", "src_customer"),
    ("src_account", "currency_id", "src_currency"),
    ("src_account", "employee_id", "src_employee"),
    ("src_customer", "city_id", "src_city"),
    ("src_employee", "city_id", "src_city"),
    ("src_location", "location_type_id", "src_location_type"),
)

# Source columns needed to resolve the fact table's five dimension keys.
REQUIRED_FOR_FACT = {
    "src_ledger": ["account_id", "transaction_date"],
    "src_account": ["customer_id", "currency_id", "employee_id"],
}


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate key values, which would fan out rows in a lookup or merge."""
    sources = open_sources(spark, source_dir)
    checks = [
        repeated_keys(sources.table(table), keys).selectExpr(
            f"'{name}' AS check_name",
            f"concat_ws('|', {', '.join(f'string({key})' for key in keys)}) AS key_value",
            "row_count",
        )
        for name, (table, keys) in UNIQUE_KEYS.items()
    ]
    return reduce(DataFrame.union, checks)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows that reference a missing parent row or a date outside the calendar.

    Null foreign keys are skipped and left to :func:`check_required_columns`.
    """
    sources = open_sources(spark, source_dir)

    def format_violations(
        df: DataFrame, table: str, column: str, alias: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "id AS row_id",
            f"{column} AS {alias}",
        )

    def check_foreign_key(table: str, column: str, parent_table: str) -> DataFrame:
        child_df = sources.table(table).select("id", column)
        parent_df = sources.table(parent_table)
        return format_violations(
            find_orphans(child_df, column, parent_df, "id"), table, column, "missing_id"
        )

    id_violations = reduce(
        DataFrame.union,
        [check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS],
    )
    outside_calendar = sources.ledger.filter(f"NOT {in_calendar('transaction_date')}")
    date_violations = format_violations(
        outside_calendar, "src_ledger", "transaction_date", "missing_date"
    )
    return id_violations.unionByName(date_violations, allowMissingColumns=True)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source rows with a null in a column needed to resolve a fact table key."""
    sources = open_sources(spark, source_dir)
    checks = [
        incomplete_rows(sources.table(table), columns).selectExpr(
            f"'{table}' AS table_name",
            "id AS row_id",
            "null_columns",
            "size(split(null_columns, ',')) AS null_count",
        )
        for table, columns in REQUIRED_FOR_FACT.items()
    ]
    return reduce(DataFrame.union, checks)
