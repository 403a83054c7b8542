"""The bank's operational tables and their declared schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ACCOUNT_ATTRIBUTES = """
    account_number string, allowed_overdraft decimal(18,2),
    customer_id bigint, currency_id bigint, employee_id bigint"""
CUSTOMER_ATTRIBUTES = """
    first_name string, last_name string, gender string, national_id_number string,
    date_of_birth date, phone_number string, is_active boolean, city_id bigint"""
POSTING_COLUMNS = """
    id bigint, account_id bigint, transaction_date date, amount decimal(18,6), location_id bigint"""

SOURCE_SCHEMAS = {
    "src_city": "id bigint, name string, region string, population decimal(10,3)",
    "src_currency": "id bigint, code string, name string, short_name string, country_name string",
    "src_location_type": "id bigint, name string",
    "src_location": "id bigint, location_type_id bigint",
    "src_employee": """
        id bigint, first_name string, last_name string, national_id_number string,
        job_title string, date_of_birth date, marital_status string, gender string,
        hire_date date, city_id bigint""",
    "src_customer": f"id bigint, {CUSTOMER_ATTRIBUTES}",
    "src_account": f"id bigint, {ACCOUNT_ATTRIBUTES}",
    "src_ledger": f"{POSTING_COLUMNS}, posted_at timestamp_ntz",
    "src_account_extract": f"id bigint, workday date, {ACCOUNT_ATTRIBUTES}",
    "src_customer_update": f"""
        update_id bigint, customer_id bigint, changed_at timestamp_ntz, {CUSTOMER_ATTRIBUTES}""",
    "src_ledger_line": "line_id bigint, file_name string, raw_line string",
}

# Spark cannot push timestamp_ntz predicates down to Parquet. Partition a large ledger by
# posted_on=<date of posted_at> so that incremental loads scan only the new partitions.
ARRIVAL_PARTITION = "posted_on"


def _source_property(name: str, description: str) -> property:
    return property(lambda sources: sources.table(name), doc=description)


class BankSources:
    """The source tables as DataFrames, each opened lazily on first access."""

    cities = _source_property("src_city", "One row per city.")
    currencies = _source_property("src_currency", "One row per currency.")
    location_types = _source_property(
        "src_location_type", "One row per channel, such as Branch or ATM."
    )
    locations = _source_property("src_location", "One row per place where money moves.")
    employees = _source_property("src_employee", "One row per employee.")
    customers = _source_property("src_customer", "One row per customer registration.")
    accounts = _source_property(
        "src_account", "One row per account, as on the day of the initial load."
    )
    ledger = _source_property("src_ledger", "One row per posting.")
    account_extracts = _source_property(
        "src_account_extract", "The account table on later workdays."
    )
    customer_updates = _source_property(
        "src_customer_update", "A customer's whole row after each edit."
    )
    ledger_lines = _source_property(
        "src_ledger_line", "The lines of delivered posting files."
    )

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table by its name in ``SOURCE_SCHEMAS``."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def with_tables(self, **overrides: DataFrame) -> BankSources:
        """Return a copy of these sources with the given tables overridden."""
        return BankSources(
            self.spark, lambda n: overrides[n] if n in overrides else self.table(n)
        )


def open_sources(spark: SparkSession, source_dir: str) -> BankSources:
    """Open sources stored as Parquet files or directories at ``<source_dir>/<table>.parquet``."""

    def open_table(name: str) -> DataFrame:
        path = posixpath.join(source_dir, f"{name}.parquet")
        return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)

    return BankSources(spark, open_table)


def open_source_database(spark: SparkSession, database: str) -> BankSources:
    """Open sources stored as database tables in any of the session's catalogs."""

    def open_table(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
        is_partitioned = ARRIVAL_PARTITION in df.columns
        return df.to(
            schema.add(ARRIVAL_PARTITION, "date") if is_partitioned else schema
        )

    return BankSources(spark, open_table)
