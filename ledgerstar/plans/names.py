"""Expose the star schema as catalog views for jobs that do not use this library.

Each table's folders are registered as partitions of an external table. Readers query views that
filter those partitions to the folders listed in a shared *release* view. A catalog cannot update
six tables atomically, but it can replace that single view.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerstar.bank.star import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    FACT_ACCOUNT_MONTH,
    open_star,
)
from ledgerstar.operators.constraints import without_constraints
from ledgerstar.session import run_concurrently
from ledgerstar.storage.files import Folder
from ledgerstar.storage.tables import PINNED_FOLDERS, Table, Warehouse

PUBLIC_NAMES = {
    DIM_CUSTOMER: "dimension.Customer",
    DIM_CURRENCY: "dimension.Currency",
    DIM_EMPLOYEE: "dimension.Employee",
    DIM_ACCOUNT: "dimension.Account",
    DIM_DATE: "dimension.Date",
    FACT_ACCOUNT_MONTH: "fact.AccountDetails",
}
NAMESPACES = ("dimension", "fact", "integration")
RELEASE = "integration.star_release"


def publish_views(warehouse: Warehouse) -> None:
    """Atomically point the session catalog's ``PUBLIC_NAMES`` views at the current table versions.

    The views serve this snapshot until the next call, regardless of later loads. No data is copied,
    but upserted rows are compacted first. The previous release's folders stay registered for
    in-flight queries and are pinned so that they are not listed as unused.
    """
    spark = warehouse.spark
    tables = open_star(warehouse)
    if missing_paths := [table.path for table in tables.values() if not table.exists]:
        raise FileNotFoundError(
            f"Load the star before publishing it: {', '.join(missing_paths)}"
        )
    run_concurrently(spark, *[table.fold for table in tables.values()])
    for namespace in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {RELEASE} AS {_folder_list_sql([])}")
    released_folders = set(spark.table(RELEASE).first().folders)
    for table in tables.values():
        _register_folders(table, released_folders)
        _create_view(table)
    folders = [folder for table in tables.values() for folder in table.version.folders]
    spark.sql(f"ALTER VIEW {RELEASE} AS {_folder_list_sql(folders)}")


def _folder_list_sql(folders: Collection[str]) -> str:
    return f"SELECT CAST(array({', '.join(map(_sql_literal, folders))}) AS array<string>) AS folders"


def _register_folders(table: Table, released_folders: set[str]) -> None:
    """Sync the external table's schema and partitions, retaining current and released folders."""
    spark = table.spark
    name = _external_table_name(table)
    schema = without_constraints(table.schema)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}, load string) USING parquet
            PARTITIONED BY ({", ".join(_partition_columns(table))}) LOCATION {_sql_literal(table.path)}"""
    )
    existing_columns = spark.table(name).columns
    if new_fields := [field for field in schema if field.name not in existing_columns]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    registered = _partitions(spark, name)
    current = set(table.version.folders)
    # The previous release may belong to a different warehouse.
    retained = filter(
        Folder(spark, table.path).has, (registered & released_folders) - current
    )
    if (pinned := sorted(current.union(retained))) != table.mark(PINNED_FOLDERS):
        table.set_marks({PINNED_FOLDERS: pinned})
    if new_folders := current - registered:
        paths = {
            folder: _sql_literal(posixpath.join(table.path, folder))
            for folder in new_folders
        }
        clauses = (
            f"{_partition_clause(folder)} LOCATION {path}"
            for folder, path in paths.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")
    if stale_folders := registered - current - released_folders:
        # The table is external, so dropping partitions only removes catalog metadata.
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_clause, stale_folders))}"
        )


def _create_view(table: Table) -> None:
    spark = table.spark
    name = PUBLIC_NAMES[table.spec]
    columns = table.schema.names
    folder = " || '/' || ".join(
        f"'{column}=' || {column}" for column in _partition_columns(table)
    )
    query = f"""SELECT {", ".join(columns)} FROM {_external_table_name(table)}
                WHERE array_contains((SELECT folders FROM {RELEASE}), {folder})"""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {query}")
    elif spark.table(name).columns != columns:
        spark.sql(f"ALTER VIEW {name} AS {query}")


def _external_table_name(table: Table) -> str:
    return f"integration.{table.spec.name}_files"


def _partition_columns(table: Table) -> list[str]:
    return ["load", *filter(None, [table.spec.partition_by])]


def _partitions(spark: SparkSession, table_name: str) -> set[str]:
    return {
        folder for (folder,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_sql_literal(value)}' for name, value in partition_spec)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
