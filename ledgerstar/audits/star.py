"""Checks of a stored star schema against its declared constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.star import FACT_ACCOUNT_MONTH, STAR_TABLES
from ledgerstar.functions.columns import named_exprs
from ledgerstar.operators.constraints import (
    foreign_key_violations,
    incomplete_rows,
    length_limits,
    repeated_keys,
    required_columns,
)
from ledgerstar.plans.facts import REJECTED_ACCOUNT_MONTHS
from ledgerstar.plans.initial import ensure_loaded
from ledgerstar.session import create_small_dataframe
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import TableSpec, Warehouse


def compute_star_stats(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct primary key count and max key, as a final check."""

    def compute_table_stats(spec: TableSpec) -> DataFrame:
        key = spec.surrogate_key
        return warehouse.read(spec).agg(
            *named_exprs(
                table_name=f"'{spec.name}'",
                row_count="count(*)",
                distinct_keys=f"count(DISTINCT {_primary_key(spec)})",
                max_key=f"max({key})" if key else "CAST(NULL AS bigint)",
            )
        )

    return reduce(DataFrame.union, map(compute_table_stats, STAR_TABLES))


def build_constraint_report(warehouse: Warehouse) -> DataFrame:
    """Count ``violations`` of each ``rule`` in each of the six tables. Passing rules report 0.

    Key rules count violating key values, and column rules count violating rows.
    """
    fact = warehouse.read(FACT_ACCOUNT_MONTH)
    violations = {}
    for spec in STAR_TABLES:
        table, key = warehouse.table(spec), _primary_key(spec)
        df, required = table.read(), required_columns(table.schema)
        length_predicates = [
            f"length({name}) > {limit}"
            for name, limit in length_limits(table.schema).items()
        ]
        violations[spec.name, "primary key"] = repeated_keys(df, [key])
        violations[spec.name, "required columns"] = incomplete_rows(df, required)
        if spec != FACT_ACCOUNT_MONTH:
            violations[spec.name, "text length"] = df.filter(
                " OR ".join(length_predicates)
            )
            orphan_keys = foreign_key_violations(fact, df, key)
            violations[FACT_ACCOUNT_MONTH.name, f"foreign key {key}"] = orphan_keys
    tagged_violations = [
        df.selectExpr(f"'{name}'", f"'{rule}'", "1L")
        for (name, rule), df in violations.items()
    ]
    zero_counts = create_small_dataframe(
        warehouse.spark,
        [(name, rule, 0) for name, rule in violations],
        "table_name string, rule string, violations bigint",
    )
    violation_counts = reduce(DataFrame.union, tagged_violations, zero_counts)
    return violation_counts.groupBy("table_name", "rule").agg(
        *named_exprs(violations="sum(violations)")
    )


def check_star_constraints(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count primary key, foreign key, NOT NULL and length violations in the star schema.

    Loads the warehouse first if it has no fact table yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loaded(warehouse, open_sources(spark, source_dir))
    return build_constraint_report(warehouse)


def rejected_account_months(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the account-months rejected by the fact load, with their reasons and amounts.

    Loads the warehouse first if it has no fact table yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loaded(warehouse, open_sources(spark, source_dir))
    return warehouse.read(REJECTED_ACCOUNT_MONTHS).drop("load_day")


def _primary_key(spec: TableSpec) -> str:
    return spec.surrogate_key or "date_key"
