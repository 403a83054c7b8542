"""Spark SQL expressions for exact monetary arithmetic, with no floating-point conversions."""

from __future__ import annotations

TOTAL_TYPE = "decimal(28,6)"
ROUNDED_TOTAL_TYPE = "decimal(28,2)"


def cast_or_fail(value: str, data_type: str) -> str:
    """Cast a value, failing the job if it does not fit the type, regardless of ANSI mode."""
    error_expr = (
        f"raise_error(concat(CAST({value} AS string), ' does not fit {data_type}'))"
    )
    cast_expr = f"coalesce(try_cast({value} AS {data_type}), {error_expr})"
    return f"CASE WHEN {value} IS NOT NULL THEN {cast_expr} END"


def round_to_cents(amount: str) -> str:
    """Round an amount to two decimal places, half away from zero."""
    return f"CAST({amount} AS {ROUNDED_TOTAL_TYPE})"


def sum_or_zero(amount: str, condition: str | None = None) -> str:
    """Return an aggregate that sums the amounts matching ``condition``, or 0 if there are none."""
    filtered_amount = (
        f"CASE WHEN {condition} THEN {amount} END" if condition else amount
    )
    return f"CAST(coalesce(sum({filtered_amount}), 0) AS {TOTAL_TYPE})"


def running_total(amount: str, partition_by: str, order_by: str) -> str:
    """Return a window expression for the cumulative sum up to and including the current row.

    A single task processes each window partition, so use this on daily or monthly aggregates.
    For individual postings, use :func:`ledgerstar.operators.ordering.running_totals`.
    """
    window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"CAST(sum({amount}) OVER ({window}) AS {TOTAL_TYPE})"
