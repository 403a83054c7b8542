"""Aliased SQL expressions for ``select``, ``groupBy`` and ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword.

    Example: ``agg(*named_exprs(rows="count(*)"))``.
    """
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
