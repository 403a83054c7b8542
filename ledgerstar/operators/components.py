"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of steps is polylogarithmic in the size of a component,
regardless of its diameter. Each step is one aggregation and one lookup join, so the neighbours of
a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame

from ledgerstar.functions.columns import named_exprs
from ledgerstar.operators.joins import lookup
from ledgerstar.storage.scratch import ScratchSpace, stage


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected, directly or transitively, to a smaller id.

    ``node_pairs`` has two columns of node ids. ``root`` is the smallest id in the node's
    component; no row is returned for the root itself.
    """
    id_cols = ", ".join(node_pairs.columns)
    edges = node_pairs.selectExpr(
        f"greatest({id_cols}) AS high", f"least({id_cols}) AS low"
    )
    steps: cycle[Callable[[DataFrame], DataFrame]] = cycle((_large_star, _small_star))
    with ScratchSpace(node_pairs.sparkSession) as scratch:
        edges = scratch.stage(edges.filter("high > low").distinct()).rows
        unchanged_steps = 0
        while unchanged_steps < 2:
            new_edges = (
                next(steps)(edges)
                .groupBy("high", "low")
                .agg(*named_exprs(moved="bool_or(moved)"))
            )
            staged = scratch.stage(new_edges, moved_edges="count_if(moved)")
            edges = staged.rows.drop("moved")
            unchanged_steps = (
                0 if staged.figures["moved_edges"] else unchanged_steps + 1
            )
        return stage(edges.toDF("node", "root")).rows


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(*named_exprs(**{node_col: "high"})).agg(
        *named_exprs(smallest="min(low)")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges, "high"), "high").selectExpr(
        "IF(low = smallest, high, low) AS high",
        "smallest AS low",
        "low <> smallest AS moved",
    )
