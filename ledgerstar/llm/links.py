"""Build near-duplicate clusters from verified links without materialising the edge list.

Exact duplicates are compared once, through their *original*: the canonical item with the smallest
id. Each verification task emits one row per linked item, with its link count in that task and the
smallest id in its local component. A thousand mutually matching items produce only a thousand rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerstar.functions.columns import named_exprs
from ledgerstar.llm.tasks import Columns
from ledgerstar.operators.components import connected_components
from ledgerstar.operators.joins import lookup

LINK_SUMMARY_SCHEMA = "original bigint, links bigint, root bigint"
# Shrink a core's radius by this much so that rounding errors never cause a false positive.
ROUNDING_TOLERANCE = 1e-9


def group_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Replace ``digest`` with its group's smallest key (``original``) and row count (``copies``).

    Rows with a null digest are never treated as duplicates.
    """
    groups = df.groupBy("digest").agg(
        *named_exprs(_first=f"min({key})", _size="count(*)")
    )
    return (
        lookup(df, groups.filter("_size > 1"), "digest", spread_by=key)
        .select(
            "*",
            *named_exprs(
                original=f"coalesce(_first, {key})", copies="coalesce(_size, 1)"
            ),
        )
        .drop("digest", "_first", "_size")
    )


def summarise_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Summarise the links between rows ``left[i]`` and ``right[i]``. Each link must appear once."""
    originals, node_idx = np.unique(ids, return_inverse=True)
    link_counts = np.zeros(len(originals), np.int64)
    np.add.at(link_counts, node_idx[left], copies[right])
    np.add.at(link_counts, node_idx[right], copies[left])
    roots = originals[
        _find_component_roots(len(originals), node_idx[left], node_idx[right])
    ]
    has_links = link_counts > 0
    return {
        "original": originals[has_links],
        "links": link_counts[has_links],
        "root": roots[has_links],
    }


def summarise_core_links(members: DataFrame, key: str) -> DataFrame:
    """Summarise links for originals known to match every other member of the same ``core``."""
    cores = members.groupBy("core").agg(
        *named_exprs(root=f"min({key})", items="sum(copies)")
    )
    joined = lookup(members, cores, "core", "inner", spread_by=key)
    return joined.selectExpr(f"{key} AS original", "items - copies AS links", "root")


def assign_components(members: DataFrame, key: str, summaries: DataFrame) -> DataFrame:
    """Assign each row from :func:`group_exact_duplicates` to its connected component.

    Returns ``key``, ``n_links``, ``component_id`` and ``kept``. ``summaries`` is read twice, so it
    should be staged.
    """
    roots = connected_components(summaries.select("original", "root")).toDF(
        "original", "root"
    )
    totals = summaries.groupBy("original").agg(*named_exprs(links="sum(links)"))
    members = members.select(key, "original", "copies")
    joined = lookup(
        members, totals.join(roots, "original", "left"), "original", spread_by=key
    )
    return joined.selectExpr(
        key,
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, original) AS component_id",
        f"{key} = coalesce(root, original) AS kept",
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parent = np.arange(num_nodes)
    while len(left):
        high = np.maximum(parent[left], parent[right])
        low = np.minimum(parent[left], parent[right])
        left, right = high[high > low], low[high > low]
        np.minimum.at(parent, left, right)
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
