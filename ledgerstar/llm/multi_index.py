"""Near-duplicate detection for embeddings using an inverted multi-index.

Unit vectors are split into two subvectors, each with its own k-means codebook. The Cartesian
product of the codebooks is a grid of cells, and each vector is assigned to its nearest (home) cell.
It also probes the next nearest cells in multi-sequence order and is compared exactly with the
vectors assigned to them. The probe count is increased until measured recall meets the target.
Oversized cells are split into tiles. Each probe shuffles a copy of the vector, so the cells are
processed in multiple passes.

A dense cluster of near-duplicates would need quadratically many comparisons and skew the codebooks,
so dense clusters in the sample are replaced by their centres before fitting. Vectors within half
the threshold angle of a centre form its *core*: all pairs in it link, so they are only counted.

The index is from Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from __future__ import annotations

import hashlib
import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.columns import named_exprs
from ledgerstar.llm.arrays import list_array
from ledgerstar.llm.inputs import deduplicate_by_key
from ledgerstar.llm.links import (
    LINK_SUMMARY_SCHEMA,
    ROUNDING_TOLERANCE,
    summarise_core_links,
    assign_components,
    summarise_links,
    group_exact_duplicates,
)
from ledgerstar.llm.tasks import Columns, Workspace, map_blocks, map_groups
from ledgerstar.llm.vectors import (
    IS_VALID_EMBEDDING,
    Vectors,
    as_matrix,
    squared_distances,
    squared_norms,
)
from ledgerstar.operators.joins import lookup
from ledgerstar.storage.scratch import ScratchSpace, stage

log = logging.getLogger(__name__)

KMEANS_STEPS = 15
SAMPLES_PER_CENTROID = 8
VECTORS_PER_BLOCK = 2048
# Number of sampled vectors tried as dense cluster seeds. Also caps the number of clusters.
DENSE_CLUSTER_SEEDS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """An index with two codebooks, dense cluster centres, a cosine threshold and a probe count."""

    codebooks: tuple[np.ndarray, ...]
    centres: np.ndarray
    threshold: float
    visits: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        centroids: int,
        threshold: float,
        min_cluster_fraction: float = 0,
    ) -> MultiIndex:
        """Fit one codebook per subspace, after collapsing dense clusters to their centres."""
        min_cluster_size = max(min_cluster_fraction * len(sample), SAMPLES_PER_CENTROID)
        centres, unclustered = _find_dense_clusters(
            _units(sample), threshold, min_cluster_size
        )
        subspaces = np.array_split(np.vstack([centres, unclustered]), 2, axis=1)
        return cls(
            tuple(_k_means(subspace, centroids) for subspace in subspaces),
            centres,
            threshold,
        )

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return math.prod(map(len, self.codebooks))

    def widened(self, factor: float) -> MultiIndex:
        """Return a copy with the probe count scaled by ``factor``, capped at the cell count."""
        return replace(self, visits=min(math.ceil(self.visits * factor), self.cells))

    def traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first.

        With both codebooks sorted by distance, the next cell is the first unvisited one in some
        row of the grid. Advancing this frontier is vectorized across all inputs.
        """
        distances = map(
            squared_distances, np.array_split(unit_vectors, 2, axis=1), self.codebooks
        )
        (rows, row_costs), (columns, column_costs) = (
            _smallest_k(d, self.visits) for d in distances
        )
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = np.zeros_like(rows)
        costs = row_costs + column_costs[:, :1]
        indices, cells = np.arange(len(unit_vectors)), []
        for _ in range(self.visits):
            row = costs.argmin(axis=1)
            column = frontier[indices, row]
            cells.append(
                rows[indices, row] * len(self.codebooks[1]) + columns[indices, column]
            )
            frontier[indices, row] += 1
            costs[indices, row] = (
                row_costs[indices, row] + column_costs[indices, column + 1]
            )
        return np.stack(cells, axis=1)

    def cores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 1-based core id, or 0 if it is not in a core."""
        in_core = (
            unit_vectors @ self.centres.T
            > math.sqrt((1 + self.threshold) / 2) + ROUNDING_TOLERANCE
        )
        return (in_core * np.arange(1, len(self.centres) + 1)).max(axis=1, initial=0)

    def place(self, block: pa.RecordBatch) -> Columns:
        """Compute each vector's probe cells, core id and digest for exact deduplication."""
        matrix = as_matrix(block["embedding"], self.dimension)
        unit_vectors = _units(matrix)
        cells = self.traverse(unit_vectors).ravel()
        return {
            "cells": list_array(np.arange(len(block) + 1) * self.visits, cells),
            "core": self.cores(unit_vectors),
            "digest": [hashlib.sha256(vector).digest() for vector in matrix],
        }

    def verify(self, tile: pa.Table) -> Columns:
        """Link a tile's query vectors to its indexed vectors by exact cosine similarity.

        If two vectors probe each other's home cell, only the probe from the smaller id is counted.
        """
        ids = tile["vec_id"].to_numpy()
        cells = as_matrix(tile["cells"], self.visits, np.int64)
        unit_vectors = _units(as_matrix(tile["embedding"], self.dimension))
        is_indexed = tile["is_resident"].to_numpy()
        query_rows = np.flatnonzero(~is_indexed)
        indexed_rows = np.flatnonzero(is_indexed)
        left, right = np.nonzero(
            unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= self.threshold
        )
        left = query_rows[left]
        right = indexed_rows[right]
        keep_mask = (ids[left] < ids[right]) | ~_probes_target_cell(
            cells, right, cells[left, 0]
        )
        return summarise_links(
            ids, tile["copies"].to_numpy(), left[keep_mask], right[keep_mask]
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    target_recall: float = 0.99,
    vectors_per_cell: int = 256,
    sample_size: int = 20_000,
    tuning_vectors: int = 1024,
    tile_size: int = 1024,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``; ``n_links``, the number of other vectors linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether it has that
    id. There are no false positives, and identical vectors always link. The codebooks are fitted on
    at most ``sample_size`` vectors and used to index the full dataset. The probe count is tuned on
    at most ``tuning_vectors`` vectors to reach ``target_recall``, both for synthetic neighbours at
    the threshold and for their true links in the full dataset. Each task compares about
    ``tile_size`` by ``tile_size`` vectors.

    Vectors that are null, zero, or contain a null or non-finite component get no links, and shorter
    vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the vector that
    sorts last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    deduplicated = deduplicate_by_key(embeddings, "vec_id", "embedding")
    invalid = deduplicated.filter(f"NOT {IS_VALID_EMBEDDING}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
    )
    vectors = Vectors.usable(deduplicated)
    if not vectors.count:
        return invalid
    ids, sample = vectors.sample(sample_size)
    target_centroids = math.ceil(math.sqrt(vectors.count / vectors_per_cell))
    num_centroids = min(target_centroids, len(sample) // SAMPLES_PER_CENTROID + 1)
    index = MultiIndex.fit(sample, num_centroids, threshold, tile_size / vectors.count)
    tuning_sample = ids[:tuning_vectors], _units(sample[:tuning_vectors])
    index = _tune_probe_count(index, vectors, *tuning_sample, target_recall)

    with Workspace(embeddings.sparkSession) as workspace:
        indexed = map_blocks(
            vectors.rows,
            index.place,
            "cells array<bigint>, core int, digest binary",
            carry=["vec_id", "embedding"],
            sized_by="embedding",
            block_size=VECTORS_PER_BLOCK * index.dimension,
        )
        with ScratchSpace(embeddings.sparkSession) as scratch:
            members = workspace.stage(
                group_exact_duplicates(scratch.stage(indexed).rows, "vec_id")
            ).rows
        representatives = members.filter("vec_id = original").drop("original")
        tile_grid = workspace.stage(
            _compute_tile_grid(_explode_probes(representatives, "cells"), tile_size)
        ).rows
        num_passes = vectors.passes(index.visits + 1)

        def verify_cells(pass_index: int) -> DataFrame:
            pass_filter = f"pmod(xxhash64(cell), {num_passes}) = {pass_index}"
            probes = _explode_probes(
                representatives, f"filter(cells, cell -> {pass_filter})"
            )
            grouped = _assign_tiles(probes, tile_grid.filter(pass_filter)).groupBy(
                "cell", "ward", "row", "column"
            )
            return map_groups(grouped, index.verify, LINK_SUMMARY_SCHEMA)

        core_summaries = summarise_core_links(
            representatives.filter("core > 0"), "vec_id"
        )
        summaries = workspace.stage_in_turn(
            [core_summaries, *map(verify_cells, range(num_passes))]
        )
        components = assign_components(members, "vec_id", summaries)
        return stage(components.union(invalid)).rows


def _tune_probe_count(
    index: MultiIndex,
    vectors: Vectors,
    ids: np.ndarray,
    queries: np.ndarray,
    target_recall: float,
) -> MultiIndex:
    """Increase the probe count until recall meets the target on worst-case and real links."""
    rotated = _rotate_randomly(queries, index.threshold)
    indices = np.arange(len(queries))
    while index.visits < index.cells:
        if (
            _is_candidate_pair(
                index.traverse(queries), indices, index.traverse(rotated), indices
            ).mean()
            < target_recall
        ):
            index = index.widened(1.1)
        elif _measure_recall(index, vectors, ids, queries) < target_recall:
            index = index.widened(2)
        else:
            break
    return index


def _measure_recall(
    index: MultiIndex, vectors: Vectors, ids: np.ndarray, queries: np.ndarray
) -> float:
    """Measure the index's recall against a brute-force search for the unit vectors ``queries``.

    Links within a core are excluded, since they are always found and would dominate the result.
    """
    cells = index.traverse(queries)
    cores = index.cores(queries)[:, None]

    def count_links(block: pa.RecordBatch) -> Columns:
        block_vectors = _units(as_matrix(block["embedding"], index.dimension))
        is_not_self = ids[:, None] != block["vec_id"].to_numpy()
        no_shared_core = (cores == 0) | (cores != index.cores(block_vectors))
        is_linked = (
            is_not_self
            & no_shared_core
            & (queries @ block_vectors.T >= index.threshold)
        )
        has_link = is_linked.any(axis=0)
        left, right = np.nonzero(is_linked[:, has_link])
        is_found = _is_candidate_pair(
            cells, left, index.traverse(block_vectors[has_link]), right
        )
        return {"links": [len(is_found)], "found": [is_found.sum()]}

    block_counts = map_blocks(
        vectors.rows,
        count_links,
        "links bigint, found bigint",
        sized_by="embedding",
        block_size=VECTORS_PER_BLOCK * index.dimension,
    )
    num_links, num_found = block_counts.agg(F.sum("links"), F.sum("found")).first()
    log.info(
        "%d of %d cells give %d of %d links",
        index.visits,
        index.cells,
        num_found,
        num_links,
    )
    return num_found / num_links if num_links else 1.0


def _explode_probes(vectors: DataFrame, cells: str) -> DataFrame:
    """Explode an array expression into one row per probed ``cell``.

    On rows for non-home cells, the ``cells`` column is truncated to just the home cell.
    """
    probes = vectors.selectExpr("*", f"explode({cells}) AS cell")
    flagged = probes.withColumn("is_home", F.expr("cell = cells[0]"))
    return flagged.withColumn("cells", F.expr("IF(is_home, cells, slice(cells, 1, 1))"))


def _compute_tile_grid(visits: DataFrame, tile_size: int) -> DataFrame:
    """Count the tile ``rows`` (indexed vectors) and ``columns`` (queries) for each subpartition.

    A cell has one subpartition (``ward``) per core assigned to it, plus 0 for its non-core vectors.
    """
    counts = named_exprs(residents="count_if(is_home)", visitors="count(*)")
    query_count_expr = (
        "sum(visitors) OVER (PARTITION BY cell) - IF(core > 0, visitors, 0)"
    )
    grid_shape = named_exprs(
        rows=f"ceil(residents / {tile_size})",
        columns=f"ceil(({query_count_expr}) / {tile_size})",
    )
    tile_grid = (
        visits.groupBy("cell", "core")
        .agg(*counts)
        .select("cell", *named_exprs(ward="core"), *grid_shape)
    )
    return tile_grid.filter("rows > 0 AND columns > 0")


def _assign_tiles(visits: DataFrame, tile_grid: DataFrame) -> DataFrame:
    """Replicate each query across its tile column, and each indexed vector across its tile row.

    A vector never probes the subpartition of its own core.
    """
    assignments_expr = """concat(
        IF(core > 0 AND core = ward, array(), transform(sequence(0L, rows - 1), n -> named_struct(
            'row', n, 'column', pmod(xxhash64(vec_id), columns), 'is_resident', false))),
        IF(NOT is_home OR core <> ward, array(), transform(sequence(0L, columns - 1), n ->
            named_struct('row', pmod(xxhash64(vec_id), rows), 'column', n, 'is_resident', true))))
    """
    return lookup(visits, tile_grid, "cell", "inner", spread_by="vec_id").selectExpr(
        "cell",
        "ward",
        f"inline({assignments_expr})",
        "vec_id",
        "copies",
        "cells",
        "embedding",
    )


def _find_dense_clusters(
    unit_vectors: np.ndarray, threshold: float, min_size: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense cluster centres and the unclustered vectors.

    A dense cluster is at least ``min_size`` vectors that link to the same seed.
    """
    centres = [unit_vectors[:0]]
    is_unassigned = np.ones(len(unit_vectors), bool)
    for seed in unit_vectors[:DENSE_CLUSTER_SEEDS]:
        is_member = is_unassigned & (unit_vectors @ seed >= threshold)
        if is_member.sum() >= min_size:
            centres.append(_units(unit_vectors[is_member].mean(axis=0, keepdims=True)))
            is_unassigned &= ~is_member
    return np.vstack(centres), unit_vectors[is_unassigned]


def _probes_target_cell(
    cells: np.ndarray, row_indices: np.ndarray, target_cells: np.ndarray
) -> np.ndarray:
    """Return whether each selected row of ``cells`` includes its target cell."""
    is_probed = np.zeros(len(row_indices), bool)
    for probe_cells in cells.T:
        is_probed |= probe_cells[row_indices] == target_cells
    return is_probed


def _is_candidate_pair(
    cells: np.ndarray, left: np.ndarray, other_cells: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether either vector in each pair probes the other's home cell."""
    return _probes_target_cell(
        cells, left, other_cells[right, 0]
    ) | _probes_target_cell(other_cells, right, cells[left, 0])


def _units(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(squared_norms(scaled))[:, None]


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector in a random direction by the angle with the given cosine."""
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    orthogonal = _units(
        noise - unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _smallest_k(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(distances, order, axis=1)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:k]
    blocks = np.array_split(points, -(-len(points) // VECTORS_PER_BLOCK))
    for _ in range(KMEANS_STEPS):
        labels = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
