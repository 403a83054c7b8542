"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Each curve projects the vectors to a few dimensions, applies a random shift and sorts them by
Hilbert key. Spark range-partitions and numbers each ordering. A query is compared with the vectors
in a window around its position on every curve, and the top candidates from all windows are merged
and ranked by exact distance. Neighbours separated on one curve tend to be close on another.

The required window size depends on the data, so it is tuned: a sample of queries is answered by
brute force, and the smallest window that reaches the target recall on that sample is used.

Each curve needs its own shuffled copy of the vectors, so the curves are searched in passes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.arrays import run_start_indices, list_array, run_start_mask
from ledgerstar.llm.inputs import deduplicate_by_key
from ledgerstar.llm.tasks import Columns, Workspace, map_blocks, map_groups
from ledgerstar.llm.vectors import Vectors, as_matrix, squared_distances, squared_norms
from ledgerstar.operators.ordering import running_totals
from ledgerstar.session import create_small_dataframe
from ledgerstar.storage.scratch import stage

log = logging.getLogger(__name__)

CURVE_DIMENSIONS = 12
KEY_BITS = 60
MAX_BITS_PER_AXIS = 12
# Windows are read in pages of consecutive vectors. A task compares one page with a query batch.
MIN_PAGE_SIZE = 64
MAX_PAGE_SIZE = 4096
QUERIES_PER_TILE = 512
ROUNDING_TOLERANCE = 1e-12

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of ``bits``-bit integer coordinates.

    The method is from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.astype(np.int64, order="C")
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_set = axis & mask > 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    keys, parity = np.zeros((2, len(points)), np.int64)
    for mask in bit_masks:
        for axis in axes:
            parity ^= axis & mask > 0
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A curve defined by a projection, per-axis quantile cell boundaries and a shift in cells."""

    directions: np.ndarray
    quantiles: np.ndarray
    shift: np.ndarray
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> HilbertCurve:
        """Fit a random curve biased towards the sample's high-variance directions."""
        num_axes = min(CURVE_DIMENSIONS, sample.shape[1])
        bits = min(KEY_BITS // num_axes, MAX_BITS_PER_AXIS)
        sketch = (sample - sample.mean(axis=0)).T @ rng.standard_normal(
            (len(sample), num_axes)
        )
        directions = np.linalg.qr(sketch).Q
        # Map the data to half of each axis to leave room for the shift.
        num_cells = 1 << (bits - 1)
        quantiles = np.quantile(
            sample @ directions, np.arange(1, num_cells) / num_cells, axis=0
        ).T
        return cls(directions, quantiles, rng.integers(num_cells, size=num_axes), bits)

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each row."""
        cells = map(np.searchsorted, self.quantiles, (matrix @ self.directions).T)
        return hilbert_keys(np.stack(list(cells), axis=1) + self.shift, self.bits)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    curves: int = 8,
    target_recall: float = 0.95,
    sample_size: int = 10_000,
    tuning_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``embeddings`` for each query, excluding its own id.

    Both inputs have the columns ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``, the exact Euclidean distance; ties go to the smaller id.
    The curves are fitted on at most ``sample_size`` vectors and used to order the full dataset. The
    window size is tuned to reach ``target_recall`` on at most ``tuning_queries`` queries, measured
    against all vectors.

    Vectors that are null, zero, or contain a null or non-finite component are excluded, and shorter
    vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the vector that
    sorts last. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = embeddings.sparkSession
    corpus = Vectors.usable(deduplicate_by_key(embeddings, "vec_id", "embedding"))
    query_vectors = Vectors.usable(deduplicate_by_key(queries, "vec_id", "embedding"))
    if not (corpus.count and query_vectors.count):
        return _top_k_per_query(create_small_dataframe(spark, [], _CANDIDATE_SCHEMA), k)
    dimension = max(corpus.dimension, query_vectors.dimension)
    rng = np.random.default_rng(seed)
    _, sample = corpus.sample(sample_size, dimension)
    fitted_curves = [HilbertCurve.fit(sample, rng) for _ in range(curves)]
    all_vectors = corpus.rows.selectExpr("*", "1 AS stored").union(
        query_vectors.rows.selectExpr("*", "0")
    )

    with Workspace(spark) as workspace:
        keyed = workspace.stage(_with_curve_keys(all_vectors, fitted_curves, dimension))
        positions = workspace.stage(
            _compute_curve_positions(keyed.rows, keyed.row_count)
        ).rows
        ground_truth = _brute_force_search(
            corpus.rows, *query_vectors.sample(tuning_queries, dimension), k
        )
        radius = max(
            _estimate_window_radius(
                positions, workspace.stage(ground_truth).rows, target_recall
            ),
            k,
        )
        num_passes = corpus.passes(curves)
        search = partial(_search_tile, dimension=dimension, k=k)

        def search_curves(pass_index: int) -> DataFrame:
            pass_positions = positions.filter(f"curve % {num_passes} = {pass_index}")
            tiles = _assign_tiles(pass_positions, radius, corpus.count).join(
                all_vectors, ["vec_id", "stored"]
            )
            return _top_k_per_query(
                map_groups(
                    tiles.groupBy("curve", "page", "team"), search, _CANDIDATE_SCHEMA
                ),
                k,
            )

        return stage(
            _top_k_per_query(
                workspace.stage_in_turn(map(search_curves, range(num_passes))), k
            )
        ).rows


def _with_curve_keys(
    vectors: DataFrame, curves: list[HilbertCurve], dimension: int
) -> DataFrame:
    def compute_keys(block: pa.RecordBatch) -> Columns:
        matrix = as_matrix(block["embedding"], dimension)
        flat_keys = np.stack([curve.keys(matrix) for curve in curves], axis=1).ravel()
        return {"keys": list_array(np.arange(len(block) + 1) * len(curves), flat_keys)}

    passthrough_columns = ["vec_id", "stored", "content"]
    hashed = vectors.withColumn("content", F.xxhash64("embedding"))
    keyed = map_blocks(
        hashed,
        compute_keys,
        "keys array<bigint>",
        carry=passthrough_columns,
        sized_by="embedding",
    )
    return keyed.selectExpr(*passthrough_columns, "posexplode(keys) AS (curve, key)")


def _compute_curve_positions(keyed: DataFrame, row_count: int) -> DataFrame:
    """Compute each row's curve position (``place``) and each query's batch (``team``).

    The position is the number of corpus vectors before the row. A query sorts just before its exact
    duplicates, so its window covers those with the smallest ids however many there are. Consecutive
    queries are batched together.
    """
    sort_columns = ["key", "content", "stored", "vec_id"]
    return running_totals(keyed, "curve", sort_columns, "stored", row_count).selectExpr(
        "curve",
        "vec_id",
        "stored",
        "running_total - stored AS place",
        f"(position - running_total) div {QUERIES_PER_TILE} AS team",
    )


def _brute_force_search(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    dimension = queries.shape[1]

    def search_block(block: pa.RecordBatch) -> Columns:
        matrix = as_matrix(block["embedding"], dimension)
        return _find_nearest(query_ids, queries, block["vec_id"].to_numpy(), matrix, k)

    block_size = MAX_PAGE_SIZE * dimension
    return _top_k_per_query(
        map_blocks(
            vectors,
            search_block,
            _CANDIDATE_SCHEMA,
            sized_by="embedding",
            block_size=block_size,
        ),
        k,
    )


def _estimate_window_radius(
    positions: DataFrame, ground_truth: DataFrame, target_recall: float
) -> int:
    """Return the window radius needed to reach ``target_recall`` on the ground truth."""
    queries = positions.filter("stored = 0")
    query_positions = queries.selectExpr(
        "curve", "vec_id AS query_id", "place AS origin"
    )
    # Safe to broadcast: one row per tuning query, neighbour and curve, regardless of input size.
    true_pairs = query_positions.join(F.broadcast(ground_truth), "query_id")
    min_gaps = (
        positions.filter("stored = 1")
        .join(F.broadcast(true_pairs), ["curve", "vec_id"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("gap"))
    )
    gaps = np.array([row.gap for row in min_gaps.collect()] or [0])
    radius = int(np.quantile(gaps, target_recall, method="higher"))
    log.info(
        "Windows of %d to each side have a recall of %.3f",
        radius,
        (gaps <= radius).mean(),
    )
    return radius


def _assign_tiles(positions: DataFrame, radius: int, num_vectors: int) -> DataFrame:
    """Assign rows to tiles, each pairing a curve page with a batch of queries that search it."""
    page_size = min(max(radius // 2, MIN_PAGE_SIZE), MAX_PAGE_SIZE)
    window_start = f"greatest(place - {radius}, 0)"
    window_end = f"least(place + {radius}, {num_vectors - 1})"
    pages_expr = (
        f"sequence({window_start} div {page_size}, {window_end} div {page_size})"
    )
    query_pages = positions.filter("stored = 0").withColumn(
        "page", F.explode(F.expr(pages_expr))
    )
    tile_keys = query_pages.select("curve", "page", "team").distinct()
    corpus_pages = (
        positions.filter("stored = 1")
        .drop("team")
        .withColumn("page", F.expr(f"place div {page_size}"))
    )
    return query_pages.unionByName(
        corpus_pages.join(tile_keys, ["curve", "page"])
    ).drop("place")


def _search_tile(tile: pa.Table, dimension: int, k: int) -> Columns:
    queries, page = (tile.filter(pc.equal(tile["stored"], flag)) for flag in (0, 1))
    return _find_nearest(
        queries["vec_id"].to_numpy(),
        as_matrix(queries["embedding"], dimension),
        page["vec_id"].to_numpy(),
        as_matrix(page["embedding"], dimension),
        k,
    )


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Columns:
    """Select candidates with one matrix product, allowing for rounding, then rerank exactly."""
    approx_distances = squared_distances(queries, vectors)
    kth = min(k, len(ids) - 1)
    tolerance = ROUNDING_TOLERANCE * (
        squared_norms(queries) + squared_norms(vectors).max()
    )
    is_too_far = (
        approx_distances
        > (np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance)[:, None]
    )
    query_idx, vector_idx = np.nonzero(~is_too_far & (query_ids[:, None] != ids))
    sum_squares = np.zeros(len(query_idx))
    for query_coords, vector_coords in zip(queries.T, vectors.T, strict=True):
        sum_squares += (query_coords[query_idx] - vector_coords[vector_idx]) ** 2
    scores = np.sqrt(sum_squares)
    order = np.lexsort((ids[vector_idx], scores, query_idx))
    top_k = order[
        np.arange(len(order)) - run_start_indices(run_start_mask(query_idx[order])) < k
    ]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": ids[vector_idx[top_k]],
        "score": scores[top_k],
    }


def _top_k_per_query(found: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct candidates. Spark prunes most others pre-shuffle."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return (
        found.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )
