"""Validation of embedding columns and conversion to NumPy matrices."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerstar.llm.inputs import bounded_sample

# Spark orders NaN above infinity, so one comparison rules out both.
IS_VALID_EMBEDDING = """coalesce(forall(embedding, x -> abs(x) < double('inf'))
                        AND exists(embedding, x -> x <> 0), false)"""
# A search that replicates every vector to many tasks shuffles about this many copies per pass.
COPIES_PER_PASS = 2
# Below this many vector components, a pass costs more to schedule than to run.
SMALLEST_PASS = 1 << 23


@dataclass(frozen=True)
class Vectors:
    """Rows (``vec_id``, ``embedding``) whose vector is finite, non-zero and free of nulls."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def usable(cls, embeddings: DataFrame) -> Vectors:
        """Filter to valid vectors and count them. ``dimension`` is the size of the longest."""
        valid_df = embeddings.filter(IS_VALID_EMBEDDING)
        return cls(
            valid_df,
            *valid_df.selectExpr(
                "count(*)", "coalesce(max(size(embedding)), 1)"
            ).first(),
        )

    def sample(
        self, size: int, dimension: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample at most ``size`` vectors and return their ids and matrix."""
        sampled = bounded_sample(self.rows, "vec_id", size, self.count).toArrow()
        matrix = as_matrix(sampled["embedding"], dimension or self.dimension)
        return sampled["vec_id"].to_numpy(), matrix

    def passes(self, copies: int) -> int:
        """Return the number of passes needed to shuffle ``copies`` replicas without filling disks."""
        n_components = self.count * self.dimension
        return math.ceil(
            copies * n_components / max(COPIES_PER_PASS * n_components, SMALLEST_PASS)
        )


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to ``width``."""
    matrix = np.zeros((len(lists), width), dtype)
    value_mask = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(lists).to_numpy()
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared L2 distances between rows. Rounding error scales with squared norms."""
    distances = left @ (-2 * right.T)
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return distances
