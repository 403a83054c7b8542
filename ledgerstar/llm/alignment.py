"""Maximum-weight alignment of two long sequences using row-by-row dynamic programming."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched
from math import isqrt

import numpy as np


def find_max_weight_alignment(
    num_rows: int, num_columns: int, get_weights: Callable[[int], np.ndarray]
) -> list[tuple[int, int]]:
    """Return the (row, column) pairs, strictly increasing in both, with maximum total weight.

    ``get_weights`` returns a row's weight for each column. Every pair is considered. To limit
    memory, only about ``sqrt(num_rows)`` rows of the DP table are kept as checkpoints, and the
    rows between them are recomputed during traceback.
    """

    def compute_block(
        checkpoint: np.ndarray, block: tuple[int, ...]
    ) -> list[np.ndarray]:
        dp_rows = [checkpoint]
        for row in block:
            scores = dp_rows[-1].copy()
            np.maximum(
                scores[1:],
                scores[:-1] + get_weights(row)[: len(checkpoint) - 1],
                out=scores[1:],
            )
            dp_rows.append(np.maximum.accumulate(scores, out=scores))
        return dp_rows

    blocks = list(batched(range(num_rows), isqrt(num_rows) + 1))
    checkpoints = [np.zeros(num_columns + 1, np.int32)]
    for block in blocks[:-1]:
        checkpoints.append(compute_block(checkpoints[-1], block)[-1])
    pairs, column = [], num_columns
    for block in reversed(blocks):
        dp_rows = compute_block(checkpoints.pop()[: column + 1], block)
        for row in reversed(block):
            scores = dp_rows.pop()
            if scores[column] > dp_rows[-1][column]:
                column = int(scores.searchsorted(scores[column])) - 1
                pairs.append((row, column))
    return pairs[::-1]
