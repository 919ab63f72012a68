"""Union-find over the rows of a block using a pairwise predicate. ``roots`` maps each row to its tree's first row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from flockwise.kernels.forest import union_roots

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def spanning_forest(
    group_sizes: np.ndarray, roots: np.ndarray, are_linked: PairPredicate
) -> np.ndarray:
    """Union all linked pairs within each group and return the new roots. Already connected pairs are skipped."""
    rows = np.arange(len(roots))
    group_ends = np.repeat(group_sizes.cumsum(), group_sizes)
    for offset in range(1, group_sizes.max()):
        rows = rows[rows + offset < group_ends[rows]]
        if len(left := rows[roots[rows] != roots[rows + offset]]):
            left = left[are_linked(left, left + offset)]
            roots = union_roots(roots, left, left + offset)
    return roots
