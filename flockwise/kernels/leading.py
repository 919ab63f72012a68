"""Matrix-free solver for the largest eigenvalues of a covariance matrix, using its products with blocks of vectors.

Implements the block Lanczos method with thick restarts; see Golub and Underwood, 1977, and Wu and Simon, 2000.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Each matrix product costs one scan regardless of block size, and extra vectors save many scans.
_OVERSAMPLING = 46
_MAX_BASIS_BLOCKS = 8
# An eigenvector has converged when its residual norm is at most this fraction of the largest eigenvalue.
_TOLERANCE = 1e-12
# Vectors this close to the span of the current basis are dropped as linearly dependent.
_RANK_TOLERANCE = 1e-7
_MAX_MATRIX_PRODUCTS = 300


def top_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and their eigenvectors as rows.

    ``matmul`` multiplies the matrix by a block of column vectors.
    """
    block_size = min(k + _OVERSAMPLING, dim)
    basis = products = np.zeros((dim, 0))
    block = _orthonormalize_block(
        np.random.default_rng(0).normal(size=(dim, block_size)), basis
    )
    for _ in range(_MAX_MATRIX_PRODUCTS):
        basis = np.hstack([basis, block])
        products = np.hstack([products, matmul(block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1]
        eigvecs = eigvecs[:, ::-1][:, : _MAX_BASIS_BLOCKS * block_size]
        basis = basis @ eigvecs
        products = products @ eigvecs
        residuals = (
            products[:, :block_size] - basis[:, :block_size] * eigvals[:block_size]
        )
        is_unconverged = (
            np.linalg.norm(residuals / (eigvals[0] or 1), axis=0) > _TOLERANCE
        )
        block = _orthonormalize_block(
            residuals[:, is_unconverged] / (eigvals[0] or 1), basis
        )
        if not (is_unconverged[:k].any() and block.size):
            return np.maximum(eigvals[:k], 0), basis[:, :k].T
    raise ArithmeticError(
        f"the leading axes did not settle within {_MAX_MATRIX_PRODUCTS} scans"
    )


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against ``basis``, dropping dependent vectors. A second pass corrects rounding error."""
    block = block / np.linalg.norm(block, axis=0)
    for _ in range(2):
        singular_vectors, singular_values, _ = np.linalg.svd(
            block - basis @ (basis.T @ block), full_matrices=False
        )
        block = singular_vectors[:, singular_values > _RANK_TOLERANCE]
    return block
