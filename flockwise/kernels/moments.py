"""Mergeable means and covariances for batches of vectors (Chan, Golub and LeVeque, 1979)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Entries of an axis whose magnitudes are within this relative tolerance count as tied.
_TIE_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """The count and mean of a set of vectors, and the summed ``squares`` and outer ``products`` of their deviations.

    With ``directions``, the full scatter matrix is never formed; only its product with ``directions`` is stored.
    """

    n: float
    squares: float
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def none(cls, n_features: int, directions: np.ndarray | None = None) -> Moments:
        return cls(
            0.0,
            0.0,
            np.zeros(n_features),
            np.zeros(
                (n_features, n_features) if directions is None else directions.shape
            ),
        )

    @classmethod
    def of(cls, vectors: np.ndarray, directions: np.ndarray | None = None) -> Moments:
        """Offsets from the first vector keep all digits far from the origin, and are exactly 0 where none differs."""
        deviations = vectors - vectors[0]
        deviations -= (shift := deviations.mean(axis=0))
        products = deviations.T @ _project(deviations, directions)
        return cls(
            float(len(vectors)),
            np.vdot(deviations, deviations),
            vectors[0] + shift,
            products,
        )

    @classmethod
    def from_bytes(cls, data: bytes, n_features: int) -> Moments:
        values = np.frombuffer(data)
        return cls(
            *values[:2],
            values[2 : n_features + 2],
            values[n_features + 2 :].reshape(n_features, -1),
        )

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [[self.n, self.squares], self.mean, self.products.ravel()]
        ).tobytes()

    def merge(self, other: Moments, directions: np.ndarray | None = None) -> Moments:
        """Return the combined moments of both sets of vectors."""
        if not other.n:
            return self
        fraction = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        weighted_delta = delta * (self.n * fraction)
        products = (
            self.products
            + other.products
            + np.outer(weighted_delta, _project(delta, directions))
        )
        return Moments(
            self.n + other.n,
            self.squares + other.squares + weighted_delta @ delta,
            self.mean + fraction * delta,
            products,
        )

    def axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the explained variances in descending order and the principal axes as rows.

        Axis signs follow :func:`normalize_signs`.
        """
        variances, eigenvectors = np.linalg.eigh(self.products / max(self.n, 1))
        return np.maximum(variances[::-1], 0), normalize_signs(eigenvectors.T[::-1])


def normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip signs so that each row's largest-magnitude entry is positive. Ties go to the first entry."""
    magnitudes = np.abs(axes)
    max_indices = np.argmax(
        magnitudes >= (1 - _TIE_TOLERANCE) * magnitudes.max(axis=1, keepdims=True),
        axis=1,
        keepdims=True,
    )
    return axes * np.sign(np.take_along_axis(axes, max_indices, axis=1)) + 0.0


def _project(vectors: np.ndarray, directions: np.ndarray | None) -> np.ndarray:
    return vectors if directions is None else vectors @ directions
