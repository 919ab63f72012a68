"""The convex hull of a block of points."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

Point = list[float]


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the hull vertices counter-clockwise, starting at the lowest x and then y (Andrew, 1979)."""
    points = points.take(np.lexsort((points[:, 1], points[:, 0])), axis=0)
    lower = _monotone_chain(points, points[:, 1])
    upper = _monotone_chain(points[::-1], -points[::-1, 1])
    return np.array(lower[:-1] + upper[:-1] or lower)


def _monotone_chain(points: np.ndarray, y: np.ndarray) -> list[Point]:
    # A vertex of the lower hull must be a prefix or suffix minimum of y.
    is_candidate = (y == np.minimum.accumulate(y)) | (
        y == np.minimum.accumulate(y[::-1])[::-1]
    )
    chain: list[Point] = []
    for point in points[is_candidate].tolist():
        if chain and point == chain[-1]:
            continue
        while len(chain) > 1 and not _turns_left(chain[-2], chain[-1], point):
            chain.pop()
        chain.append(point)
    return chain


def _turns_left(a: Point, b: Point, c: Point) -> bool:
    lhs = (b[0] - a[0]) * (c[1] - a[1])
    rhs = (b[1] - a[1]) * (c[0] - a[0])
    if abs(lhs - rhs) > 1e-14 * (abs(lhs) + abs(rhs)):
        return lhs > rhs
    # Floating point is unreliable for nearly collinear points, so fall back to exact arithmetic.
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)
