"""SQL expressions for Euclidean distance, Z-order indexing and the silhouette coefficient."""

from __future__ import annotations

from collections.abc import Sequence

XY = ("x_val", "y_val")
CENTRE_XY = ("clust_x_val", "clust_y_val")


def fields(struct: str, names: Sequence[str]) -> list[str]:
    """Return qualified references to the named struct fields."""
    return [f"{struct}.{name}" for name in names]


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the squared Euclidean distance between two lists of coordinates."""
    return (
        "("
        + " + ".join(
            f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
        )
        + ")"
    )


def distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the Euclidean distance between two lists of coordinates."""
    return f"sqrt{squared_distance(left, right)}"


def z_order(col_index: str, row_index: str) -> str:
    """Return the Z-order index (Morton code) of a grid cell. Both cell indices must be below 2**31."""
    # Parsing binary digits as base 4 moves every bit to an even position, ready for interleaving.
    return f"(bigint(conv(bin({col_index}), 4, 10)) * 2 + bigint(conv(bin({row_index}), 4, 10)))"


def silhouette_coefficient(a: str, b: str) -> str:
    """Return ``(b - a) / max(a, b)``: 0 if both are 0, and null if ``b`` is null (no other cluster exists)."""
    return f"if({a} = {b}, 0D, try_divide({b} - {a}, greatest({a}, {b})))"
