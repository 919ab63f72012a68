"""Predicates and aggregates for floating-point columns."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_SCALE = float(2**20)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns for methods that do not accept SQL strings, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array_element(values: Iterable[float], index_col: str) -> str:
    """Look up the element of ``values`` at the zero-based position in ``index_col``.

    Spark's code generation passes arrays by reference instead of inlining them, so a loop
    that only changes ``values`` reuses the compiled code.
    """
    return f"array({', '.join(map(literal, values))})[{index_col}]"


def optimizer_barrier(value: str) -> str:
    """Wrap ``value`` in a generator to stop Catalyst from inlining a long expression into downstream filters."""
    return f"explode(array({value}))"


def all_finite(*values: str) -> str:
    """Build a predicate that rejects NaN and infinite values and yields null for nulls. Supports Parquet pushdown."""
    max_double = literal(sys.float_info.max)
    return (
        "("
        + " AND ".join(
            f"{value} >= -{max_double} AND {value} <= {max_double}" for value in values
        )
        + ")"
    )


def deterministic_sum(value: str) -> str:
    """Sum doubles independently of row order.

    The integer part, the high-order fractional bits and the remainder are summed separately. Each has
    few enough significant bits that addition is exact at typical magnitudes. At extreme magnitudes,
    the result is still as accurate as ``sum``.
    """
    integer_part = f"rint({value})"
    quantized = (
        f"rint(({value}) * {literal(_FRACTION_SCALE)}) * {literal(1 / _FRACTION_SCALE)}"
    )
    return f"(sum({integer_part}) + (sum({quantized} - {integer_part}) + sum(({value}) - {quantized})))"


def deterministic_mean(value: str, weight: str | None = None) -> str:
    """Compute an optionally weighted mean that is independent of row order and exact for constant input."""
    if weight is None:
        mean = f"try_divide({deterministic_sum(value)}, count({value}))"
    else:
        mean = f"try_divide({deterministic_sum(f'({value}) * {weight}')}, {deterministic_sum(weight)})"
    return f"least(greatest({mean}, min({value})), max({value}))"


def variance(*values: str) -> str:
    """Sum the population variances of ``values``, giving the mean squared distance to their centroid.

    The result is exactly 0 for identical rows, where ``var_pop`` alone can leave rounding error.
    """
    return (
        "("
        + " + ".join(
            f"if(min({value}) = max({value}), 0D, var_pop({value}))" for value in values
        )
        + ")"
    )
