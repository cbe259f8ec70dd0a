"""Arithmetic on short vectors held as arrays, written out so that it stays in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left: str, right: str, size: int) -> Column:
    """The inner product of two array columns."""
    return expr(
        " + ".join(f"double(get({left}, {i})) * get({right}, {i})" for i in range(size))
    )


def norm(vector: str, size: int) -> Column:
    """The Euclidean length; null if the vector is null, too short or holds a null."""
    return sqrt(dot(vector, vector, size))


def elementwise(template: str, size: int) -> Column:
    """The vector whose element ``i`` is the SQL expression ``template`` with ``{i}`` filled in."""
    return expr(f"array({', '.join(template.format(i=i) for i in range(size))})")


def divide_by_scalar(vector: str, divisor: str, size: int) -> Column:
    """The vector with each element divided by the column ``divisor``, which must not be zero."""
    return elementwise(f"get({vector}, {{i}}) / {divisor}", size)


def weighted_sum(vector: str, weight: str, size: int) -> Column:
    """Aggregate: the sum of ``weight * vector``, combined map-side like any other sum."""
    return elementwise(f"sum({weight} * get({vector}, {{i}}))", size)
