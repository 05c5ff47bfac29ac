"""Arithmetic between columns and fitted vectors, kept in generated code rather than a UDF.

These expressions have many terms, so they are written as SQL text and reach the JVM in one call.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Point = Sequence[float]


def projection(
    columns: Sequence[str], weights: Point, origin: Point | None = None
) -> Column:
    """The dot product of ``weights`` with the columns, or with their offsets from ``origin``."""
    terms = [
        f"`{name}` * {_double_literal(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    if origin is not None:
        terms.append(_double_literal(-np.dot(weights, origin)))
    return expr(" + ".join(terms))


def squared_distances(columns: Sequence[str], points: Sequence[Point]) -> Column:
    """An array with the squared distance from the columns to each of the points."""

    def squared_distance(point: Point) -> str:
        pairs = zip(columns, point, strict=True)
        return " + ".join(
            f"pow(`{name}` - {_double_literal(value)}, 2)" for name, value in pairs
        )

    return expr(
        f"CAST(array({', '.join(map(squared_distance, points))}) AS array<double>)"
    )


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
