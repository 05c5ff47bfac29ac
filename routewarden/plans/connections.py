"""Group routes with their return routes.

A *connection* is an airline and two airport IDs in ascending order, so a route and its return share
the same key. Aggregating by this key avoids a self-join of the routes table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, struct, when

from routewarden.schemas import AIRPORT_PAIR

CONNECTION_KEY = ("airline_id", "lower_end", "upper_end")


def with_connection_key(routes: DataFrame) -> DataFrame:
    """Add the sorted airport IDs as ``lower_end`` and ``upper_end``, with nulls first.

    ``upward`` is true when the route departs from ``lower_end``.
    """
    source, destination = map(col, AIRPORT_PAIR)
    is_ascending = coalesce(source <= destination, source.isNull())
    return routes.withColumns(
        {
            "upward": is_ascending,
            "lower_end": when(is_ascending, source).otherwise(destination),
            "upper_end": when(is_ascending, destination).otherwise(source),
        }
    )


def count_routes_by_direction(routes: DataFrame) -> DataFrame:
    """Aggregate each connection's routes by direction.

    The ``up`` and ``down`` structs each hold the route ``count`` and lowest route ID (``first``).
    """

    def aggregate_direction(in_direction: Column) -> Column:
        first_route_id = F.min(when(in_direction, col("route_id")))
        return struct(
            count_if(in_direction).alias("count"), first_route_id.alias("first")
        )

    grouped = with_connection_key(routes).groupBy(*CONNECTION_KEY)
    return grouped.agg(
        aggregate_direction(col("upward")).alias("up"),
        aggregate_direction(~col("upward")).alias("down"),
    )


def is_one_way() -> Column:
    """Return a predicate for one-way connections in the output of `count_routes_by_direction`.

    It matches when no ID is null, the airports differ, and only one direction has routes.
    """
    return expr(
        "airline_id IS NOT NULL AND lower_end < upper_end AND least(up.count, down.count) = 0"
    )
