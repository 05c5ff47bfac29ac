"""Weighted k-means with caller-supplied initial centres.

MLlib's k-means does not accept initial centres and may return empty clusters. This implementation
never increases the initial cost and leaves no cluster empty. Each iteration is a single
aggregation that returns at most k^2 rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_min, expr, get, sqrt

from routewarden.functions.vectors import Point, squared_distances


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: the ``centres`` used to assign points, and the cluster ``means``."""

    columns: Sequence[str]
    centres: Sequence[Point]
    means: Sequence[Point]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's zero-based ``cluster`` and its ``distance`` from the cluster mean."""
        distance = sqrt(get(squared_distances(self.columns, self.means), "cluster"))
        return (
            points.withColumn(
                "distances", squared_distances(self.columns, self.centres)
            )
            .select(
                *points.columns, _nearest_centre_index("distances").alias("cluster")
            )
            .withColumn("distance", distance)
        )


def k_means(
    points: DataFrame,
    columns: Sequence[str],
    initial_centres: Sequence[Point],
    num_clusters: int,
    tolerance: float = 0.02,
) -> Clustering:
    """Cluster distinct ``points``, weighted by their ``weight`` column.

    Converges when no cluster is empty (or each point has its own) and the fraction of the total
    weight that would be reassigned to another cluster is at most ``tolerance``.
    """
    prev_centres, centres = [], list(initial_centres)
    while centres:
        reassignments = _aggregate_reassignments(points, columns, prev_centres, centres)
        reassigned_weight = sum(
            row.weight for row in reassignments if row.before != row.cluster
        )
        if prev_centres and reassigned_weight <= tolerance * sum(
            row.weight for row in reassignments
        ):
            return Clustering(columns, prev_centres, centres)
        means = _compute_cluster_means(reassignments, columns)
        num_missing = min(num_clusters, sum(row.points for row in reassignments)) - len(
            means
        )
        prev_centres = centres if len(means) == len(centres) and not num_missing else []
        centres = means + (
            _find_farthest_points(points, columns, means, num_missing)
            if num_missing
            else []
        )
    return Clustering(columns, [], [])


def _nearest_centre_index(distances_col: str) -> Column:
    return expr(f"int(array_position({distances_col}, array_min({distances_col})) - 1)")


def _aggregate_reassignments(
    points: DataFrame,
    columns: Sequence[str],
    prev_centres: Sequence[Point],
    centres: Sequence[Point],
) -> list[Row]:
    """Collect the count, weight and weighted sums for each (previous, current) cluster pair."""
    prev_distances, distances = (
        squared_distances(columns, c) for c in (prev_centres, centres)
    )
    weighted_sums = [f"sum(`{name}` * weight) AS `{name}`" for name in columns]
    return (
        points.withColumns({"earlier": prev_distances, "present": distances})
        .groupBy(
            _nearest_centre_index("earlier").alias("before"),
            _nearest_centre_index("present").alias("cluster"),
        )
        .agg(
            *map(expr, ["count(*) AS points", "sum(weight) AS weight", *weighted_sums])
        )
        .collect()
    )


def _compute_cluster_means(
    reassignments: list[Row], columns: Sequence[str]
) -> list[Point]:
    """Return the weighted mean of each non-empty cluster, ordered by cluster index."""
    means = []
    for cluster in sorted({row.cluster for row in reassignments}):
        cluster_rows = [row for row in reassignments if row.cluster == cluster]
        weighted_sums = np.sum(
            [[row[name] for name in columns] for row in cluster_rows], axis=0
        )
        means.append(weighted_sums / sum(row.weight for row in cluster_rows))
    return means


def _find_farthest_points(
    points: DataFrame, columns: Sequence[str], means: Sequence[Point], num_points: int
) -> list[Point]:
    """Return the points farthest from their nearest mean, to seed new clusters."""
    distance = array_min(squared_distances(columns, means))
    return points.orderBy(distance.desc(), *columns).select(*columns).take(num_points)
