"""Anomaly detection and clustering of airports by traffic profile.

The profile is ln(1 + x) of four counts: departures, arrivals, and the distinct airlines and
destinations of the departures.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, log1p

from routewarden.functions.predicates import sum_where
from routewarden.functions.vectors import projection
from routewarden.operators.clustering import k_means
from routewarden.operators.covariance import mean_and_covariance
from routewarden.operators.keys import count_by
from routewarden.operators.numbering import with_row_numbers
from routewarden.workspace import materialize, snapshot

COUNT_COLUMNS = ("departures", "arrivals", "airlines", "destinations")
PROFILE_COLUMNS = tuple(f"log_{name}" for name in COUNT_COLUMNS)

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47
# Added to the diagonal to keep the covariance matrix invertible even if profiles are identical.
_RIDGE = 1e-6


def build_traffic_profiles(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's ``COUNT_COLUMNS`` and ``PROFILE_COLUMNS``, zero if it has no routes."""
    # Unpivot each route into three rows so one shuffle covers both distinct counts and the arrivals.
    stacked = routes.selectExpr("""stack(3,
            source_airport_id, 0, airline_id,
            source_airport_id, 1, destination_airport_id,
            destination_airport_id, 2, NULL
        ) AS (airport_id, kind, other_id)""")
    is_airline, is_destination, is_arrival = (col("kind") == kind for kind in range(3))
    counts = (
        count_by(stacked, stacked.columns, "routes")
        .groupBy("airport_id")
        .agg(
            sum_where(is_airline, "routes").alias("departures"),
            sum_where(is_arrival, "routes").alias("arrivals"),
            count_if(is_airline & isnotnull("other_id")).alias("airlines"),
            count_if(is_destination & isnotnull("other_id")).alias("destinations"),
        )
    )
    return (
        airports.select("airport_id")
        .join(counts, "airport_id", "left")
        .fillna(0, COUNT_COLUMNS)
        .withColumns(
            {
                log_name: log1p(name)
                for log_name, name in zip(PROFILE_COLUMNS, COUNT_COLUMNS, strict=True)
            }
        )
    )


def compute_anomaly_scores(
    routes: DataFrame, airports: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each airport by its squared Mahalanobis distance from the mean profile."""
    profiles = materialize(build_traffic_profiles(routes, airports))
    mean, covariance = mean_and_covariance(profiles, PROFILE_COLUMNS)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(PROFILE_COLUMNS)))
    )
    score = sum(F.pow(projection(PROFILE_COLUMNS, row, mean), 2) for row in whitening)
    return profiles.select(
        "airport_id", "departures", "arrivals", score.alias("anomaly_score")
    ).withColumn("is_anomaly", col("anomaly_score") > threshold)


def assign_peer_groups(
    routes: DataFrame, airports: DataFrame, num_groups: int = 8
) -> DataFrame:
    """Return each airport's ``peer_group`` and its distance from that group's centroid.

    K-means is initialized from quantile buckets of departures, so the result is at least as good
    as that bucketing.
    """
    profiles = snapshot(build_traffic_profiles(routes, airports))
    ranked = with_row_numbers(profiles.rows, ["departures", "airport_id"], "place")
    bucket_means = ranked.groupBy(
        _quantile_bucket(profiles.row_count, num_groups).alias("band")
    ).avg(*PROFILE_COLUMNS)
    initial_centroids = [row[1:] for row in sorted(bucket_means.collect())]

    weighted_profiles = materialize(count_by(profiles.rows, PROFILE_COLUMNS, "weight"))
    clustering = k_means(
        weighted_profiles, PROFILE_COLUMNS, initial_centroids, num_groups
    )
    return clustering.assign(profiles.rows).select(
        "airport_id",
        col("cluster").alias("peer_group"),
        col("distance").alias("peer_distance"),
    )


def _quantile_bucket(row_count: int, num_buckets: int) -> Column:
    """Map the row number ``place`` to a zero-based quantile bucket.

    As with ``ntile``, the first buckets get one extra row if the split is uneven.
    """
    size, remainder = divmod(row_count, num_buckets)
    return expr(
        f"if(place <= {remainder * (size + 1)}, (place - 1) div {size + 1},"
        f" (place - 1 - {remainder}) div {max(size, 1)})"
    )
