"""Check fitted models against NumPy and brute-force baselines, and verify features and labels."""

import random
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from routewarden.learning import route_errors, traffic
from routewarden.plans.references import read_stored_parents
from routewarden.schemas import REVIEWS_DDL, ROUTE_KEY, ROUTES
from routewarden.session import create_local_df
from routewarden.sources.parquet import ParquetFolder
from tests.rows import (
    collect_multiset,
    make_parents,
    make_routes,
    make_small_tables,
    values,
)


@pytest.fixture(params=["data_dir", "hostile_dir"])
def data(request, spark) -> ParquetFolder:
    return ParquetFolder(spark, request.getfixturevalue(request.param))


def compute_expected_profiles(routes, airports) -> np.ndarray:
    """Return the expected log-scaled traffic profiles, ordered by airport ID."""
    departures = defaultdict(list)
    arrival_counts = defaultdict(int)
    for airline, source, destination in routes.select(*ROUTE_KEY).collect():
        departures[source].append((airline, destination))
        arrival_counts[destination] += 1

    def count_traffic(airport_id: int) -> list[int]:
        distinct_counts = [
            len({route[i] for route in departures[airport_id]} - {None}) for i in (0, 1)
        ]
        return [
            len(departures[airport_id]),
            arrival_counts[airport_id],
            *distinct_counts,
        ]

    return np.log1p(
        [count_traffic(airport_id) for airport_id in values(airports, "airport_id")]
    )


def assert_valid_peer_groups(routes, airports) -> None:
    profiles = compute_expected_profiles(routes, airports)
    rows = sorted(traffic.assign_peer_groups(routes, airports).collect())
    groups = np.array([row.peer_group for row in rows])
    distinct_count = len(np.unique(profiles, axis=0))
    assert set(groups) == set(range(min(8, distinct_count)))
    assert len(np.unique(np.column_stack([profiles, groups]), axis=0)) == distinct_count

    centroids = np.array(
        [profiles[groups == group].mean(axis=0) for group in sorted(set(groups))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), groups]
    assert [row.peer_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    buckets = np.array_split(
        profiles[np.argsort(profiles[:, 0], kind="stable")], min(8, len(rows))
    )
    assert (
        np.sum(assigned_distances**2)
        <= sum(np.sum((bucket - bucket.mean(axis=0)) ** 2) for bucket in buckets) + 1e-9
    )


def compute_roc_auc(rows) -> float:
    positive_scores, negative_scores = (
        [row.error_score for row in rows if row.verdict is v] for v in (True, False)
    )
    return float(
        np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2
    )


def create_reviews_df(spark, verdicts):
    """Build a reviews DataFrame from (route ID, day of January 2023, verdict) tuples."""
    rows = [
        (review_id, route_id, datetime(2023, 1, day, tzinfo=UTC), verdict)
        for review_id, (route_id, day, verdict) in enumerate(verdicts)
    ]
    return create_local_df(spark, rows, REVIEWS_DDL)


def test_anomaly_scores_match_squared_mahalanobis_distance(data):
    profiles = compute_expected_profiles(data.routes, data.airports)
    centered = profiles - profiles.mean(axis=0)
    inverse_covariance = np.linalg.inv(np.cov(profiles.T, bias=True) + 1e-6 * np.eye(4))
    expected = np.einsum("ij,jk,ik->i", centered, inverse_covariance, centered)
    rows = sorted(traffic.compute_anomaly_scores(data.routes, data.airports).collect())
    assert [row.anomaly_score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert [row.is_anomaly for row in rows] == list(expected > 18.47)
    assert np.allclose(np.log1p([row[1:3] for row in rows]), profiles[:, :2])


def test_peer_groups(data):
    assert_valid_peer_groups(data.routes, data.airports)


@pytest.mark.parametrize(
    ("airports", "busy"), [(3, 2), (200, 0), (200, 4), (200, 7), (200, 12)]
)
def test_peer_groups_when_most_profiles_are_equal(spark, airports, busy):
    keys = [(1, source, None) for source in range(busy) for _ in range(source + 1)]
    assert_valid_peer_groups(
        make_routes(spark, keys), make_parents(spark, range(airports)).airports
    )


class TestErrorScores:
    def test_features_flag_expected_routes(self, spark):
        tables = make_small_tables(spark)
        rows = route_errors.build_features(
            tables.read(ROUTES), read_stored_parents(tables)
        ).collect()
        expected = {
            "incomplete": [8, 9, 12, 13],
            "unknown_source": [6],
            "repeated": [1, 2, 3, 12, 13],
            "later_copy": [2, 3, 13],
            "self_loop": [10],
            "no_return": [5, 6, 7, 11],
        }
        assert {
            feature: sorted(r.route_id for r in rows if r[feature])
            for feature in expected
        } == expected

    def test_uses_latest_non_null_verdict(self, spark):
        reviews = [(1, 2, True), (1, 1, False), (1, 3, None)]
        reviews += [(2, 1, True), (2, 1, False), (3, 1, None)]
        assert set(
            collect_multiset(
                route_errors.get_latest_verdicts(create_reviews_df(spark, reviews))
            )
        ) == {(1, True), (2, False)}
