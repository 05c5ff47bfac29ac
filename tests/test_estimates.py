"""Compare sketch-based estimates and samples with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from routewarden.plans import estimates
from routewarden.queries import audits
from routewarden.schemas import ROUTE_KEY
from routewarden.sources.parquet import ParquetFolder
from tests.rows import collect_multiset, get_final_plan, haversine_km, make_routes


@pytest.fixture(params=["data_dir", "hostile_dir"])
def data(request, spark) -> ParquetFolder:
    return ParquetFolder(spark, request.getfixturevalue(request.param))


def group_by_airline(data: ParquetFolder) -> dict:
    groups = defaultdict(list)
    for route in data.routes.select("route_id", *ROUTE_KEY).collect():
        groups[route.airline_id].append(route)
    return groups


def test_airline_reach_is_within_tolerance(spark, data):
    groups = group_by_airline(data)
    estimated = audits.approx_airline_reach(spark, data.path).collect()
    assert Counter(row.airline_id for row in estimated) == Counter(groups.keys())
    for row in estimated:
        pairs = {route[2:] for route in groups[row.airline_id]}
        airports = {airport for pair in pairs for airport in pair} - {None}
        assert row.route_count == len(groups[row.airline_id])
        assert row.approx_airports == pytest.approx(len(airports), rel=0.05)
        assert row.approx_pairs == pytest.approx(
            sum(None not in pair for pair in pairs), rel=0.05
        )


def test_airline_reach_handles_high_cardinality_and_null_airports(spark):
    large_df = (
        spark.range(300_000).selectExpr("1L", "id % 50000", "id div 7").toDF(*ROUTE_KEY)
    )
    routes = large_df.union(make_routes(spark, [(2, None, None)]).select(*ROUTE_KEY))
    large_reach, empty_reach = sorted(
        collect_multiset(estimates.estimate_airline_reach(routes))
    )
    assert large_reach == pytest.approx((1, 300_000, 50_000, 300_000), rel=0.05)
    assert empty_reach == (2, 1, 0, 0)


def test_busiest_airports_match_exact_counts(spark, data):
    counts = collect_multiset(data.routes.select("source_airport_id").dropna())
    assert set(collect_multiset(audits.approx_busiest_airports(spark, data.path))) == {
        (*airport, n, counts.total())
        for airport, n in counts.items()
        if 500 * n >= counts.total()
    }


def test_busiest_airports_uses_single_scan(spark, data):
    assert (
        get_final_plan(estimates.find_busiest_airports(data.routes)).count("FileScan")
        == 1
    )


def test_busiest_airports_includes_airport_at_frequency_threshold(spark):
    routes = spark.range(500_000).selectExpr(
        "if(id % 500 = 0, -1, id) AS source_airport_id"
    )
    assert collect_multiset(estimates.find_busiest_airports(routes)) == {
        (-1, 1000, 500_000): 1
    }


def test_distance_quantiles_are_within_rank_error(spark, data):
    airports = {
        row.airport_id: (row.country, (row.latitude, row.longitude))
        for row in data.airports.dropna(subset=["latitude", "longitude"]).collect()
        if abs(row.latitude) <= 90
        and abs(row.longitude) <= 180
        and (row.latitude or row.longitude)
    }
    distances = defaultdict(list)
    for source, destination in data.routes.select(*ROUTE_KEY[1:]).collect():
        if source in airports and destination in airports:
            country, source_coords = airports[source]
            distances[country].append(
                haversine_km(source_coords, airports[destination][1])
            )

    rows = audits.approx_distance_quantiles(spark, data.path).collect()
    assert Counter(row[:2] for row in rows) == {
        (c, p): 1 for c in distances for p in (50, 90, 99)
    }
    for country, percentile, route_count, approx_km in rows:
        exact = sorted(distances[country])
        min_rank = max(1, math.floor((percentile / 100 - 0.005) * len(exact)))
        max_rank = math.ceil((percentile / 100 + 0.005) * len(exact))
        assert route_count == len(exact)
        assert exact[min_rank - 1] - 1e-6 <= approx_km <= exact[max_rank - 1] + 1e-6


def test_review_sample_is_stratified_uniform_and_deterministic(spark, data):
    groups = {
        key: sorted(r.route_id for r in rows)
        for key, rows in group_by_airline(data).items()
    }
    sample_sizes = {airline: min(len(ids), 20) for airline, ids in groups.items()}
    sample = collect_multiset(audits.review_sample(spark, data.path))
    assert Counter(row[1:] for row in sample) == {
        (airline, len(groups[airline]) / size): size
        for airline, size in sample_sizes.items()
    }
    pct_ranks = [
        (groups[airline].index(route_id) + 0.5) / len(groups[airline])
        for route_id, airline, weight in sample
        if weight > 1
    ]
    assert abs(sum(pct_ranks) / len(pct_ranks) - 0.5) <= 1.5 / math.sqrt(len(pct_ranks))
    assert (
        collect_multiset(estimates.sample_routes_for_review(data.routes.repartition(5)))
        == sample
    )
    assert (
        collect_multiset(estimates.sample_routes_for_review(data.routes, seed=1))
        != sample
    )
