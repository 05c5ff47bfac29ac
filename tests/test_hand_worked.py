"""Boundary tests for audits and reports, using small handwritten datasets."""

import math
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from routewarden.learning.route_errors import compute_check_precision
from routewarden.plans import audits, geography, history, summary, volume
from routewarden.plans.references import Parents, read_stored_parents
from routewarden.schemas import (
    AIRLINES,
    AIRPORTS,
    ANOMALY_TYPES,
    HISTORY_DDL,
    REVIEWS_DDL,
    ROUTES,
    SUMMARY_DDL,
)
from routewarden.session import create_local_df
from tests.rows import (
    collect_multiset,
    collect_dict,
    make_parents,
    make_records,
    make_routes,
    make_small_tables,
)


def make_geolocated_airports(spark, rows):
    """Build an airports DataFrame from (ID, latitude, longitude, UTC offset) tuples."""
    decimal_rows = [
        (key, *(None if v is None else Decimal(str(v)) for v in rest))
        for key, *rest in rows
    ]
    return make_records(
        spark, AIRPORTS, "airport_id latitude longitude timezone", decimal_rows
    )


def test_flags_invalid_coordinates_and_utc_offsets(spark):
    rows = [
        (1, 90, 180, 14),
        (2, -90, -180, -12),
        (3, 0, 1, None),
        (4, 0, 0, 0),
        (5, None, 181, 0),
    ]
    rows += [(6, 90.000001, -180.000001, 14.1), (7, 1, 1, -12.1)]
    invalid_df = audits.find_invalid_airports(
        make_geolocated_airports(spark, rows).fillna("Name", "airport_name")
    )
    assert collect_multiset(invalid_df) == Counter(
        [
            (4, "zero_position"),
            (5, "missing_position"),
            (5, "bad_longitude"),
            (7, "bad_timezone"),
        ]
        + [(6, "bad_latitude"), (6, "bad_longitude"), (6, "bad_timezone")]
    )


def test_flags_invalid_names_and_codes(spark):
    rows = [(1, "A", "AB1", "ABC1"), (2, "\t", None, None), (3, "  ", "abc", "ABC")]
    rows += [(4, None, "AB", "ABCD")]
    airports = make_records(spark, AIRPORTS, "airport_id airport_name iata icao", rows)
    invalid_df = audits.find_invalid_airports(airports)
    assert collect_multiset(
        invalid_df.filter("problem <> 'missing_position'")
    ) == Counter(
        [(3, "missing_name"), (3, "bad_iata"), (3, "bad_icao")]
        + [(4, "missing_name"), (4, "bad_iata")]
    )


def test_flags_mismatch_when_parent_codes_differ_or_are_missing(spark):
    airports = make_records(
        spark, AIRPORTS, "airport_id iata icao", [(1, "aaa", "AAAA"), (2, "", None)]
    )
    sources = [
        (1, " AAA"),
        (1, "aaaa"),
        (1, None),
        (1, " "),
        (1, "bbb"),
        (2, "BBB"),
        (9, "BBB"),
    ]
    rows = [(route_id, *source) for route_id, source in enumerate(sources)]
    routes = make_records(
        spark, ROUTES, "route_id source_airport_id source_airport", rows
    )
    mismatches_df = audits.find_code_id_mismatches(
        routes, Parents(airports, make_parents(spark).airlines)
    )
    assert collect_multiset(mismatches_df) == {
        (4, "source_airport", 1, "BBB", "AAA", "AAAA"): 1,
        (5, "source_airport", 2, "BBB", None, None): 1,
    }


def test_unused_references_check_both_endpoints_and_separate_id_types(spark):
    routes = make_routes(spark, [(3, 1, None), (None, 9, 2)])
    unused_df = audits.find_unused_references(
        routes, make_parents(spark, [1, 2, 3], [1, 3])
    )
    assert set(collect_multiset(unused_df, "parent_table", "parent_id")) == {
        ("airports", 3),
        ("airlines", 1),
    }


def test_inactive_airlines_count_all_routes_and_distinct_airports(spark):
    flags = [(1, "N"), (2, "n"), (3, "Y"), (4, None), (5, "N")]
    keys = [(1, 7, 8), (1, 7, 8), (1, 8, 8), (2, None, None), (3, 7, 8), (4, 7, 8)]
    airlines = make_records(spark, AIRLINES, "airline_id active", flags)
    inactive_df = audits.find_inactive_airlines_with_routes(
        make_routes(spark, keys), airlines
    )
    assert set(collect_multiset(inactive_df.drop("airline_name"))) == {
        (1, 3, 2),
        (2, 1, 0),
    }


def test_profile_distinguishes_null_from_blank_and_counts_code_points(spark):
    names = [None, "", "  ", "\t", "a", "A", "a", "😀😀😀"]
    airlines = make_records(
        spark, AIRLINES, "airline_id airline_name", enumerate(names)
    )
    profile = {
        row[1]: row[2:]
        for row in collect_multiset(audits.profile_columns(airlines, AIRLINES))
    }
    assert profile["airline_name"] == (8, 1, 6, 2, 3)
    assert profile["airline_id"] == (8, 0, 8, None, None)
    assert profile["country"] == (8, 8, 0, 0, None)


def test_distance_at_exactly_two_stddevs_is_not_an_outlier(spark):
    airports = make_geolocated_airports(
        spark, [(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 31, 0), (4, 0, 0, 0)]
    )
    flights = [(2, "A B")] * 4 + [
        (2, "b"),
        (3, " A  B B"),
        (4, "B"),
        (3, "C"),
        (3, None),
    ]
    rows = [(route_id, 1, *flight) for route_id, flight in enumerate(flights)]
    columns = "route_id source_airport_id destination_airport_id equipment"
    routes = make_records(spark, ROUTES, columns, rows)
    (outlier,) = geography.find_distance_outliers(routes, airports).collect()
    km_per_degree = math.radians(6371)
    assert (outlier.route_id, outlier.aircraft_type) == (5, "B")
    assert (outlier.distance_km, outlier.avg_km) == pytest.approx(
        (30 * km_per_degree, 35 / 6 * km_per_degree)
    )


def test_flags_misplaced_airports_when_utc_offset_error_exceeds_threshold(spark):
    rows = [
        (1, 10, 52.5, 0),
        (2, 10, 52.6, 0),
        (3, 60, 90, 0),
        (4, 10, -179, 12),
        (5, 120, 10, 8),
    ]
    rows += [(6, 0, 0, 9), (7, 10, 90, None), (8, 10, 90, 99)]
    misplaced_df = geography.find_misplaced_airports(
        make_geolocated_airports(spark, rows)
    )
    assert collect_dict(misplaced_df, "airport_id", "looks_swapped") == {
        2: True,
        3: False,
        5: True,
    }
    assert collect_dict(misplaced_df, "airport_id", "hours_off")[3] == 6


def test_top_airlines_by_country_breaks_ties_by_lowest_id(spark):
    airports = make_records(
        spark, AIRPORTS, "airport_id country", [(1, "X"), (2, "X"), (3, None)]
    )
    departures = [(9, 1), (9, 2), (None, 1), (6, 1), (5, 2), (7, 1), (None, 3), (5, 99)]
    routes = make_routes(spark, [(*departure, None) for departure in departures])
    assert collect_multiset(
        volume.get_top_airlines_by_country(routes, airports, size=3)
    ) == Counter([("X", 9, 2, 1), ("X", 5, 1, 2), ("X", 6, 1, 2), (None, None, 1, 1)])


def test_chart_series_orders_bars_in_both_charts(spark):
    summary_df = create_local_df(spark, [("b", 2), ("c", 0), ("a", 2)], SUMMARY_DDL)
    top_airlines_df = volume.top_airlines(
        make_routes(spark, [(key, 1, 1) for key in (10, None, 9, 77, 77)])
    )
    assert sorted(
        collect_multiset(summary.build_chart_series(summary_df, top_airlines_df))
    ) == [
        *[("anomaly_summary", *bar) for bar in [(1, "c", 0), (2, "a", 2), (3, "b", 2)]],
        *[("top_airlines", *bar) for bar in [(1, "77", 2), (2, "9", 1), (3, "10", 1)]],
        ("top_airlines", 4, None, 1),
    ]


def test_suspect_runs_report_most_severe_problem(spark):
    full_run = [(name, 1) for name in ANOMALY_TYPES]
    runs = {"sound": full_run, "twice": full_run * 2, "short": full_run[1:] * 2}
    runs["at odds"] = [full_run[0], (ANOMALY_TYPES[0], 2)]
    rows = [(*entry, run, None) for run, entries in runs.items() for entry in entries]
    assert set(
        collect_multiset(
            history.find_suspect_runs(create_local_df(spark, rows, HISTORY_DDL))
        )
    ) == {
        ("twice", "repeated", 12, 0),
        ("short", "partial", 10, 1),
        ("at odds", "conflicting", 2, 5),
    }


def test_precision_and_recall_ignore_null_verdicts(spark):
    tables = make_small_tables(spark)
    reviewed_at = datetime(2023, 1, 1, tzinfo=UTC)
    verdicts = [
        (6, True),
        (8, False),
        (1, False),
        (1, True),
        (4, True),
        (11, None),
        (99, True),
    ]
    rows = [
        (review_id, route_id, reviewed_at, verdict)
        for review_id, (route_id, verdict) in enumerate(verdicts)
    ]
    reviews = create_local_df(spark, rows, REVIEWS_DDL)
    metrics_df = compute_check_precision(
        tables.read(ROUTES), read_stored_parents(tables), reviews
    )
    metrics_by_check = {row[0]: row[1:] for row in collect_multiset(metrics_df)}
    assert metrics_by_check["missing_source"] == (2, 1, 0.5, 1 / 3)
    assert metrics_by_check["is_duplicate"] == (1, 1, 1, 1 / 3)
    assert metrics_by_check["missing_airline"] == (0, 0, None, 0)
