"""Test the data quality checks and reports against manually computed results."""

import re
from datetime import UTC, datetime

import pytest

from routewarden.plans import audits, breakdown, history, integrity, summary, volume
from routewarden.plans.references import Parents, read_stored_parents
from routewarden.queries import integrity as integrity_queries
from routewarden.queries import reporting
from routewarden.schemas import (
    AIRLINE,
    AIRLINES,
    AIRPORTS,
    ANOMALY_TYPES,
    DESTINATION,
    HISTORY_DDL,
    ROUTE_KEY,
    ROUTES,
    SOURCE,
    SUMMARY_DDL,
)
from routewarden.session import create_local_df
from routewarden.sources.parquet import ParquetFolder
from tests.rows import (
    collect_multiset,
    get_final_plan,
    collect_dict,
    make_parents,
    make_records,
    make_routes,
    settings,
    make_small_tables,
    values,
)


@pytest.fixture
def routes(spark):
    return make_small_tables(spark).read(ROUTES)


@pytest.fixture
def parents(spark):
    return read_stored_parents(make_small_tables(spark))


@pytest.mark.parametrize(
    ("link", "expected"),
    [(SOURCE, [6, 8]), (DESTINATION, [7, 9]), (AIRLINE, [11, 12, 13])],
)
def test_null_and_unknown_ids_are_missing_references(routes, parents, link, expected):
    missing_df = integrity.find_missing_references(
        routes, parents.of(link.parent), link
    )
    assert missing_df.columns == ROUTES.columns
    assert values(missing_df, "route_id") == expected


def test_only_null_ids_are_incomplete_and_only_unknown_ids_violate_foreign_keys(
    routes, parents
):
    assert values(integrity.incomplete_routes(routes), "route_id") == [8, 9, 12, 13]
    fk_flags_df = integrity.with_foreign_key_flags(routes, parents)
    assert values(fk_flags_df.filter("NOT accepted"), "route_id") == [6, 7, 11]


def test_finds_duplicates(routes):
    assert set(collect_multiset(integrity.duplicate_routes(routes))) == {
        (10, 1, 2, 3),
        (None, 2, 3, 2),
    }
    assert set(
        collect_multiset(integrity.duplicate_routes(routes, drop_null_keys=True))
    ) == {(10, 1, 2, 3)}
    assert set(collect_multiset(integrity.find_duplicate_airport_pairs(routes))) == {
        (1, 2, 4, 2),
        (2, 3, 2, 1),
    }
    assert set(collect_multiset(integrity.find_duplicate_route_conflicts(routes))) == {
        (10, 1, 2, 3, 3, 1)
    }


def test_worklist_counts_self_loop_once_but_uses_both_codes_for_mode(spark, parents):
    columns = (
        "source_airport_id source_airport destination_airport_id destination_airport"
    )
    routes = make_records(
        spark, ROUTES, columns, [(9, " b", 9, "B "), (9, "A", 8, " ")]
    )
    assert set(
        collect_multiset(integrity.build_missing_reference_worklist(routes, parents))
    ) == {
        ("airports", 9, 2, "B"),
        ("airports", 8, 1, None),
    }


def test_airline_ranks_under_both_ranking_rules(routes):
    ranks = collect_dict(volume.airline_rank(routes), "airline_id", "airline_rank")
    assert ranks == {10: 1, 20: 2, 30: 2, None: 4, 77: 5}
    ranks = collect_dict(
        volume.get_top_delivered_airlines(routes), "airline_id", "airline_rank"
    )
    assert ranks == {"10": 1, "20": 2, "30": 2, "77": 3}


@pytest.mark.parametrize(
    ("drop_null_keys", "counts"),
    [(False, [2, 2, 3, 2, 4, 0]), (True, [2, 2, 3, 1, 4, 0])],
)
def test_summary_with_and_without_null_keys(routes, parents, drop_null_keys, counts):
    rows = summary.anomaly_summary(routes, parents, drop_null_keys).collect()
    assert list(map(tuple, rows)) == list(zip(ANOMALY_TYPES, counts, strict=True))


def test_breakdown_totals_match_summary(routes, parents):
    scorecard = breakdown.build_airline_scorecard(routes, parents)
    assert tuple(scorecard.groupBy().sum(*scorecard.columns[3:8]).first()) == (
        13,
        2,
        2,
        4,
        2,
    )
    assert collect_dict(scorecard, "airline_id", "clean_share") == pytest.approx(
        {10: 1 / 4, 20: 1 / 3, 30: 1 / 3, 77: 0, None: 0}
    )
    rollup = breakdown.build_country_rollup(routes, parents)
    assert set(
        collect_multiset(rollup.groupBy("row_level").sum(*rollup.columns[3:]))
    ) == {(level, 13, 2, 3, 2) for level in ("airport", "country", "total")}


def test_finds_one_way_routes(spark):
    keys = [
        (1, 1, 2),
        (1, 2, 1),
        (2, 1, 2),
        (1, 3, 3),
        (1, 4, 5),
        (1, 4, 5),
        (None, 5, 4),
    ]
    keys += [(1, 6, 7), (1, 8, None)]
    assert set(
        collect_multiset(audits.find_one_way_routes(make_routes(spark, keys)))
    ) == {
        (2, 1, 2, 1, True),
        (1, 4, 5, 2, True),
        (1, 6, 7, 1, False),
    }


def test_only_ascii_letters_and_spaces_are_normalised_in_codes(spark):
    codes = ["ss", " SS ", "ß", "ſs", "\tSS", "é", "É", "", " "]
    airports = make_records(spark, AIRPORTS, "airport_id iata", enumerate(codes))
    airlines = make_records(spark, AIRLINES, "airline_id iata", [(1, "SS")])
    shared_codes_df = audits.find_shared_codes(Parents(airports, airlines))
    assert set(collect_multiset(shared_codes_df)) == {
        ("airports", "iata", "SS", 2, 0, 1)
    }


def test_run_timestamp_is_local_and_run_id_is_utc(spark):
    summary_df = create_local_df(spark, [("duplicate_routes", 1)], SUMMARY_DDL)
    run_df = history.with_run_metadata(
        summary_df, datetime(2024, 7, 1, 23, 4, 5, tzinfo=UTC), "Europe/Berlin"
    )
    assert run_df.first()[2:] == ("2024-07-02 01:04:05", "20240701T230405Z")
    with pytest.raises(ValueError):
        history.with_run_metadata(summary_df, datetime(2024, 7, 1))


def test_latest_summary_does_not_fill_missing_types_or_deduplicate(spark):
    rows = [("a", 1, "2023", "z"), ("b", 2, "2023", "z"), *[("a", 3, "2024", None)] * 2]
    assert collect_multiset(
        history.get_latest_summary(create_local_df(spark, rows, HISTORY_DDL))
    ) == {("a", 3): 2}


def test_trend_is_independent_of_block_size(spark, data_dir):
    runs = ParquetFolder(spark, data_dir).history
    assert collect_multiset(
        history.compute_trend(runs, block_size=7)
    ) == collect_multiset(history.compute_trend(runs, block_size=10**6))


def test_summary_reads_only_id_columns_and_shuffles_on_route_key_once(spark, data_dir):
    plan = get_final_plan(reporting.anomaly_summary(spark, data_dir))
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == {"airport_id", *ROUTE_KEY}
    assert (
        len(re.findall(r"hashpartitioning\(airline_id\S* source_airport_id", plan)) == 1
    )


def test_routes_are_not_shuffled_for_large_parent_with_few_missing_ids(spark, routes):
    parents = make_parents(spark, range(-20_000, 5), range(-20_000, 41))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        missing_df = integrity.find_missing_references(routes, parents.airports, SOURCE)
        fk_flags_df = integrity.with_foreign_key_flags(routes, parents)
        assert "hashpartitioning" not in get_final_plan(missing_df) + get_final_plan(
            fk_flags_df
        )
        anomaly_flags_df = integrity.with_anomaly_flags(routes, parents)
    assert values(missing_df, "route_id") == [6, 8]
    assert values(fk_flags_df.filter("NOT accepted"), "route_id") == [6, 7, 11]
    assert values(anomaly_flags_df.filter("missing_airline"), "route_id") == [
        11,
        12,
        13,
    ]


def test_null_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_final_plan(integrity_queries.incomplete_routes(spark, data_dir))
    assert "PushedFilters: [Or(Or(IsNull(airline_id),IsNull(source_airport_id))" in plan
