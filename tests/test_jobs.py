"""Tests for batch job output, failure handling and crash recovery."""

import gzip
import shutil
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import lit, raise_error

from routewarden import filesystem
from routewarden.jobs import cleanup, maintenance
from routewarden.jobs.findings import FindingsTracker
from routewarden.jobs.incremental import IncrementalSummary
from routewarden.jobs.report import run_report
from routewarden.jobs.validation import ValidationHistory, run_validation
from routewarden.plans import corrections
from routewarden.plans.summary import anomaly_summary
from routewarden.queries.scratch import copy_tables, create_scratch_database
from routewarden.schemas import (
    AIRPORT_PAIR,
    AIRPORTS,
    ANOMALY_TYPES,
    LINES_DDL,
    ROUTES,
    TABLES,
)
from routewarden.session import create_local_df
from routewarden.sources.base import JobFailed
from routewarden.sources.text import TextFiles
from tests.rows import (
    SMALL_CASE,
    SimulatedCrash,
    InMemoryTables,
    collect_multiset,
    make_lines,
    collect_dict,
    make_parents,
    make_records,
    make_routes,
    make_small_tables,
    values,
)

RUN_INSTANT = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
TOP_AIRLINES_DDL = "airline_id bigint, route_count bigint, airline_rank bigint"


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


@pytest.fixture
def history(spark, tmp_path):
    return ValidationHistory(spark, str(tmp_path / "history"))


@pytest.fixture
def until_done(monkeypatch):
    """Retry a job until it succeeds, simulating a crash after each rename that commits a batch."""
    original_rename = filesystem.rename

    def rename_and_crash(spark, path, new_path):
        original_rename(spark, path, new_path)
        if "/batch-" in new_path:
            raise SimulatedCrash

    def run_with_retries(job):
        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "rename", rename_and_crash)
            for retries in count():
                try:
                    return job(), retries
                except SimulatedCrash:
                    assert retries < 20

    return run_with_retries


def collect_anomaly_counts(df) -> list[int]:
    counts = collect_dict(df, "anomaly_type", "anomaly_count")
    return [counts[name] for name in ANOMALY_TYPES]


def without_table(tables: InMemoryTables, table_name: str) -> InMemoryTables:
    return InMemoryTables(
        {name: df for name, df in tables.frames.items() if name != table_name}
    )


def with_failing_routes(tables: InMemoryTables) -> InMemoryTables:
    failure = raise_error(lit("made-up failure")).cast("bigint")
    routes = tables.read(ROUTES).repartition(2).withColumn("source_airport_id", failure)
    return InMemoryTables({**tables.frames, "routes": routes})


def write_input_files(input_dir, *names: str) -> None:
    for name in names:
        (input_dir / f"{name}.dat").write_text("\n".join(SMALL_CASE[name]))


@pytest.fixture
def files(spark, tmp_path) -> TextFiles:
    return TextFiles(spark, {name: [f"{tmp_path}/{name}.*"] for name in SMALL_CASE})


class TestValidation:

    def test_csv_import_loads_each_row_exactly_once(self, history, tmp_path):
        for name, rows in [
            ("a", "x,1,t"),
            ("b", "x,1,t"),
            ("a", "x,1,t"),
            ("a", "x,1,t\ny,2,u"),
        ]:
            (tmp_path / f"{name}.csv").write_text(f"Type,Count,Time\n{rows}\n")
            history.import_csv(str(tmp_path / f"{name}.csv"))
        assert values(history.read(), "anomaly_type") == ["x", "x", "y"]


def test_incremental_summary_matches_full_recompute_across_batches_and_crashes(
    spark, tmp_path, until_done
):
    updates = [
        ([(1, 1, 2), (None, 2, 9), (1, 3, 1), (1, 3, 1)], [1, 2], []),
        (
            [(1, 1, 2), (None, 2, 9), (1, 3, 1), *((1, i, 1) for i in range(10, 20))],
            [2],
            [1],
        ),
        ([(1, 1, 2)] * 9, [9], []),
    ]
    keys, airport_ids, airline_ids = [], set(), set()
    state = IncrementalSummary(spark, str(tmp_path))
    for batch_id, (new_keys, *new_ids) in enumerate(updates):
        args = (
            make_routes(spark, new_keys),
            make_parents(spark, *new_ids),
            f"day-{batch_id}",
        )
        until_done(lambda args=args: state.add(*args))
        keys += new_keys
        airport_ids.update(new_ids[0])
        airline_ids.update(new_ids[1])
        expected_df = anomaly_summary(
            make_routes(spark, keys), make_parents(spark, airport_ids, airline_ids)
        )
        assert collect_multiset(state.read()) == collect_multiset(expected_df)


def test_findings_are_new_open_or_resolved_relative_to_previous_run(spark, tmp_path):
    tracker = FindingsTracker(spark, str(tmp_path))

    def record_run(run_name: str, keys: list, airline_ids: list) -> set:
        findings_df = tracker.record(
            make_routes(spark, keys), make_parents(spark, [1, 2], airline_ids), run_name
        )
        return set(
            collect_multiset(
                findings_df.drop("source_airport_id", "destination_airport_id")
            )
        )

    initial_findings = {("missing_airlines", 7, "new", 0, 1)}
    assert record_run("monday", [(7, 1, 2)], []) == initial_findings
    assert record_run("tuesday", [(7, 1, 2)] * 2, [7]) == {
        ("missing_airlines", 7, "resolved", 1, 0),
        ("duplicate_routes", 7, "new", 0, 2),
    }
    assert record_run("monday", [], []) == initial_findings
    assert record_run("friday", [(7, 1, 2)] * 3, [7]) == {
        ("duplicate_routes", 7, "open", 2, 3)
    }


class TestDuplicateAirports:
    """Airports 1, 2 and 3 match transitively at 890 m intervals; airport 4 is 1.1 km past 3."""

    @pytest.fixture
    def tables(self, spark) -> InMemoryTables:
        airports = [
            (1, "A", "10"),
            (2, "B", "10.008"),
            (3, "C", "10.016"),
            (4, "D", "10.026"),
        ]
        rows = [
            (key, code, Decimal(latitude), Decimal(5))
            for key, code, latitude in airports
        ]
        endpoints = [
            (None, 3, 4),
            (None, 1, 4),
            ("B", None, 1),
            (None, 9, 2),
            (None, None, 4),
        ]
        columns = "route_id airline_id source_airport source_airport_id destination_airport_id"
        return InMemoryTables(
            {
                "airports": make_records(
                    spark, AIRPORTS, "airport_id iata latitude longitude", rows
                ),
                "airlines": make_parents(spark, airline_ids=[7]).airlines,
                "routes": make_records(
                    spark,
                    ROUTES,
                    columns,
                    [(i, 7, *e) for i, e in enumerate(endpoints)],
                ),
            }
        )

    def test_interrupted_merge_does_not_orphan_routes(
        self, database, tables, monkeypatch
    ):
        copy_tables(tables, database, *TABLES)
        original_replace = database.replace

        def replace_and_crash(table, rows):
            original_replace(table, rows)
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(database, "replace", replace_and_crash)
            maintenance.merge_duplicate_airports(database)
        assert database.read(AIRPORTS).count() == 4
        merged_df = maintenance.merge_duplicate_airports(database)
        assert collect_multiset(merged_df, *AIRPORT_PAIR) == Counter(
            [(1, 4), (1, 4), (None, 1), (9, 1), (None, 4)]
        )
        assert values(database.read(AIRPORTS), "airport_id") == [1, 4]
        retired_df = database.retired_airports.read()
        assert collect_dict(retired_df, "iata", "survivor_id") == {"B": 1, "C": 1}

    def test_cleanup_records_every_route_outcome_and_is_idempotent(
        self, tables, tmp_path
    ):
        result = cleanup.run_cleanup(tables, str(tmp_path))
        outcomes = collect_multiset(
            result.outcomes, "route_id", "was_repaired", "was_redirected", "outcome"
        )
        assert sorted(outcomes) == [
            (0, False, True, "published"),
            (1, False, False, "duplicate"),
            (2, True, True, "published"),
            (3, False, True, "unknown_reference"),
            (4, False, False, "incomplete"),
        ]
        assert values(result.retired_airports, "airport_id") == [2, 3]
        rerun = cleanup.run_cleanup(result, str(tmp_path))
        assert all(
            collect_multiset(rerun.read(table)) == collect_multiset(result.read(table))
            for table in TABLES
        )

    def test_cleanup_does_not_publish_when_validation_fails(
        self, tables, tmp_path, monkeypatch
    ):
        def accept_all_routes(routes, parents):
            return routes.withColumn("reason", lit(None).cast("string"))

        monkeypatch.setattr(corrections, "with_quarantine_reason", accept_all_routes)
        with pytest.raises(JobFailed, match="duplicate_routes"):
            cleanup.run_cleanup(tables, str(tmp_path))
        assert not list(tmp_path.glob("v*"))


class TestMaintenance:
    def test_clean_routes_is_lossless_and_idempotent(self, spark, tmp_path):
        tables = make_small_tables(spark)
        clean_df, quarantined_df = maintenance.clean_routes(tables, str(tmp_path))
        assert values(clean_df, "route_id") == [1, 4, 5, 10]
        assert Counter(values(quarantined_df, "reason")) == {
            "duplicate": 2,
            "unknown_reference": 3,
            "incomplete": 4,
        }
        assert collect_multiset(clean_df) + collect_multiset(
            quarantined_df.drop("reason")
        ) == collect_multiset(tables.read(ROUTES))
        rerun = maintenance.clean_routes(
            InMemoryTables({**tables.frames, "routes": clean_df}), str(tmp_path)
        )
        assert (
            collect_multiset(rerun.accepted) == collect_multiset(clean_df)
            and rerun.rejected.isEmpty()
        )

    def test_only_unambiguous_repairs_are_stored(self, spark, tmp_path):
        airports = [(1, "AAA", "AAA"), (2, "BBB", None), (3, None, "bbb")]
        sources = [(1, None, " aaa"), (2, 9, "BBB"), (3, 9, None), (4, 2, "AAA")]
        columns = "route_id source_airport_id source_airport"
        tables = make_small_tables(spark)
        tables.frames["airports"] = make_records(
            spark, AIRPORTS, "airport_id iata icao", airports
        )
        tables.frames["routes"] = make_records(spark, ROUTES, columns, sources)
        repaired_df, outcomes = maintenance.repair_route_ids(tables, str(tmp_path))
        assert collect_multiset(repaired_df) == collect_multiset(
            make_records(spark, ROUTES, columns, [(1, 1, " aaa"), *sources[1:]])
        )
        outcomes = collect_dict(
            outcomes.filter("ref_kind = 'source_airport'"), "route_id", "outcome"
        )
        assert outcomes == {1: "repaired", 2: "ambiguous", 3: "unmatched"}

    def test_upsert_keeps_latest_exported_record(self, spark, database):
        existing = [(1, "Old"), (2, ""), (3, "Same"), (4, "Kept")]
        database.append(
            AIRPORTS,
            make_records(spark, AIRPORTS, "airport_id airport_name", existing),
            "a",
        )
        versions = [
            (RUN_INSTANT, "1,New"),
            *((None, t) for t in ("1,Undated", "2", "3,Same", "5")),
        ]
        rows = [(i, "file", i, *version) for i, version in enumerate(versions)]
        lines = create_local_df(spark, rows, LINES_DDL)
        merged_df = maintenance.upsert(database, AIRPORTS, lines)
        assert sorted(
            collect_multiset(merged_df, "airport_id", "airport_name", "merge_action")
        ) == [
            (1, "New", "updated"),
            (2, None, "updated"),
            (3, "Same", "unchanged"),
            (4, "Kept", "unchanged"),
            (5, None, "inserted"),
        ]
        assert collect_multiset(
            maintenance.upsert(database, AIRPORTS, lines), "merge_action"
        ) == {("unchanged",): 5}
        assert collect_multiset(database.read(AIRPORTS)) == collect_multiset(
            merged_df.drop("merge_action")
        )

    def test_merging_twice_inserts_each_new_key_once(self, spark, database):
        copy_tables(make_small_tables(spark), database, ROUTES)
        lines = make_lines(
            spark, [",,,2,,3", "first,5,,,,", "second,5,,,,", ",10,,2,,4"]
        )
        inserted_df = maintenance.merge_routes(database, lines)
        assert sorted(
            collect_multiset(inserted_df, "line_id", "route_id", "airline")
        ) == [
            (2, 15, "first"),
            (4, 17, None),
        ]
        assert maintenance.merge_routes(database, lines).isEmpty()
        assert database.read(ROUTES).count() == 15
