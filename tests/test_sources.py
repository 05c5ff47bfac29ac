"""Tests for the text file, folder, catalog and JDBC sources. All corrupt files are synthetic."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from routewarden import workspace
from routewarden.queries.catalog import all_queries
from routewarden.queries.scratch import get_empty_jdbc_database, create_scratch_database
from routewarden.schemas import AIRLINES, AIRPORTS, ROUTES
from routewarden.session import create_local_df
from routewarden.sources import text as text_source
from routewarden.sources.base import DATA_ERRORS
from routewarden.sources.database import Database
from routewarden.sources.folders import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    live_segments,
)
from routewarden.sources.text import TextFiles
from routewarden.workspace import SHARED_FOLDER_SETTING, snapshot
from tests.rows import (
    collect_multiset,
    make_parents,
    make_records,
    make_routes,
    settings,
    values,
)

EDGE_CASE_STRINGS = [
    *[
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "\\N",
        "NA",
        "NULL",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "ends\r",
        "#hash",
        "\ttab",
        "😀é",
        " ",
    ],
    *["\ufeffmark", "nul\0byte", "x" * 50_000],
]


def create_ids_df(spark, *ids):
    return create_local_df(spark, zip(ids), "id bigint")


def create_failing_df(spark):
    return spark.range(8).select(
        raise_error(lit("made-up failure")).cast("bigint").alias("id")
    )


class TestTextFiles:
    def test_lines_are_numbered_across_files_and_splits(
        self, spark, tmp_path, no_broadcast
    ):
        line_counts = {"a.dat": 3000, "b c+é.csv": 1, "d.dat.gz": 500}
        for name, count in line_counts.items():
            text = "".join(
                f"{name} {line_no}\n" for line_no in range(1, count + 1)
            ).encode()
            (tmp_path / name).write_bytes(
                gzip.compress(text) if name.endswith("gz") else text
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
            lines = TextFiles(spark, {"routes": [str(tmp_path)]}).lines(ROUTES)
        positions = [
            (name, line_no)
            for name, count in line_counts.items()
            for line_no in range(1, count + 1)
        ]
        assert sorted(collect_multiset(lines.drop("exported_at"))) == [
            (line_id, name, line_no, f"{name} {line_no}")
            for line_id, (name, line_no) in enumerate(positions, 1)
        ]

    def test_lines_are_split_only_on_line_feed(self, spark, tmp_path):
        (tmp_path / "a.dat").write_bytes(b"a\r\n\nb\rc")
        lines = TextFiles(spark, {"routes": [f"{tmp_path}/*.dat"]}).lines(ROUTES)
        assert sorted(collect_multiset(lines, "line_no", "raw_line")) == [
            (1, "a\r"),
            (2, ""),
            (3, "b\rc"),
        ]

    def test_unreadable_files_are_skipped_entirely_only_when_requested(
        self, spark, tmp_path
    ):
        (tmp_path / "good.dat").write_text("good\n")
        compressed = gzip.compress("".join(f"{i}\n" for i in range(200_000)).encode())
        (tmp_path / "cut off.dat.gz").write_bytes(compressed[: len(compressed) // 2])
        files = TextFiles(
            spark, {"routes": [str(tmp_path), str(tmp_path / "absent.dat")]}
        )
        skipped = []
        assert values(files.lines(ROUTES, skipped), "raw_line") == ["good"]
        assert (
            len(skipped) == 2
            and "absent.dat" in skipped[0]
            and "off.dat.gz" in skipped[1]
        )
        with pytest.raises(DATA_ERRORS):
            files.lines(ROUTES)

    def test_corrupt_files_are_skipped_in_constant_passes_without_materializing_lines(
        self, spark, tmp_path, monkeypatch
    ):
        (tmp_path / "good.dat.gz").write_bytes(gzip.compress(b"good\n"))
        for number in range(4):
            (tmp_path / f"bad {number}.dat.gz").write_text("not gzip")
        materialized = []
        skipped = []
        original = text_source.materialize
        monkeypatch.setattr(
            text_source,
            "materialize",
            lambda df: materialized.append(df) or original(df),
        )
        lines = TextFiles(spark, {"routes": [str(tmp_path)]}).lines(ROUTES, skipped)
        assert values(lines, "raw_line") == ["good"] and len(skipped) == 4
        assert ["value" in df.columns for df in materialized] == [False, False]


class TestFolders:
    def test_batch_append_is_idempotent_and_atomic(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
        assert table.read().isEmpty()
        batch_name = "2024/01/02 03:04 [a*]"
        with pytest.raises(DATA_ERRORS):
            table.append(create_failing_df(spark), batch_name)
        table.append(create_ids_df(spark, 1), batch_name)
        table.append(create_ids_df(spark, 2), batch_name)
        table.append(create_ids_df(spark, 3), "next")
        assert values(table.read(), "id") == [1, 3]
        assert values(table.read(batch_name), "id") == [1]
        assert table.batches() == [batch_name, "next"]

    def test_replace_is_atomic_and_retains_versions_from_earlier_runs(
        self, spark, tmp_path
    ):
        VersionedTable(spark, str(tmp_path), "id bigint").replace(
            create_ids_df(spark, 0)
        )
        table = VersionedTable(spark, str(tmp_path), "id bigint")
        with pytest.raises(DATA_ERRORS):
            table.replace(create_failing_df(spark))
        for _ in range(5):
            table.replace(table.read().selectExpr("id + 1 AS id"))
        assert values(table.read(), "id") == [5]
        assert sorted(int(folder.name[1:]) for folder in tmp_path.glob("v*")) == [
            1,
            4,
            5,
            6,
        ]

    def test_upserts_keep_latest_version_across_compactions(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(KeyedTable, "UPSERTS_PER_REWRITE", 2)
        ddl = "key bigint, version bigint"
        table = KeyedTable(
            spark, str(tmp_path), ddl, ["key"], ["version"], col("version") < 9
        )
        for rows in (
            [(1, 2), (None, 1), (3, 1)],
            [(1, 1)],
            [(None, 5), (3, 9)],
            [(None, 5)],
            [],
        ):
            table.upsert(create_local_df(spark, rows, ddl))
        assert collect_multiset(table.read()) == {(1, 2): 1, (None, 5): 1}

    def test_live_segments_follow_tiered_compaction(self):
        segments = {
            last: sorted(live_segments(last, merged_at=10))
            for last in (-1, 0, 2, 10, 121)
        }
        assert segments == {
            -1: [],
            0: [0],
            2: [0, 1, 2],
            10: [0, 10],
            121: [0, 100, 110, 120, 121],
        }

    @pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
    @pytest.mark.parametrize(
        "name", ["airline_rank", "missing_source_airports", "route_distance_outliers"]
    )
    def test_cluster_without_shared_folder_fails_at_any_broadcast_threshold(
        self, spark, data_dir, monkeypatch, name, broadcast_limit
    ):
        monkeypatch.setattr(workspace, "is_single_process", lambda _: False)
        monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "made.up.setting")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        conf_override = settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        )
        with conf_override, pytest.raises(RuntimeError, match="all executors share"):
            all_queries()[name](spark, data_dir)

    def test_snapshots_are_written_to_shared_folder(self, spark):
        result = snapshot(create_ids_df(spark, 1, 5), top=F.max("id"))
        shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        assert result.folder.path.startswith(
            shared_dir or spark.sparkContext.getCheckpointDir()
        )
        assert (result.row_count, result.metrics["top"]) == (2, 5)
        result.discard()
        assert not Path(result.folder.path.removeprefix("file:")).exists()


class TestDatabase:
    def test_appends_and_replacements_are_visible_in_sql(self, spark, tmp_path):
        database = Database(spark, "seen_in_sql", str(tmp_path / "it's here"))
        database.create()
        query = "SELECT airport_id FROM seen_in_sql.airports"
        assert values(spark.sql(query), "airport_id") == []
        database.append(AIRPORTS, make_parents(spark, [1, 2]).airports, "first")
        database.create()
        assert values(spark.sql(query), "airport_id") == [1, 2]
        database.replace(AIRPORTS, database.read(AIRPORTS).filter("airport_id = 2"))
        database.append(AIRPORTS, make_parents(spark, [1, 2]).airports, "first")
        assert values(spark.sql(query), "airport_id") == [2]

    def test_tables_missing_from_catalog_are_recovered_from_storage(self, spark):
        original_db = create_scratch_database(spark)
        original_db.append(
            AIRLINES, make_parents(spark, airline_ids=[7]).airlines, "first"
        )
        reopened_db = Database(spark, f"{original_db.name}_again", original_db.location)
        assert values(reopened_db.read(AIRLINES), "airline_id") == [7]
        with pytest.raises(DATA_ERRORS):
            reopened_db.read(ROUTES)

    def test_table_owned_by_another_writer_is_read_only(self, spark, tmp_path):
        spark.sql(f"CREATE DATABASE theirs LOCATION '{tmp_path}/theirs'")
        make_routes(spark, [(1, 2, 3)]).write.saveAsTable("theirs.routes")
        database = Database(spark, "theirs", str(tmp_path / "ours"))
        database.create()
        with pytest.raises(ValueError, match="something else"):
            database.append(ROUTES, make_routes(spark, [(4, 5, 6)]), "more")
        assert values(database.read(ROUTES), "airline_id") == [1]


class TestJdbc:
    def test_round_trip_with_extreme_ids_and_edge_case_strings(self, spark):
        texts = [*EDGE_CASE_STRINGS, "", None]
        ids = [-(2**63), 2**63 - 1, *range(len(texts) - 2)]
        rows = [
            (i, None if i % 2 else 2**53 + 1, text)
            for i, text in zip(ids, texts, strict=True)
        ]
        routes = make_records(spark, ROUTES, "route_id airline_id equipment", rows)
        database = get_empty_jdbc_database(spark)
        database.append(ROUTES, routes)
        assert database.read(ROUTES).rdd.getNumPartitions() > 1
        assert database.read(ROUTES).dtypes == routes.dtypes
        assert collect_multiset(database.read(ROUTES)) == collect_multiset(routes)
        assert collect_multiset(
            database.read(ROUTES, split_at=[9, 3, 3, 10**6])
        ) == collect_multiset(routes)

    def test_retried_task_or_append_does_not_duplicate_rows(self, spark):
        database = get_empty_jdbc_database(spark)
        same_row_in_two_tasks = make_records(
            spark, ROUTES, "route_id airline_id", [(1, 1), (1, 1)]
        )
        database.append(ROUTES, same_row_in_two_tasks)
        database.append(ROUTES, make_routes(spark, [(4, 5, 6)] * 5))
        assert values(database.read(ROUTES), "airline_id") == [1, 4, 4, 4, 4]
        assert database.query("SELECT COUNT(*) AS n FROM routes").collect()[0][0] == 5

    def test_failed_read_raises(self, spark):
        with pytest.raises(DATA_ERRORS):
            get_empty_jdbc_database(spark).read(AIRPORTS)
