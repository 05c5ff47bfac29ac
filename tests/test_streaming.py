"""Test that streaming jobs match batch results regardless of micro-batching and restarts."""

import gzip
import shutil
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest

from routewarden.plans.references import read_stored_parents
from routewarden.queries.equivalent_sql import load_sql_statements
from routewarden.schemas import AIRLINES, AIRPORTS, ROUTES
from routewarden.sources.parquet import ParquetFolder
from routewarden.streaming.findings import (
    DailyQualityMonitor,
    DuplicateTracker,
    OrphanAlerts,
)
from routewarden.streaming.late_airports import LateAirportTracker
from routewarden.streaming.loading import AirlineUpserter, RouteLoader
from routewarden.streaming.text_deliveries import TextDeliveries, format_landing_name
from routewarden.streaming.validation import ContinuousValidation
from tests.rows import (
    collect_multiset,
    make_lines,
    make_parents,
    make_routes,
    settings,
    values,
)


class StreamingCase(NamedTuple):
    job: type
    feeds: list[str]
    inputs: Callable
    result: Callable


STREAMING_CASES = {
    "stream_load_routes": StreamingCase(
        RouteLoader,
        ["route_lines"],
        lambda source, _: [source.stream_lines(ROUTES)],
        RouteLoader.routes,
    ),
    "stream_upsert_airlines": StreamingCase(
        AirlineUpserter,
        ["airline_lines"],
        lambda source, data: [source.stream_lines(AIRLINES), data.airlines],
        AirlineUpserter.airlines,
    ),
    "stream_orphan_alerts": StreamingCase(
        OrphanAlerts,
        ["routes"],
        lambda source, data: [source.stream(ROUTES), read_stored_parents(data)],
        OrphanAlerts.alerts,
    ),
    "stream_duplicate_routes": StreamingCase(
        DuplicateTracker,
        ["routes"],
        lambda source, _: [source.stream(ROUTES)],
        DuplicateTracker.duplicates,
    ),
    "stream_daily_quality": StreamingCase(
        DailyQualityMonitor,
        ["route_lines"],
        lambda source, data: [source.stream_lines(ROUTES), read_stored_parents(data)],
        DailyQualityMonitor.days,
    ),
    "stream_validation": StreamingCase(
        ContinuousValidation,
        ["routes"],
        lambda source, data: [source.stream(ROUTES), read_stored_parents(data)],
        ContinuousValidation.summary,
    ),
    "stream_late_airports": StreamingCase(
        LateAirportTracker,
        ["route_lines", "airport_lines"],
        lambda source, _: [source.stream_lines(ROUTES), source.stream_lines(AIRPORTS)],
        LateAirportTracker.findings,
    ),
}


def delete_last_commit(job) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_badly_quoted_lines_are_quarantined_once(spark, tmp_path):
    source = ParquetFolder(spark, str(tmp_path))
    job = RouteLoader(spark, str(tmp_path / "job"))
    assert job.routes().isEmpty()
    for _ in range(2):
        lines = make_lines(spark, ['"made-up broken line', "", "A,1", "A,1"])
        lines.write.parquet(str(tmp_path / "route_lines.parquet"), mode="append")
        job.start(source.stream_lines(ROUTES)).awaitTermination()
    assert collect_multiset(job.quarantine()) == {
        ("file.dat", 1, '"made-up broken line'): 1
    }
    assert values(job.routes(), "line_no") == [3, 4]


def test_lines_are_not_duplicated_when_clock_moves_backwards(spark, tmp_path):
    source = ParquetFolder(spark, str(tmp_path))
    job = RouteLoader(spark, str(tmp_path / "job"))
    writer = make_lines(spark, ["A,1", "B,2"]).write.mode("append")
    writer.parquet(str(tmp_path / "route_lines.parquet"))
    job.start(source.stream_lines(ROUTES)).awaitTermination()

    delete_last_commit(job)
    offsets = Path(job.folder, "checkpoint", "offsets", "0")
    offsets.write_text(
        offsets.read_text().replace('"batchTimestampMs":1', '"batchTimestampMs":3')
    )
    offsets.with_name(".0.crc").unlink()
    writer.parquet(str(tmp_path / "route_lines.parquet"))
    job.start(source.stream_lines(ROUTES)).awaitTermination()
    assert values(job.routes(), "airline") == ["A", "B"]


def test_lines_are_numbered_in_arrival_order_and_feed_downstream_jobs(spark, tmp_path):
    # The corrupt files are synthetic test data.
    file_batches = [
        [
            (9, "a, b+%é.dat", b"\xef\xbb\xbf\xef\xbb\xbfA\r\n\nB\r\xc2\x85"),
            (10, "two.dat.gz", gzip.compress(b"C,") + gzip.compress(b"1\nD\n")),
            (11, "cut.dat.gz", gzip.compress(b"lost\n" * 500_000)[:-4]),
            (12, "wide.dat", "lost".encode("utf-16")),
            (13, "mark.dat", b"\xef\xbb\xbf"),
            (14, "empty.dat.gz", b""),
        ],
        [(100, "_two.dat", b"E\n"), (101, "_two.dat", b"E\n")],
        [],
    ]
    landing_dir = tmp_path / "inbox"
    job = TextDeliveries(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    (landing_dir / "stray.dat").write_text("lost")
    for files in file_batches:
        for file_id, name, content in files:
            exported_at = file_id % 2 or None
            (
                landing_dir / format_landing_name(file_id, "routes", name, exported_at)
            ).write_bytes(content)
        job.start(str(landing_dir)).awaitTermination()
        if files:
            delete_last_commit(job)

    select_exprs = "file_name", "unix_micros(exported_at)", "line_no", "raw_line"
    assert job.all_lines().orderBy("line_id").selectExpr(*select_exprs).collect() == [
        *[
            ("a, b+%é.dat", 1, *line)
            for line in enumerate(["\ufeffA\r", "", "B\r\x85"], 1)
        ],
        *[("two.dat.gz", None, 1, "C,1"), ("two.dat.gz", None, 2, "D")],
        *[("_two.dat", None, 1, "E"), ("_two.dat", 1, 1, "E")],
    ]
    assert values(job.quarantine(), "file_name") == [
        "cut.dat.gz",
        "stray.dat",
        "wide.dat",
    ]
    loader = RouteLoader(spark, str(tmp_path / "loader"))
    loader.start(job.stream_lines(ROUTES)).awaitTermination()
    assert values(loader.routes(), "airline") == ["B\r\x85", "C", "D", "E", "\ufeffA"]
    assert job.lines(AIRPORTS).isEmpty()


def test_uses_on_disk_state_store_without_changing_session_config(
    spark, hostile_dir, tmp_path
):
    job = DuplicateTracker(spark, str(tmp_path))
    job.start(ParquetFolder(spark, hostile_dir).stream(ROUTES)).awaitTermination()
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_refresh_is_written_to_history_exactly_once(spark, tmp_path):
    source = ParquetFolder(spark, str(tmp_path))
    parents = make_parents(spark, [1, 2], [1])
    job = ContinuousValidation(
        spark, str(tmp_path / "job"), interval="100 milliseconds"
    )
    for _ in range(2):
        make_routes(spark, [(1, 1, 2)]).write.parquet(
            str(tmp_path / "routes.parquet"), mode="append"
        )
        query = job.start(source.stream(ROUTES), parents)
        query.processAllAvailable()
        query.stop()
        delete_last_commit(job)
    history_df = job.history.read()
    assert history_df.count() == 12
    assert values(
        history_df.filter("anomaly_type = 'duplicate_routes'"), "anomaly_count"
    ) == [0, 1]


def test_finding_is_updated_when_airport_lines_arrive_out_of_order(spark, tmp_path):
    source = ParquetFolder(spark, str(tmp_path))
    job = LateAirportTracker(spark, f"{tmp_path}/job")

    def append_line(table_name: str, raw_line: str, epoch_seconds: float) -> None:
        lines = make_lines(spark, [raw_line]).drop("exported_at")
        timestamped_df = lines.selectExpr(
            "*", f"timestamp_seconds({epoch_seconds}) AS exported_at"
        )
        timestamped_df.write.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")

    def ingest_and_get_findings(airport_line: str, epoch_seconds: float) -> list:
        append_line("airport_lines", airport_line, epoch_seconds)
        job.start(
            source.stream_lines(ROUTES), source.stream_lines(AIRPORTS)
        ).awaitTermination()
        return list(
            collect_multiset(job.findings(), "status", "wait_seconds").elements()
        )

    append_line("route_lines", ",,,7", 100.9)
    assert ingest_and_get_findings("8", 0) == [("never", None)]
    assert ingest_and_get_findings("7", 110.1) == [("late", 9)]
    assert ingest_and_get_findings("7", 500) == [("late", 9)]
    assert ingest_and_get_findings("7", 101) == [("late", 0)]
    assert ingest_and_get_findings("7", 100.9) == []
