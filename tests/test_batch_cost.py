"""After a large initial batch, a small batch scans few stored rows and leaks no tables."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routewarden.jobs.incremental import IncrementalSummary
from routewarden.plans.references import Parents
from routewarden.schemas import AIRPORTS, ROUTE_KEY, ROUTES
from routewarden.sources.parquet import ParquetFolder
from routewarden.streaming.findings import DailyQualityMonitor, OrphanAlerts
from routewarden.streaming.late_airports import LateAirportTracker
from routewarden.streaming.validation import ContinuousValidation
from tests.leftovers import leaving_tables
from tests.rows import collect_dict, make_parents, settings

LARGE_ROW_COUNT = 600_000


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield


@pytest.fixture
def feed(spark, tmp_path) -> ParquetFolder:
    return ParquetFolder(spark, str(tmp_path / "feed"))


@pytest.fixture
def parents(spark, tmp_path) -> Parents:
    writer = spark.range(LARGE_ROW_COUNT).toDF("airport_id").write
    writer.option("parquet.page.row.count.limit", 2000).parquet(
        str(tmp_path / "airports")
    )
    airports = spark.read.parquet(str(tmp_path / "airports"))
    return make_parents(spark, airline_ids=range(50))._replace(airports=airports)


def routes(spark, row_count: int) -> DataFrame:
    ids_df = spark.range(row_count, numPartitions=1 + row_count // 100_000)
    return ids_df.selectExpr("id", "id % 50", "id % 997", "id % 991").toDF(
        "route_id", *ROUTE_KEY
    )


def append_lines(
    df: DataFrame, line_expr: str, feed: ParquetFolder, table: str
) -> None:
    exprs = (
        "route_id AS line_id",
        "timestamp_seconds(0) AS exported_at",
        f"{line_expr} AS raw_line",
    )
    df.selectExpr(*exprs).write.parquet(f"{feed.path}/{table}.parquet", mode="append")


def append_routes(df: DataFrame, feed: ParquetFolder) -> None:
    df.write.parquet(f"{feed.path}/routes.parquet", mode="append")


@contextmanager
def reading_little(spark, folder: Path) -> Iterator[None]:
    """Assert, using Spark's event log, that the block reads under 10% of LARGE_ROW_COUNT rows."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    folder.mkdir()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "batch",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        with leaving_tables(spark, 0):
            yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "batch").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert (
        0
        < sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < LARGE_ROW_COUNT / 10
    )


def test_continuous_validation_reads_few_rows(spark, feed, parents, tmp_path):
    job = ContinuousValidation(spark, str(tmp_path / "job"))
    append_routes(
        routes(spark, LARGE_ROW_COUNT).union(
            routes(spark, LARGE_ROW_COUNT).filter("route_id > 4")
        ),
        feed,
    )
    job.start(feed.stream(ROUTES), parents).awaitTermination()
    append_routes(routes(spark, 10), feed)
    with reading_little(spark, tmp_path / "log"):
        job.start(feed.stream(ROUTES), parents).awaitTermination()
    assert (
        collect_dict(job.summary(), "anomaly_type", "anomaly_count")["duplicate_routes"]
        == LARGE_ROW_COUNT
    )


def test_late_airport_tracker_reads_few_rows(spark, feed, tmp_path):
    job = LateAirportTracker(spark, str(tmp_path / "job"))
    append_lines(
        routes(spark, LARGE_ROW_COUNT),
        "',,,' || source_airport_id",
        feed,
        "route_lines",
    )
    append_lines(routes(spark, 1), "'-1'", feed, "airport_lines")
    job.start(feed.stream_lines(ROUTES), feed.stream_lines(AIRPORTS)).awaitTermination()
    append_lines(routes(spark, 10), "string(route_id)", feed, "airport_lines")
    with reading_little(spark, tmp_path / "log"):
        job.start(
            feed.stream_lines(ROUTES), feed.stream_lines(AIRPORTS)
        ).awaitTermination()
    assert job.findings().count() == sum(
        route_id % 997 >= 10 for route_id in range(LARGE_ROW_COUNT)
    )


def test_alerts_and_daily_quality_avoid_full_scan_of_large_parent(
    spark, feed, parents, tmp_path
):
    alerts = OrphanAlerts(spark, str(tmp_path / "alerts"))
    monitor = DailyQualityMonitor(spark, str(tmp_path / "daily"))
    for batch in range(2):
        append_routes(routes(spark, 10).replace(3, -3, "source_airport_id"), feed)
        append_lines(
            routes(spark, 10), "',1,,' || (route_id - 1) || ',,1'", feed, "route_lines"
        )
        with reading_little(spark, tmp_path / f"log{batch}"):
            alerts.start(feed.stream(ROUTES), parents).awaitTermination()
            monitor.start(feed.stream_lines(ROUTES), parents).awaitTermination()
    assert alerts.alerts().count() == monitor.days().first().missing_source_count == 2


def test_micro_batches_do_not_leak_intermediate_tables(spark, parents, tmp_path):
    feed = ParquetFolder(spark, str(tmp_path / "feed"), files_per_batch=1)
    orphans = routes(spark, 20).withColumn("source_airport_id", -1 - col("route_id"))
    orphans.write.option("maxRecordsPerFile", 1).parquet(f"{feed.path}/routes.parquet")
    job = OrphanAlerts(spark, str(tmp_path / "job"))
    with leaving_tables(spark, 0):
        query = job.start(feed.stream(ROUTES), parents)
        query.awaitTermination()
    assert query.lastProgress.batchId + 1 == job.alerts().count() == 20


def test_incremental_summary_reads_few_rows(spark, tmp_path):
    state = IncrementalSummary(spark, str(tmp_path / "state"))
    parents = make_parents(spark)
    state.add(routes(spark, LARGE_ROW_COUNT), parents, "large")
    with reading_little(spark, tmp_path / "log"):
        state.add(routes(spark, 10), parents, "small")
    assert (
        collect_dict(state.read(), "anomaly_type", "anomaly_count")["duplicate_routes"]
        == 10
    )
