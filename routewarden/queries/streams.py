"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from routewarden.plans.references import read_stored_parents
from routewarden.schemas import AIRLINES, AIRPORTS, ROUTES
from routewarden.sources.parquet import ParquetFolder
from routewarden.streaming.findings import (
    DailyQualityMonitor,
    DuplicateTracker,
    OrphanAlerts,
)
from routewarden.streaming.late_airports import LateAirportTracker
from routewarden.streaming.loading import AirlineUpserter, RouteLoader
from routewarden.streaming.validation import ContinuousValidation
from routewarden.workspace import create_scratch_folder


def stream_load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return routes from a stream of lines, deduplicating redelivered lines."""
    job = RouteLoader(spark, create_scratch_folder(spark))
    job.start(ParquetFolder(spark, data_dir).stream_lines(ROUTES)).awaitTermination()
    return job.routes()


def stream_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for null and unknown IDs in a stream of routes."""
    source = ParquetFolder(spark, data_dir)
    job = OrphanAlerts(spark, create_scratch_folder(spark))
    job.start(source.stream(ROUTES), read_stored_parents(source)).awaitTermination()
    return job.alerts()


def stream_duplicate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate route keys in a stream of routes."""
    job = DuplicateTracker(spark, create_scratch_folder(spark))
    job.start(ParquetFolder(spark, data_dir).stream(ROUTES)).awaitTermination()
    return job.duplicates()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect counts by export date for a stream of route lines."""
    source = ParquetFolder(spark, data_dir)
    job = DailyQualityMonitor(spark, create_scratch_folder(spark))
    job.start(
        source.stream_lines(ROUTES), read_stored_parents(source)
    ).awaitTermination()
    return job.days()


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values of the six anomaly counts for a stream of routes."""
    source = ParquetFolder(spark, data_dir)
    job = ContinuousValidation(spark, create_scratch_folder(spark))
    job.start(source.stream(ROUTES), read_stored_parents(source)).awaitTermination()
    return job.summary()


def stream_upsert_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airlines after upserting streamed updates, keeping the latest export of each."""
    source = ParquetFolder(spark, data_dir)
    job = AirlineUpserter(spark, create_scratch_folder(spark))
    job.start(source.stream_lines(AIRLINES), initial=source.airlines).awaitTermination()
    return job.airlines()


def stream_late_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed route lines whose source airport record arrived late or never arrived."""
    source = ParquetFolder(spark, data_dir)
    job = LateAirportTracker(spark, create_scratch_folder(spark))
    job.start(
        source.stream_lines(ROUTES), source.stream_lines(AIRPORTS)
    ).awaitTermination()
    return job.findings()
