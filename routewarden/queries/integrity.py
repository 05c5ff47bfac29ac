"""Queries for missing references, incomplete routes and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from routewarden.jobs import checks
from routewarden.plans import breakdown, integrity
from routewarden.plans.references import read_stored_parents
from routewarden.queries.scratch import create_report_folder
from routewarden.schemas import AIRLINE, DESTINATION, SOURCE
from routewarden.sources.parquet import ParquetFolder


def missing_source_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose source airport ID is null or not in the airports table."""
    data = ParquetFolder(spark, data_dir)
    return integrity.find_missing_references(data.routes, data.airports, SOURCE)


def missing_destination_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose destination airport ID is null or not in the airports table."""
    data = ParquetFolder(spark, data_dir)
    return integrity.find_missing_references(data.routes, data.airports, DESTINATION)


def missing_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose airline ID is null or not in the airlines table."""
    data = ParquetFolder(spark, data_dir)
    return integrity.find_missing_references(data.routes, data.airlines, AIRLINE)


def incomplete_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with a null airline, source or destination ID."""
    return integrity.incomplete_routes(ParquetFolder(spark, data_dir).routes)


def duplicate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate route keys (airline, source and destination)."""
    return integrity.duplicate_routes(ParquetFolder(spark, data_dir).routes)


def duplicate_routes_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate route keys, excluding keys that contain a null."""
    return integrity.duplicate_routes(
        ParquetFolder(spark, data_dir).routes, drop_null_keys=True
    )


def duplicate_airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport pairs connected by more than one route, across all airlines."""
    return integrity.find_duplicate_airport_pairs(ParquetFolder(spark, data_dir).routes)


def duplicate_route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route keys with conflicting duplicates, where deduplication would lose data."""
    return integrity.find_duplicate_route_conflicts(
        ParquetFolder(spark, data_dir).routes
    )


def route_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route with a flag for each of the six checks."""
    data = ParquetFolder(spark, data_dir)
    return integrity.with_anomaly_flags(data.routes, read_stored_parents(data))


def missing_reference_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unknown ID with the number of routes that adding its record would fix."""
    data = ParquetFolder(spark, data_dir)
    return integrity.build_missing_reference_worklist(
        data.routes, read_stored_parents(data)
    )


def airline_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect counts and the share of clean routes for each airline."""
    data = ParquetFolder(spark, data_dir)
    return breakdown.build_airline_scorecard(data.routes, read_stored_parents(data))


def country_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect counts per departure airport, per country and overall."""
    data = ParquetFolder(spark, data_dir)
    return breakdown.build_country_rollup(data.routes, read_stored_parents(data))


def run_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the five integrity reports as CSV, and return each one's size or error."""
    return checks.run_integrity_checks(
        ParquetFolder(spark, data_dir), create_report_folder(spark)
    )
