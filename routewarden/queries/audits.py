"""Data quality audits beyond key integrity, and low-cost approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from routewarden.operators.keys import union_all
from routewarden.plans import audits, estimates, geography
from routewarden.plans.references import read_stored_parents
from routewarden.schemas import TABLES
from routewarden.sources.parquet import ParquetFolder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column: null, distinct and blank counts, and maximum length."""
    data = ParquetFolder(spark, data_dir)
    return union_all(
        audits.profile_columns(data.read(table), table) for table in TABLES
    )


def invalid_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports with a missing or invalid name, position, UTC offset or code."""
    return audits.find_invalid_airports(ParquetFolder(spark, data_dir).airports)


def misplaced_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports whose longitude and UTC offset conflict, often due to swapped coordinates."""
    return geography.find_misplaced_airports(ParquetFolder(spark, data_dir).airports)


def code_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes where a code and its corresponding ID reference different records."""
    data = ParquetFolder(spark, data_dir)
    return audits.find_code_id_mismatches(data.routes, read_stored_parents(data))


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that do not uniquely identify an airport or airline."""
    return audits.find_shared_codes(read_stored_parents(ParquetFolder(spark, data_dir)))


def unused_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports and airlines that no route references."""
    data = ParquetFolder(spark, data_dir)
    return audits.find_unused_references(data.routes, read_stored_parents(data))


def inactive_airlines_with_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airlines that are marked inactive but still have routes."""
    data = ParquetFolder(spark, data_dir)
    return audits.find_inactive_airlines_with_routes(data.routes, data.airlines)


def one_way_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with no reverse route on their airline, suggesting a missing or bad record."""
    return audits.find_one_way_routes(ParquetFolder(spark, data_dir).routes)


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with an outlier distance for their aircraft, suggesting a wrong airport ID."""
    data = ParquetFolder(spark, data_dir)
    return geography.find_distance_outliers(data.routes, data.airports)


def duplicate_airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airport records within one kilometre of each other as likely duplicates."""
    return geography.cluster_duplicate_airports(ParquetFolder(spark, data_dir).airports)


def approx_airline_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airports and airport pairs each airline serves."""
    return estimates.estimate_airline_reach(ParquetFolder(spark, data_dir).routes)


def approx_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports that are the source of at least 0.2 percent of routes."""
    return estimates.find_busiest_airports(ParquetFolder(spark, data_dir).routes)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile route distance per departure country."""
    data = ParquetFolder(spark, data_dir)
    return geography.estimate_distance_quantiles(data.routes, data.airports)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 20 random routes per airline for manual review, weighted to represent all routes."""
    return estimates.sample_routes_for_review(
        ParquetFolder(spark, data_dir).routes, seed=seed
    )
