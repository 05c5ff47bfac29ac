"""Route counts per airport and airline: statistics, outliers and rankings."""

from pyspark.sql import DataFrame, SparkSession

from routewarden.jobs import checks
from routewarden.plans import volume
from routewarden.queries.scratch import create_report_folder
from routewarden.schemas import AIRLINE, ROUTES, SOURCE
from routewarden.sources.lines import parse_typed_rows
from routewarden.sources.parquet import ParquetFolder


def routes_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes by source airport ID."""
    return volume.count_routes_by_foreign_key(
        ParquetFolder(spark, data_dir).routes, SOURCE, "total_routes"
    )


def routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes by airline ID."""
    return volume.count_routes_by_foreign_key(
        ParquetFolder(spark, data_dir).routes, AIRLINE, "route_count"
    )


def airport_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure count with the global mean and standard deviation."""
    return volume.compute_route_count_stats(
        ParquetFolder(spark, data_dir).routes, SOURCE
    ).drop("is_outlier")


def outlier_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports whose departure count is more than two standard deviations from the mean."""
    return volume.find_route_count_outliers(
        ParquetFolder(spark, data_dir).routes, SOURCE
    )


def outlier_airports_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier airports, excluding routes with a null source ID from the statistics."""
    return volume.find_route_count_outliers(
        ParquetFolder(spark, data_dir).routes, SOURCE, drop_null_keys=True
    )


def outlier_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airlines whose route count is more than two standard deviations from the mean."""
    return volume.find_route_count_outliers(
        ParquetFolder(spark, data_dir).routes, AIRLINE
    )


def outlier_airports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports whose departure count is an outlier within their country."""
    source = ParquetFolder(spark, data_dir)
    return volume.find_outliers_within_country(source.routes, source.airports)


def robust_outlier_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports more than five median absolute deviations from the median departure count."""
    return volume.find_robust_outliers(ParquetFolder(spark, data_dir).routes, SOURCE)


def airline_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines by route count; ties share a rank and leave a gap."""
    return volume.airline_rank(ParquetFolder(spark, data_dir).routes)


def airline_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank airlines by route count, excluding null airline IDs."""
    routes_df = ParquetFolder(spark, data_dir).routes
    return volume.airline_rank(routes_df, dense=True, drop_null_keys=True)


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the most stored routes."""
    return volume.top_airlines(ParquetFolder(spark, data_dir).routes)


def top_airlines_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the most lines in the delivered route files."""
    lines_df = ParquetFolder(spark, data_dir).lines(ROUTES)
    return volume.get_top_delivered_airlines(parse_typed_rows(lines_df, ROUTES))


def top_airlines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the most departures in each country."""
    source = ParquetFolder(spark, data_dir)
    return volume.get_top_airlines_by_country(source.routes, source.airports)


def run_window_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outlier and ranking reports as CSV and return each report's size or error."""
    return checks.run_window_checks(
        ParquetFolder(spark, data_dir), create_report_folder(spark)
    )
