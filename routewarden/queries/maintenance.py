"""Queries for constraint enforcement, cleanup, ID repair and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routewarden.jobs import cleanup, maintenance
from routewarden.queries.scratch import copy_tables, create_scratch_database
from routewarden.schemas import AIRPORTS, ROUTE_KEY, ROUTES
from routewarden.sources.parquet import ParquetFolder
from routewarden.workspace import create_scratch_folder


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected routes separately and return foreign key violations per route."""
    result = maintenance.enforce_foreign_keys(
        ParquetFolder(spark, data_dir), create_scratch_folder(spark)
    )
    return (
        result.accepted.withColumn("accepted", lit(True))
        .unionByName(result.rejected.withColumn("accepted", lit(False)))
        .select("route_id", "accepted", "bad_airline", "bad_source", "bad_destination")
    )


def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the routes that pass all five integrity checks; quarantine the rest."""
    return maintenance.clean_routes(
        ParquetFolder(spark, data_dir), create_scratch_folder(spark)
    ).accepted


def repair_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the routes with IDs recovered from codes and return the outcome of each attempt."""
    source = ParquetFolder(spark, data_dir)
    return maintenance.repair_route_ids(source, create_scratch_folder(spark)).outcomes


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivered record for each airport and return the updated table."""
    source = ParquetFolder(spark, data_dir)
    database = copy_tables(source, create_scratch_database(spark), AIRPORTS)
    return maintenance.upsert(database, AIRPORTS, source.lines(AIRPORTS))


def merge_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered routes whose key is not yet stored and return the inserted rows."""
    source = ParquetFolder(spark, data_dir)
    database = copy_tables(source, create_scratch_database(spark), ROUTES)
    return maintenance.merge_routes(database, source.lines(ROUTES))


def merge_duplicate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored routes after remapping duplicate airport IDs to the surviving record."""
    database = copy_tables(
        ParquetFolder(spark, data_dir), create_scratch_database(spark), AIRPORTS, ROUTES
    )
    return maintenance.merge_duplicate_airports(database)


def run_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the repaired, merged and cleaned tables and return the outcome for each route."""
    result = cleanup.run_cleanup(
        ParquetFolder(spark, data_dir), create_scratch_folder(spark)
    )
    return result.outcomes.select(
        "route_id", *ROUTE_KEY, "was_repaired", "was_redirected", "outcome"
    )
