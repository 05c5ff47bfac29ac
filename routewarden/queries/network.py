"""Graph queries over the route network."""

from pyspark.sql import DataFrame, SparkSession

from routewarden.plans import network
from routewarden.sources.parquet import ParquetFolder


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's connected component, to identify those outside the main network."""
    source = ParquetFolder(spark, data_dir)
    return network.find_network_components(source.routes, source.airports)


def hub_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs from and to the busiest airport, to find dead ends and unreachable airports."""
    source = ParquetFolder(spark, data_dir)
    return network.compute_hub_reachability(source.routes, source.airports)


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank. Duplicate routes do not inflate the score."""
    source = ParquetFolder(spark, data_dir)
    return network.compute_airport_pagerank(source.routes, source.airports)


def similar_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of airports that share at least half of their destinations."""
    return network.find_similar_airports(ParquetFolder(spark, data_dir).routes)
