"""Graph analysis of the route network, with airports as nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct, when

from routewarden.operators import components
from routewarden.operators.keys import count_by
from routewarden.operators.lookup import Lookup, sample_keys, join_lookups
from routewarden.operators.pagerank import pagerank
from routewarden.operators.paths import shortest_path_lengths
from routewarden.operators.set_similarity import find_similar_sets
from routewarden.plans.references import select_parent_ids
from routewarden.schemas import AIRPORT_PAIR, DESTINATION, SOURCE
from routewarden.session import create_local_df
from routewarden.workspace import materialize


def find_network_components(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Label airports with their connected component's lowest ID and flag the largest component."""
    labels = components.component_labels(
        _build_edges(routes, airports).toDF("a", "b", "route_count")
    )
    labeled_nodes = materialize(
        _build_nodes(airports)
        .join(labels, "node", "left")
        .select("node", coalesce("label", "node").alias("label"))
    )
    size_sort_key = struct(-col("component_size"), "component_id")
    largest_component = components.component_totals(labeled_nodes).agg(
        min_by("component_id", size_sort_key)
    )
    return (
        components.with_component_totals(labeled_nodes)
        .withColumnRenamed("node", "airport_id")
        .withColumn(
            "in_main_network", col("component_id") == largest_component.scalar()
        )
    )


def compute_hub_reachability(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's shortest path length from and to the hub, or null if unreachable.

    The hub is the airport with the most departures.
    """
    edges = materialize(_build_edges(routes, airports))
    departures = edges.groupBy(col("origin").alias("node")).agg(
        F.sum("route_count").alias("legs")
    )
    ranked = (
        _build_nodes(airports)
        .join(departures, "node", "left")
        .orderBy(desc("legs"), "node")
    )
    hub = next((row.node for row in ranked.take(1)), None)

    search_edges = edges.filter("origin <> node").selectExpr(
        "stack(2, 0, origin, node, 1, node, origin) AS (search, origin, node)"
    )
    start_nodes = create_local_df(
        routes.sparkSession, [(0, hub), (1, hub)], "search int, node bigint"
    )
    path_lengths = (
        shortest_path_lengths(search_edges, start_nodes)
        .groupBy(col("node").alias("airport_id"))
        .agg(
            F.min(when(col("search") == 0, col("legs"))).alias("legs_from_hub"),
            F.min(when(col("search") == 1, col("legs"))).alias("legs_to_hub"),
        )
    )
    hub_id = lit(hub).cast("bigint").alias("hub_id")
    return airports.select("airport_id", hub_id).join(
        path_lengths, "airport_id", "left"
    )


def compute_airport_pagerank(
    routes: DataFrame, airports: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank to within 0.1 percent, using one edge per airport pair."""
    edges = (
        _build_edges(routes, airports).filter("origin <> node").select("origin", "node")
    )
    return pagerank(_build_nodes(airports), edges, damping).withColumnRenamed(
        "node", "airport_id"
    )


def find_similar_airports(
    routes: DataFrame, threshold: float = 0.5, min_destinations: int = 5
) -> DataFrame:
    """Return airport pairs whose destinations have Jaccard similarity of at least ``threshold``."""
    destinations = (
        routes.select(*AIRPORT_PAIR).toDF("set_id", "item").filter("set_id <> item")
    )
    pairs = find_similar_sets(destinations, threshold, min_destinations)
    return pairs.withColumnsRenamed({"a": "airport_id", "b": "other_airport_id"})


def _build_nodes(airports: DataFrame) -> DataFrame:
    return airports.select(col("airport_id").alias("node"))


def _build_edges(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Build directed edges (``origin`` to ``node``) between known airports, with route counts."""
    airport_lookups = [
        Lookup(select_parent_ids(airports, fk), [fk.id_column], "left_semi")
        for fk in (SOURCE, DESTINATION)
    ]
    pair_counts = count_by(routes, AIRPORT_PAIR, "route_count")
    edges = join_lookups(
        pair_counts,
        *airport_lookups,
        spread_by=AIRPORT_PAIR,
        sample=lambda: sample_keys(routes)
    )
    return edges.toDF("origin", "node", "route_count")
