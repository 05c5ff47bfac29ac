"""Single-source shortest path lengths, measured in legs, with no depth limit.

The search starts breadth-first, advancing one leg per iteration. In a network with hubs, this
reaches most nodes within a few iterations, after which only edges into unvisited nodes are kept.
These are sharded so that connected edges stay together, and each iteration searches every shard
exhaustively. A long chain therefore takes one iteration per shard it spans instead of one per leg.
Chains that cross shards also get shortcut edges, whose length doubles with every iteration.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    equal_null,
    explode,
    lit,
)

from routewarden.operators.components import component_labels
from routewarden.operators.keys import union_all
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.operators.numbering import with_row_numbers
from routewarden.session import run_concurrently
from routewarden.workspace import Snapshot, materialize, snapshot

_EDGE_COLUMNS = ("search", "origin", "node")
# Without a cap, shortcuts on a cycle could keep doubling until their length overflows.
_MAX_SHORTCUT_LENGTH = 2**24


def shortest_path_lengths(
    edges: DataFrame, sources: DataFrame, shard_size: int = 500_000
) -> DataFrame:
    """Compute the minimum ``legs`` to each reachable ``node``, for several searches at once.

    ``edges`` are directed from ``origin`` to ``node``, and ``sources`` gives the starting ``node``.
    In both, ``search`` identifies the search a row belongs to. Each task searches at most
    ``shard_size`` edges.
    """
    edges = edges.select(*_EDGE_COLUMNS, lit(1).alias("length"))
    visited = _store(sources.selectExpr("search", "node", "0 AS legs", "true AS fresh"))
    prev_frontier_size = 0
    while _get_frontier_size(visited) > 2 * prev_frontier_size:
        prev_frontier_size = _get_frontier_size(visited)
        visited = _advance(visited, edges)
    if not _get_frontier_size(visited):
        return visited.rows.drop("fresh")

    visited_lookup = Lookup(
        visited.rows.select("search", "node"), ["search", "node"], "left_anti"
    )
    remaining = snapshot(join_lookups(edges, visited_lookup, spread_by=_EDGE_COLUMNS))
    return visited.rows.unionByName(
        _search_beyond_core(visited.rows, remaining, shard_size)
    ).drop("fresh")


def _search_beyond_core(core: DataFrame, edges: Snapshot, shard_size: int) -> DataFrame:
    """Compute distances to nodes outside the visited ``core``, over edges that do not re-enter it.

    Shortcuts represent real paths and no edges are removed, so they only affect the number of
    iterations.
    """
    if edges.row_count <= shard_size:
        single_shard = edges.rows.withColumn("shard", lit(0))
        return _improve(core.limit(0), _search_within_shards(core, single_shard)).rows
    sharded = _shard_edges(edges.rows, shard_size)
    shortcuts = []
    shortcut_iter = _iter_shortcut_edges(edges.rows)
    visited = _improve(core.limit(0), _search_within_shards(core, sharded))
    while _get_frontier_size(visited):
        candidates = _search_within_shards(visited.rows, sharded)
        if shortcuts:
            candidates = candidates.unionByName(
                _expand_frontier(visited.rows, union_all(shortcuts))
            )
        jobs = [
            partial(_improve, visited.rows, candidates),
            partial(list, islice(shortcut_iter, 1)),
        ]
        updated, new_shortcuts = run_concurrently(core.sparkSession, jobs)
        visited.discard()
        visited = updated
        shortcuts = shortcuts + new_shortcuts
    return visited.rows


def _shard_edges(edges: DataFrame, shard_size: int) -> DataFrame:
    """Split the edges into contiguous shards, ordered by connected component and then origin."""
    labels = component_labels(edges.select("origin", "node").toDF("a", "b")).toDF(
        "origin", "label"
    )
    labelled = materialize(
        join_lookups(edges, Lookup(labels, ["origin"]), spread_by=_EDGE_COLUMNS)
    )
    numbered = with_row_numbers(
        labelled, ["search", "label", "origin", "node"], "place"
    )
    return numbered.selectExpr(*_EDGE_COLUMNS, f"place div {shard_size} AS shard")


def _search_within_shards(visited: DataFrame, sharded: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm from the frontier in each shard, using only that shard's edges."""

    def run_dijkstra(edges: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        queue = []
        distances = {}
        columns = (edges[name].to_pylist() for name in ("origin", "node", "legs"))
        for origin, node, legs in zip(*columns, strict=True):
            adjacency[origin].append(node)
            if legs is not None:
                heapq.heappush(queue, (legs + 1, node))
        while queue:
            legs, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = legs
                for neighbour in adjacency.get(node, ()):
                    heapq.heappush(queue, (legs + 1, neighbour))
        return pa.table(
            {
                "search": pa.repeat(edges["search"][0], len(distances)),
                "node": pa.array(list(distances), pa.int64()),
                "legs": pa.array(list(distances.values()), pa.int32()),
            }
        )

    seeded = join_lookups(
        sharded,
        Lookup(_frontier(visited), ["search", "origin"]),
        spread_by=_EDGE_COLUMNS,
    )
    search_type = sharded.schema["search"].dataType.simpleString()
    return seeded.groupBy("search", "shard").applyInArrow(
        run_dijkstra, f"search {search_type}, node bigint, legs int"
    )


def _frontier(visited: DataFrame) -> DataFrame:
    """Return the nodes whose distance improved in the last iteration (``fresh``), as origins."""
    return visited.filter("fresh").select("search", col("node").alias("origin"), "legs")


def _advance(visited: Snapshot, edges: DataFrame) -> Snapshot:
    updated = _improve(visited.rows, _expand_frontier(visited.rows, edges))
    visited.discard()
    return updated


def _expand_frontier(visited: DataFrame, edges: DataFrame) -> DataFrame:
    """Return candidate distances for the nodes one edge away from the frontier."""
    frontier = Lookup(_frontier(visited), ["search", "origin"], "inner")
    outgoing_edges = join_lookups(edges, frontier, spread_by=_EDGE_COLUMNS)
    return outgoing_edges.selectExpr("search", "node", "legs + length AS legs")


def _improve(known: DataFrame, offers: DataFrame) -> Snapshot:
    is_improved = ~equal_null(F.min("legs"), F.min("known_legs"))
    return _store(
        known.selectExpr("search", "node", "legs", "legs AS known_legs")
        .unionByName(offers, allowMissingColumns=True)
        .groupBy("search", "node")
        .agg(F.min("legs").alias("legs"), is_improved.alias("fresh"))
    )


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Lazily yield shortcut edges that span 2, 4, 8, ... legs along chains."""
    shortcuts = _get_chain_edges(edges)
    while (doubled := snapshot(_double_paths(shortcuts))).row_count:
        shortcuts = doubled.rows
        yield shortcuts


def _get_chain_edges(edges: DataFrame) -> DataFrame:
    """Return edges into nodes with in-degree at most 2, as in a directed or bidirectional chain."""
    origins = array_distinct(array(F.min("origin"), F.max("origin"))).alias("origins")
    return (
        edges.groupBy("search", "node", "length")
        .agg(origins, count("*").alias("ways"))
        .filter("ways <= 2")
        .select("search", explode("origins").alias("origin"), "node", "length")
    )


def _double_paths(edges: DataFrame) -> DataFrame:
    """Join consecutive edges into shortcuts of twice the length, excluding self-loops."""
    first_hop = edges.select("search", "origin", col("node").alias("via"))
    second_hop = edges.withColumnRenamed("origin", "via")
    joined = join_lookups(
        second_hop, Lookup(first_hop, ["search", "via"], "inner"), spread_by=["node"]
    )
    shortcuts = joined.filter("origin <> node").filter(
        col("length") < _MAX_SHORTCUT_LENGTH
    )
    return _get_chain_edges(shortcuts.withColumn("length", 2 * col("length")))


def _store(visited: DataFrame) -> Snapshot:
    return snapshot(visited, frontier_size=count_if("fresh"))


def _get_frontier_size(visited: Snapshot) -> int:
    return visited.metrics["frontier_size"]
