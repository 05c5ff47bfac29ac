"""Compute each item's link count and connected component from regions of candidates.

Identical items are deduplicated into one ``node``. Each region is compared as a matrix within a
task that emits only counts and a spanning forest, so item pairs are never materialized as rows.
Oversized regions are split into chunks, and each pair of chunks forms a tile that is processed
independently. Items within half the link distance of a common centre form a clique, whose links
are counted without pairwise comparison.

A region's ``members`` have ``region``, ``node`` and ``load`` columns. A node's links are counted
where ``home`` is true, excluding links to nodes that share one of its ``earlier`` neighbourhoods.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from routewarden.llm.staging import stage
from routewarden.operators.components import component_labels
from routewarden.operators.lookup import Lookup, join_lookups

# An item's load is its length plus a fixed overhead, which caps a chunk at about 1,000 items.
CHUNK_LOAD = 1 << 20
ITEM_LOAD = 1 << 10
_MATRIX_CELLS = 4 << 20

CompareFn = Callable[[pa.ListArray, pa.ListArray], np.ndarray]


def deduplicate_items(df: DataFrame) -> DataFrame:
    """Return one ``node`` per ``digest`` with its ``value``, lowest ``id`` and ``copies`` count."""
    items = df.groupBy("digest").agg(
        first("value").alias("value"),
        F.min("id").alias("id"),
        count("*").alias("copies"),
    )
    node_cols = {
        "node": monotonically_increasing_id(),
        "load": size("value") + ITEM_LOAD,
    }
    return stage(items.withColumns(node_cols)).rows


def neighbourhoods_to_regions(neighbourhoods: DataFrame, items: DataFrame) -> DataFrame:
    """Build the region membership table, with one region per neighbourhood."""
    sorted_neighbourhoods = sort_array(collect_set("neighbourhood"))
    node_neighbourhoods = neighbourhoods.groupBy("node").agg(
        sorted_neighbourhoods.alias("own")
    )
    members = node_neighbourhoods.join(items, "node").select(
        "node", "load", "own", posexplode("own").alias("position", "region")
    )
    earlier = F.slice("own", 1, col("position")).alias("earlier")
    return stage(
        members.select("region", "node", "load", lit(True).alias("home"), earlier)
    ).rows


def find_linked_components(
    items: DataFrame,
    members: DataFrame,
    compare: CompareFn,
    within_half: Callable[[Column, Column], Column],
    chunk_load: int,
) -> DataFrame:
    """Return ``n_links`` (per copy) and ``component_id`` for each ``digest``.

    ``compare`` returns the adjacency matrix between two lists of values. ``within_half`` checks
    whether two values are at most half the link distance apart.
    """
    cliques = stage(_find_cliques(items, members, within_half, chunk_load)).rows
    clique_id = coalesce("clique", "node")
    members = members.join(cliques, "node", "left").withColumn("clique", clique_id)
    tiles = _assign_tiles(items, members, chunk_load).groupBy("region", "low", "high")
    tile_results = tiles.applyInArrow(
        lambda key, tile: _compare_tile(tile, key[1] == key[2], compare),
        "node bigint, leader bigint, n_links bigint",
    )
    tile_results = stage(tile_results).rows

    labels = component_labels(
        tile_results.select("node", "leader").union(cliques).toDF("a", "b")
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = items.drop("value")
    for node_attributes in (labels, link_counts, cliques):
        nodes = nodes.join(node_attributes, "node", "left")
    nodes = stage(
        nodes.withColumns({"label": coalesce("label", "node"), "clique": clique_id})
    )

    component_ids = nodes.rows.groupBy("label").agg(F.min("id").alias("component_id"))
    clique_sizes = nodes.rows.groupBy("clique").agg(
        F.sum("copies").alias("clique_size")
    )
    lookups = Lookup(component_ids, ["label"]), Lookup(clique_sizes, ["clique"])
    n_links = coalesce("n_links", lit(0)) + col("clique_size") - 1
    return join_lookups(nodes.rows, *lookups, spread_by=["node"]).select(
        "digest", n_links.alias("n_links"), "component_id"
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    shared = pc.unique(left.flatten())
    shared = shared.take(pc.unique(pc.index_in(right.flatten(), shared).drop_null()))
    counts = np.zeros((len(left), len(right)), np.int64)
    batch_size = _MATRIX_CELLS // max(len(left), len(right))

    def incidence_matrix(sets: pa.ListArray, elements: pa.Array) -> np.ndarray:
        columns = pc.index_in(sets.flatten(), elements).fill_null(-1).to_numpy()
        matrix = np.zeros((len(sets), len(elements) + 1), np.float32)
        matrix[sets.value_parent_indices().to_numpy(), columns] = 1
        return matrix[:, :-1]

    for start in range(0, len(shared), batch_size):
        batch = shared.slice(start, batch_size)
        counts += (
            incidence_matrix(left, batch) @ incidence_matrix(right, batch).T
        ).astype(np.int64)
    return counts


def _find_cliques(
    items: DataFrame,
    members: DataFrame,
    within_half: Callable[[Column, Column], Column],
    chunk_load: int,
) -> DataFrame:
    """Find nodes near the centre of a large region, using the centre's ID as their ``clique``."""
    regions = members.groupBy("region").agg(
        F.sum("load").alias("total"), F.min("node").alias("clique")
    )
    large_regions = stage(regions.filter(col("total") > chunk_load))
    if not large_regions.row_count:
        return large_regions.rows.select(col("clique").alias("node"), "clique")
    large_members = join_lookups(
        members, Lookup(large_regions.rows, ["region"], "inner"), spread_by=["node"]
    )
    candidates = stage(
        large_members.groupBy("node").agg(F.min("clique").alias("clique"))
    ).rows
    values = items.select("node", "value")
    centres = values.toDF("clique", "centre").join(large_regions.rows, "clique", "semi")
    is_close = within_half(col("value"), col("centre"))
    centre_lookup = Lookup(centres, ["clique"], "left_semi", where=is_close)
    clique_members = join_lookups(
        candidates.join(values, "node"),
        centre_lookup,
        spread_by=["node"],
        sample=lambda: candidates,
    )
    return clique_members.select("node", "clique")


def _assign_tiles(items: DataFrame, members: DataFrame, chunk_load: int) -> DataFrame:
    """Replicate each member to every tile of its ``chunk``, skipping tiles within one clique."""
    clique_loads = members.groupBy("region", "clique").agg(F.sum("load").alias("load"))
    region_stats = clique_loads.groupBy("region").agg(
        max_by("clique", struct("load", "clique")).alias("core"),
        ceil(F.max("load") / chunk_load).alias("core_chunks"),
        ceil((F.sum("load") - F.max("load")) / chunk_load).alias("outer_chunks"),
        (F.sum("load") > chunk_load).alias("is_large"),
    )
    chunk_lookup = Lookup(stage(region_stats.filter("is_large")).rows, ["region"])
    n_core = coalesce("core_chunks", lit(0))
    n_outer = coalesce("outer_chunks", lit(1))
    in_core = col("clique") == col("core")
    node_hash = xxhash64("node")
    chunked = join_lookups(members, chunk_lookup, spread_by=["node"]).withColumns(
        {
            "chunk": when(in_core, n_outer + pmod(node_hash, n_core)).otherwise(
                pmod(node_hash, n_outer)
            ),
            "partners": when(in_core, n_outer).otherwise(n_outer + n_core),
        }
    )
    with_values = chunked.filter("partners > 0").join(
        items.select("node", "copies", "value"), "node"
    )
    replicated = with_values.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    return replicated.select(
        "region",
        least("chunk", "partner").alias("low"),
        greatest("chunk", "partner").alias("high"),
        *("chunk", "node", "home", "earlier", "clique", "copies", "value"),
    )


def _compare_tile(tile: pa.Table, is_diagonal: bool, compare: CompareFn) -> pa.Table:
    """Return each linked node's link count and component root (``leader``) within a tile."""
    chunk, node, home, clique, copies = (
        tile[name].to_numpy() for name in ("chunk", "node", "home", "clique", "copies")
    )
    values = tile["value"].combine_chunks()
    earlier = tile["earlier"].combine_chunks()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for chunk_id in np.unique(chunk):
        probe_idx = np.flatnonzero(home & (chunk == chunk_id))
        candidate_idx = np.flatnonzero((chunk == chunk_id) == is_diagonal)
        if len(probe_idx) and len(candidate_idx):
            adjacency = compare(values.take(probe_idx), values.take(candidate_idx))
            adjacency &= clique[probe_idx, None] != clique[candidate_idx]
            if adjacency.any():
                already_counted = (
                    intersection_sizes(
                        earlier.take(probe_idx), earlier.take(candidate_idx)
                    )
                    > 0
                )
                n_links[probe_idx] = (adjacency & ~already_counted) @ copies[
                    candidate_idx
                ]
                roots = _merge_components(roots, adjacency, probe_idx, candidate_idx)
    result = pa.table({"node": node, "leader": node[roots], "n_links": n_links})
    return result.filter((n_links > 0) | (node[roots] != node))


def _merge_components(
    parent: np.ndarray, adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Run union-find to convergence, merging one cross-component link per row and column a pass."""
    while (unmerged := adjacency & (parent[rows, None] != parent[columns])).any():
        row_mask = unmerged.any(axis=1)
        col_mask = unmerged.any(axis=0)
        a = parent[
            np.concatenate([rows[row_mask], rows[unmerged.argmax(axis=0)[col_mask]]])
        ]
        b = parent[
            np.concatenate(
                [columns[unmerged.argmax(axis=1)[row_mask]], columns[col_mask]]
            )
        ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
