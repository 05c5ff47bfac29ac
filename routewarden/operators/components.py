"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked
connected node, which may be itself. Using only direct neighbours already shrinks any graph by a
constant factor, so even a long chain takes a logarithmic number of iterations. Each task also runs
union-find on its local edges, which converges in one or two iterations once few partitions remain.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.workspace import materialize, snapshot

_BATCHES_PER_CHUNK = 200


def component_labels(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` connected by the edges (``a``, ``b``).

    The label is an arbitrary node of the component and is shared by all its members.
    """
    graph = snapshot(edges.select("a", "b").filter("a <> b"))
    leader_history = []
    while graph.row_count:
        leaders = materialize(_find_leaders(graph.rows, seed=len(leader_history)))
        leader_history.append(leaders)
        graph, prev_graph = snapshot(_contract_edges(graph.rows, leaders)), graph
        prev_graph.discard()

    labels = (
        leader_history.pop() if leader_history else graph.rows.toDF("node", "label")
    )
    for leaders in reversed(leader_history):
        label_lookup = Lookup(labels.toDF("label", "final_label"), ["label"])
        labels = join_lookups(leaders, label_lookup, spread_by=["node"]).select(
            "node", coalesce("final_label", "label").alias("label")
        )
    return labels


def component_totals(members: DataFrame) -> DataFrame:
    """Return the ``component_id`` (minimum node) and ``component_size`` for each ``label``."""
    return members.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )


def with_component_totals(members: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with the `component_totals` for that label."""
    totals_lookup = Lookup(component_totals(members), ["label"])
    return join_lookups(members, totals_lookup, spread_by=["node"]).drop("label")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node in any of its task-local components."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            ranks, first_indices, endpoints = np.unique(
                np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch(
                {"node": nodes, "offer": nodes[root], "rank": ranks[root]}
            )

    # Hashing a single 64-bit integer is collision-free, so every node has a unique rank.
    ranked = edges.select(
        "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in "ab")
    )
    candidates = ranked.mapInArrow(
        find_local_leaders, "node bigint, offer bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("offer", "rank").alias("label"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    lookups = [
        Lookup(leaders.toDF(side, f"{side}_leader"), [side], "inner") for side in "ab"
    ]
    relabelled = join_lookups(edges, *lookups, spread_by=["a", "b"]).filter(
        "a_leader <> b_leader"
    )
    pairs = relabelled.select(
        least("a_leader", "b_leader"), greatest("a_leader", "b_leader")
    )
    return pairs.toDF("a", "b").distinct()
