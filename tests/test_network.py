"""Test the graph, clustering and similarity operators against brute-force implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from routewarden.operators import paths, set_similarity
from routewarden.plans import geography, network
from routewarden.queries.network import airport_pagerank
from routewarden.schemas import AIRPORTS
from routewarden.session import create_local_df
from routewarden.sources.parquet import ParquetFolder
from tests.rows import (
    collect_multiset,
    haversine_km,
    collect_dict,
    make_parents,
    make_records,
    make_routes,
    values,
)

INVALID_EDGES = [(1, 1), (1, None), (None, 2), (1, 10**9), (10**9, 2)]


def create_graph_dfs(spark, nodes, edges):
    routes = make_routes(spark, [(None, *edge) for edge in [*edges, *INVALID_EDGES]])
    return routes, make_parents(spark, nodes).airports


def generate_random_edges(num_nodes: int, num_edges: int) -> list:
    rng = random.Random(num_edges)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def shuffled(nodes) -> list:
    return random.Random(0).sample(nodes, len(nodes))


def to_bidirectional_edges(edges) -> list:
    return [edge for a, b in edges for edge in ((a, b), (b, a))]


def reference_shortest_distances(start, edges) -> dict:
    adjacency = defaultdict(list)
    for origin, target in edges:
        adjacency[origin].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def reference_connected_components(nodes, undirected_edges) -> dict:
    """Map each node to the minimum node ID and the size of its connected component."""
    components = {}
    edges = to_bidirectional_edges(undirected_edges)
    for node in sorted(nodes):
        if node not in components:
            members = reference_shortest_distances(node, edges)
            components |= dict.fromkeys(members, (node, len(members)))
    return components


def reference_pagerank(nodes, edges) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for origin, target in edges:
        if origin != target and origin in node_index and target in node_index:
            transitions[node_index[target], node_index[origin]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_of_sparse_star_and_chain_graphs(spark, no_broadcast):
    nodes = range(3400)
    star = [(1899, leaf) for leaf in range(400, 1899)]
    edges = (
        generate_random_edges(400, 200)
        + star
        + list(pairwise(shuffled(range(1900, 3400))))
    )
    assert set(
        collect_multiset(
            network.find_network_components(*create_graph_dfs(spark, nodes, edges))
        )
    ) == {
        (node, component_id, size, component_id == 400)
        for node, (component_id, size) in reference_connected_components(
            nodes, edges
        ).items()
    }


@pytest.mark.parametrize(
    "legs",
    [
        generate_random_edges(600, 900),
        [*pairwise([5, *shuffled(range(20, 600)), 0])],
        [
            *to_bidirectional_edges(pairwise([5, *shuffled(range(20, 600))])),
            (6, 300),
            (400, 7),
        ],
    ],
    ids=["random", "one-way ring", "two-way chain with side entries"],
)
def test_reachability_converges_in_few_iterations(spark, monkeypatch, legs):
    legs = legs + to_bidirectional_edges((0, leaf) for leaf in range(1, 20))
    calls, original = [], paths._improve
    monkeypatch.setattr(
        paths, "_improve", lambda *args: calls.append(1) or original(*args)
    )
    from_hub = reference_shortest_distances(0, legs)
    to_hub = reference_shortest_distances(0, [leg[::-1] for leg in legs])
    assert set(
        collect_multiset(
            network.compute_hub_reachability(*create_graph_dfs(spark, range(600), legs))
        )
    ) == {(node, 0, from_hub.get(node), to_hub.get(node)) for node in range(600)}
    assert len(calls) < 40


@pytest.mark.parametrize(
    ("shape", "shard_size"), [("ladder", 10**6), ("ladder", 700), ("chain", 300)]
)
def test_high_diameter_graphs_converge_quickly_across_shards(
    spark, monkeypatch, shape, shard_size
):
    if shape == "ladder":
        edges = [(node, node + 2) for node in range(998)] + [
            (2 * i, 2 * i + 1) for i in range(500)
        ]
    else:
        edges = pairwise([0, *random.Random(0).sample(range(1, 400), 399)])
    edges = to_bidirectional_edges(edges)
    calls, original = [], paths._improve
    monkeypatch.setattr(
        paths, "_improve", lambda *args: calls.append(1) or original(*args)
    )
    edges_df = create_local_df(
        spark, [(1, *edge) for edge in edges], "search int, origin long, node long"
    )
    distances_df = paths.shortest_path_lengths(
        edges_df, edges_df.selectExpr("search", "0L AS node").limit(1), shard_size
    )
    assert collect_dict(distances_df, "node", "legs") == reference_shortest_distances(
        0, edges
    )
    assert len(calls) < 20


def test_hub_selection_counts_self_loops_and_ignores_unknown_endpoints(spark):
    routes, airports = create_graph_dfs(spark, [0, 1, 2], [(2, 2), (2, 2)])
    assert set(
        values(network.compute_hub_reachability(routes, airports), "hub_id")
    ) == {2}


def test_pagerank_with_skewed_hub_dangling_nodes_and_cycles(spark, no_broadcast):
    nodes = range(300)
    edges = (
        generate_random_edges(100, 150)
        + [(0, leaf) for leaf in range(200)]
        + [(0, 1)] * 50
    )
    edges += [
        *pairwise(range(199, 290)),
        (289, 288),
        (291, 292),
        (292, 291),
        (293, 291),
    ]
    pagerank_df = network.compute_airport_pagerank(
        *create_graph_dfs(spark, nodes, edges)
    )
    scores = collect_dict(pagerank_df, "airport_id", "score")
    assert scores == pytest.approx(reference_pagerank(nodes, edges), 1e-3)
    assert collect_dict(pagerank_df, "airport_id", "out_degree") == {
        node: len({b for a, b in edges if a == node != b}) for node in nodes
    }


def test_pagerank_matches_reference_on_sample_data(spark, data_dir):
    data = ParquetFolder(spark, data_dir)
    edges = collect_multiset(data.routes, "source_airport_id", "destination_airport_id")
    scores = collect_dict(airport_pagerank(spark, data_dir), "airport_id", "score")
    assert scores == pytest.approx(
        reference_pagerank(values(data.airports, "airport_id"), edges), 1e-3
    )


@pytest.mark.parametrize("limit_km", [0, 1, 40])
def test_clusters_airports_in_dense_areas_at_poles_and_across_antimeridian(
    spark, limit_km
):
    rng = random.Random(2)
    points = [(50 + rng.random() / 5, 8 + rng.random() / 3) for _ in range(500)]
    points += [(rng.random() / 10, rng.choice([-1, 1]) * 179.997) for _ in range(12)]
    points += [(90 - rng.random() / 30, rng.uniform(-180, 180)) for _ in range(40)]
    points += [(-90, 10), (-90, -120), *[(10, 10)] * 50]
    for lat_gap, lon in ((0.008993, 20), (0.008994, 21)):
        points += [
            (20 + offset, lon + i / 20_000)
            for offset in (0, lat_gap)
            for i in range(80)
        ]
    points = [tuple(Decimal(f"{degrees:.6f}") for degrees in point) for point in points]
    invalid_points = [(0, 0), (0, 0), (91, 0), (91, 0), (10, 370), (10, None)]

    rows = [(i, *point) for i, point in enumerate(points + invalid_points)]
    airports = make_records(spark, AIRPORTS, "airport_id latitude longitude", rows)
    pairs = combinations(range(len(points)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if haversine_km(points[a], points[b]) <= limit_km + 1e-9
    ]
    assert set(
        collect_multiset(geography.cluster_duplicate_airports(airports, limit_km))
    ) == {
        (node, cluster_id, size)
        for node, (cluster_id, size) in reference_connected_components(
            range(len(points)), edges
        ).items()
        if size > 1
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1])
def test_similar_sets_match_brute_force_jaccard(spark, no_broadcast, threshold):
    rng, sets = random.Random(3), []
    for _ in range(40):
        base = rng.sample(
            range(1, rng.choice([700, 5000])), rng.choice([3, 6, 30, 600])
        )
        for sample_fraction in (1, 1, 0.7, 0.5, 0.4):
            sets.append({0} | {item for item in base if rng.random() < sample_fraction})
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members_df = create_local_df(spark, rows + rows[:100], "set_id bigint, item bigint")
    assert set(
        collect_multiset(
            set_similarity.find_similar_sets(members_df, threshold, min_size=5)
        )
    ) == {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 5
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    }


def test_identical_sets_are_deduplicated_before_similarity_search(spark, monkeypatch):
    candidate_counts = []
    original = set_similarity._with_shared_count

    def spy_with_shared_count(candidates_df, members_df):
        candidate_counts.append(candidates_df.count())
        return original(candidates_df, members_df)

    monkeypatch.setattr(set_similarity, "_with_shared_count", spy_with_shared_count)
    members_df = spark.range(1, 1000 * 40).selectExpr(
        "id div 40 AS set_id", "id % 40 AS item"
    )
    pair_counts_df = (
        set_similarity.find_similar_sets(members_df, 0.5)
        .groupBy("shared_count")
        .count()
    )
    assert collect_dict(pair_counts_df, "shared_count", "count") == {
        39: 999,
        40: 999 * 998 // 2,
    }
    assert candidate_counts == [1]
