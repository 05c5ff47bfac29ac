"""A PageRank iteration shuffles a few partial sums per node, regardless of partition count."""

import pytest

from routewarden.operators import pagerank
from tests.rows import settings, values
from tests.task_metrics import recorded_tasks


def test_iterations_shuffle_far_fewer_rows_than_edges(spark, tmp_path, monkeypatch):
    node_count = 40 * (spark.sparkContext.defaultParallelism + 1)
    nodes = spark.range(node_count).toDF("node")
    edges = nodes.toDF("origin").crossJoin(nodes).filter("origin <> node")
    shuffle_row_counts = []
    original_iterate = pagerank._iterate

    def iterate_spy(nodes, adjacency_lists, *args):
        adjacency_lists.count()
        with recorded_tasks(spark, tmp_path) as tasks:
            scores = original_iterate(nodes, adjacency_lists, *args)
        shuffle_row_counts.extend(task.rows_sent for task in tasks)
        return scores

    monkeypatch.setattr(pagerank, "_iterate", iterate_spy)
    monkeypatch.setattr(pagerank, "_LEAST_EDGES_PER_PARTITION", 100)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        scores = values(pagerank.pagerank(nodes, edges), "score")
    assert scores == pytest.approx([1 / node_count] * node_count)
    assert sum(shuffle_row_counts) < node_count * (node_count - 1) / 4


def test_only_latest_result_is_stored_in_double_precision(spark, monkeypatch):
    node_count = 10
    nodes = spark.range(node_count).toDF("node")
    chain_edges = spark.range(node_count - 1).selectExpr(
        "id AS origin", "id + 1 AS node"
    )
    double_column_counts = []
    original_snapshot = pagerank.snapshot

    def snapshot_spy(rows, **metrics):
        double_column_counts.append(sum(dtype == "double" for _, dtype in rows.dtypes))
        return original_snapshot(rows, **metrics)

    monkeypatch.setattr(pagerank, "snapshot", snapshot_spy)
    scores = dict(
        pagerank.pagerank(nodes, chain_edges).select("node", "score").collect()
    )
    closed_form = [1 - 0.85 ** (node + 1) for node in range(node_count)]
    assert scores == pytest.approx(
        {n: y / sum(closed_form) for n, y in enumerate(closed_form)}, 1e-3
    )
    assert len(double_column_counts) > 3
    assert max(double_column_counts) == 3
