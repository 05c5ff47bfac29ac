"""PageRank with a guaranteed relative error bound for every node.

Scores are proportional to the solution of y = 1 + Ay, where A distributes each node's damped score
evenly over its outgoing edges. Dangling nodes redistribute their score uniformly, which only
rescales y. No iteration therefore needs a global sum, and a block of several iterations runs as a
single query plan.

A block maps y to b + By, with b and B non-negative. If no entry changes by more than e times b,
every entry has a relative error of at most e; this is the convergence criterion. It holds for any
y, so each block can start from the best linear combination of the last few iterates (Anderson
acceleration), which saves about a third of the passes over the edges.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, lit, pmod

from routewarden.functions.vectors import projection
from routewarden.operators.keys import count_by
from routewarden.operators.lookup import HotKeys, Lookup, sample_keys, join_lookups
from routewarden.workspace import Snapshot, snapshot

_STEPS_PER_BLOCK = 4
_BLENDED_RESULTS = 5
# Fall back to plain iteration, which always converges, in case Anderson acceleration stalls.
_BLENDED_BLOCKS = 20
_EDGES_PER_ROW = 1000
_LEAST_EDGES_PER_PARTITION = 100_000
_MAX_EDGES_PER_PARTITION = 8_000_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the ``out_degree`` and PageRank ``score`` of each ``node``. Scores sum to 1.

    ``edges`` must contain distinct (``origin``, ``node``) pairs.
    """
    graph = snapshot(edges)
    degrees = count_by(graph.rows, ["origin"], "out_degree")
    num_cores = nodes.sparkSession.sparkContext.defaultParallelism
    partitions = _choose_partition_count(graph.row_count, num_cores)
    hot = HotKeys.find(sample_keys(graph.rows), ["origin"], partitions=partitions)
    adjacency = (
        _build_adjacency_lists(nodes, graph.rows, degrees, hot, damping)
        .repartition(partitions, *hot.join_columns)
        .persist()
    )
    try:
        # Spark only knows the partitioning of a cache once it has been materialized.
        adjacency.count()
        scores = _iterate(
            nodes, adjacency, hot, partitions, 1 / (1 - damping), tolerance
        )
    finally:
        adjacency.unpersist()
    return (
        scores.join(degrees.withColumnRenamed("origin", "node"), "node", "left")
        .fillna(0, "out_degree")
        .select("node", "out_degree", "score")
    )


def _choose_partition_count(edge_count: int, num_cores: int) -> int:
    """Return the fewest partitions that keep the cores busy and per-task aggregation state small.

    In every iteration, each partition shuffles one partial sum per destination node. With too many
    partitions, this approaches one shuffled row per edge.
    """
    parallelism = min(num_cores, 1 + edge_count // _LEAST_EDGES_PER_PARTITION)
    return max(parallelism, 1 + edge_count // _MAX_EDGES_PER_PARTITION)


def _build_adjacency_lists(
    nodes: DataFrame, edges: DataFrame, degrees: DataFrame, hot: HotKeys, damping: float
) -> DataFrame:
    """Group each origin's ``targets`` into bounded-length arrays with a per-edge ``weight``."""
    with_degrees = join_lookups(
        edges, Lookup(degrees, ["origin"], "inner"), spread_by=["node"]
    )
    bucket = pmod(F.hash("node"), ceil(col("out_degree") / _EDGES_PER_ROW))
    adjacency = (
        hot.deal(with_degrees, ["node"])
        .groupBy(*hot.join_columns, "out_degree", bucket)
        .agg(collect_list("node").alias("targets"))
        .select(
            *hot.join_columns, "targets", (damping / col("out_degree")).alias("weight")
        )
    )
    # Zero-weight self-loops keep every node in the output of each iteration.
    self_loops = nodes.selectExpr(
        "node AS origin", "array(node) AS targets", "0D AS weight"
    )
    return adjacency.unionByName(hot.deal(self_loops, ["origin"]))


def _iterate(
    nodes: DataFrame,
    lists: DataFrame,
    hot: HotKeys,
    tasks: int,
    guess: float,
    tolerance: float,
) -> DataFrame:
    """Run iteration blocks until convergence and return the normalised scores.

    Block ``n`` adds the iterate ``y<n>`` and its residual ``moved<n>``, as a multiple of b.
    """
    initial = nodes.select("node", lit(guess).alias("y0"), lit(0.0).alias("b"))
    results = _run_iteration_block(initial, lists, hot, tasks).withColumn(
        "start", lit(guess)
    )
    state = None
    for block in count():
        recent = range(max(0, block - _BLENDED_RESULTS + 1), block + 1)
        state, prev_state = _store(results, recent), state
        if prev_state:
            prev_state.discard()
        low = min(state.metrics["low"] or 0, 0)
        high = max(state.metrics["high"] or 0, 0)
        if high - low <= tolerance * (1 - high):
            score = col(f"y{block}") / state.metrics["total"]
            return state.rows.select("node", score.alias("score"))
        next_guess = (
            _extrapolate_scores(state, recent)
            if block < _BLENDED_BLOCKS
            else col(f"y{block}")
        )
        block_input = state.rows.withColumn("start", next_guess)
        vectors = block_input.select("node", col("start").alias(f"y{block + 1}"))
        results = _run_iteration_block(vectors, lists, hot, tasks).join(
            block_input, "node"
        )


def _run_iteration_block(
    vectors: DataFrame, lists: DataFrame, hot: HotKeys, tasks: int
) -> DataFrame:
    """Apply y = 1 + Ay repeatedly to each score column, shuffling the scores but not the edges."""
    score_cols = vectors.columns[1:]
    contribution_exprs = [f"{y} * weight AS {y}" for y in score_cols]
    score_aggs = [F.expr(f"1 + sum({y}) AS {y}") for y in score_cols]
    for _ in range(_STEPS_PER_BLOCK):
        replicated = hot.copy(vectors.withColumnRenamed("node", "origin"))
        build_side = replicated.repartition(tasks, *hot.join_columns).hint(
            "shuffle_hash"
        )
        contributions = lists.join(build_side, hot.join_columns).selectExpr(
            "explode(targets) AS node", *contribution_exprs
        )
        vectors = contributions.groupBy("node").agg(*score_aggs)
    return vectors


def _store(results: DataFrame, recent: range) -> Snapshot:
    """Snapshot the recent iterates along with their convergence metrics.

    Earlier iterates are only used for extrapolation, so it is enough to store each as a
    single-precision delta (``gap``) from the latest.
    """
    *prev_blocks, block = recent
    history_exprs = [
        f"float(gap{n} + (y{block - 1} - y{block})) AS gap{n}" for n in prev_blocks
    ]
    history_exprs += [f"float(moved{n}) AS moved{n}" for n in prev_blocks]
    latest_exprs = [
        f"y{block}",
        f"0F AS gap{block}",
        f"(y{block} - start) / b AS moved{block}",
    ]
    dot_products = {
        f"dot{m}_{n}": f"sum(double(moved{m}) * moved{n})"
        for m in recent
        for n in recent
    }
    return snapshot(
        results.selectExpr("node", "b", *history_exprs, *latest_exprs),
        low=F.min(f"moved{block}"),
        high=F.max(f"moved{block}"),
        total=F.sum(f"y{block}"),
        **{name: F.expr(expr) for name, expr in dot_products.items()},
    )


def _extrapolate_scores(state: Snapshot, recent: range) -> Column:
    """Combine the recent iterates using weights that sum to 1 and minimise the residual."""
    gram = np.array([[state.metrics[f"dot{m}_{n}"] for n in recent] for m in recent])
    weights = np.linalg.solve(
        gram + 1e-10 * np.diag(np.diag(gram)), np.ones(len(recent))
    )
    delta_cols = [f"gap{n}" for n in recent]
    return col(f"y{recent[-1]}") + projection(delta_cols, weights / weights.sum())
