"""Single-linkage clustering by distance, without all-pairs comparisons in dense regions.

Space is divided into cubic grid cells whose diagonal equals the distance threshold, so all points
in a cell are linked and act as a single node. Two nearby cells are linked if their representative
points are within the threshold, and are ruled out if their bounding boxes are farther apart. Only
the unresolved pairs are re-evaluated, on successively finer grids, until none remain. A million
co-located points therefore reduce to one row.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
)

from routewarden.functions.geo import AXES, euclidean_norm
from routewarden.operators.components import component_labels
from routewarden.operators.keys import union_all
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.workspace import materialize, materialize_if_large, snapshot

# Neighbour search joins on blocks of 2^3 cells per axis; refinement creates 2^2 subcells per axis.
_BLOCK_BITS = 3
_REFINE_BITS = 2


def cluster_by_proximity(
    points: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    """Assign a cluster ``label`` to each ``node`` based on its ``x``, ``y``, ``z`` coordinates.

    Points at most ``threshold`` apart are always linked. Points up to ``tolerance`` farther apart
    may also be linked.
    """
    max_distance = threshold + tolerance
    cell_size = max_distance / math.sqrt(len(AXES))
    points = points.select(
        "node", *((col(axis) / cell_size).alias(axis) for axis in AXES)
    )
    cells = materialize(_aggregate_grid_cells(points, level=0))
    edges = _find_linked_cells(
        points, cells, (threshold + tolerance / 2) / cell_size, max_distance / cell_size
    )

    nodes = cells.select("cube", col("box.node").alias("node"))
    labels = nodes.join(component_labels(edges), "node", "left").select(
        "cube", coalesce("label", "node").alias("label")
    )
    point_cells = points.select("node", _grid_cell(level=0).alias("cube"))
    return join_lookups(
        point_cells, Lookup(labels, ["cube"], "inner"), spread_by=["node"]
    ).drop("cube")


def _grid_cell(level: int) -> Column:
    scale = 2 ** (_REFINE_BITS * level)
    return struct(*(floor(col(axis) * scale).alias(axis) for axis in AXES))


def _parent_cell(cell_col: str, bits: int) -> Column:
    return struct(
        *(shiftright(f"{cell_col}.{axis}", bits).alias(axis) for axis in AXES)
    )


def _aggregate_grid_cells(points: DataFrame, level: int) -> DataFrame:
    """Aggregate points into one row per non-empty grid cell (``cube``).

    ``box`` holds the bounding box and the cell's representative: its minimum node and that node's
    coordinates.
    """
    aggs = [F.min("node").alias("node")]
    for axis in AXES:
        aggs += [
            min_by(axis, "node").alias(axis),
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
        ]
    grouped = points.withColumn("cube", _grid_cell(level)).groupBy("cube")
    return grouped.agg(struct("cube", *aggs).alias("box"))


def _min_box_distance(left_col: str, right_col: str) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return euclidean_norm(
        *(
            greatest(
                col(f"{left_col}.low_{axis}") - col(f"{right_col}.high_{axis}"),
                col(f"{right_col}.low_{axis}") - col(f"{left_col}.high_{axis}"),
                lit(0.0),
            )
            for axis in AXES
        )
    )


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, threshold: float, max_distance: float
) -> DataFrame:
    """Return edges (``a``, ``b``) between linked cells, each identified by its minimum node."""
    is_candidate = _min_box_distance("one", "other") <= threshold
    is_linked = (
        euclidean_norm(*(col(f"one.{axis}") - col(f"other.{axis}") for axis in AXES))
        <= max_distance
    )
    pairs = _find_neighbour_cells(cells, threshold).filter(is_candidate)
    edges = []
    for level in count(1):
        evaluated = snapshot(
            pairs.withColumn("linked", is_linked), open=count_if(~col("linked"))
        )
        edges.append(evaluated.rows.filter("linked").select("a", "b"))
        if not evaluated.metrics["open"]:
            return union_all(edges).distinct()
        linked_lookup = Lookup(edges[-1].distinct(), ["a", "b"], "left_anti")
        unresolved = join_lookups(
            evaluated.rows, linked_lookup, spread_by=["one.node", "other.node"]
        )
        pairs = _refine_candidate_pairs(unresolved, points, level, is_candidate)


def _find_neighbour_cells(cells: DataFrame, threshold: float) -> DataFrame:
    """Pair each cell with those in blocks within ``threshold``. A block has at most 512 cells."""
    left = cells.select(col("box").alias("one"))
    for axis in AXES:
        low, high = (
            col(f"one.low_{axis}") - threshold,
            col(f"one.high_{axis}") + threshold,
        )
        blocks = sequence(
            *(shiftright(floor(bound), _BLOCK_BITS) for bound in (low, high))
        )
        left = left.withColumn(axis, explode(blocks))
    right = cells.select(
        col("box").alias("other"), _parent_cell("cube", _BLOCK_BITS).alias("at")
    )
    return (
        left.join(right.select("other", "at.*"), list(AXES))
        .select(
            col("one.node").alias("a"), col("other.node").alias("b"), "one", "other"
        )
        .filter("a < b")
    )


def _refine_candidate_pairs(
    pairs: DataFrame, points: DataFrame, level: int, is_candidate: Column
) -> DataFrame:
    """Subdivide both cells of each pair and keep the subcell pairs that could still be linked."""
    parent_cells = pairs.select(
        explode(array("one.cube", "other.cube")).alias("whole")
    ).distinct()
    candidate_points = join_lookups(
        points.withColumn("whole", _grid_cell(level - 1)),
        Lookup(parent_cells, ["whole"], "left_semi"),
        spread_by=["node"],
    )
    subcells = _aggregate_grid_cells(candidate_points, level).select(
        _parent_cell("cube", _REFINE_BITS).alias("whole"), "box"
    )
    subcells = materialize_if_large(subcells)
    for side, opposite_side in (("one", "other"), ("other", "one")):
        pairs = join_lookups(
            pairs.withColumn("whole", col(f"{side}.cube")).drop(side),
            Lookup(
                subcells.withColumnRenamed("box", side),
                ["whole"],
                "inner",
                where=is_candidate,
            ),
            spread_by=[f"{opposite_side}.node"],
        ).drop("whole")
    return pairs
