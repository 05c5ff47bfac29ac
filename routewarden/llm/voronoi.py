"""A recursive similarity join in the metric space of sets under Jaccard distance.

Based on Jacox and Samet (TODS 2008) and Silva and Reed (SIGMOD 2012). Some members of a region are
chosen as pivots, and each member is assigned to the Voronoi cell of its nearest pivot (its home
cell). By the triangle inequality, a set can be within the distance threshold e of a set assigned
to a cell only if

- it is at most 2e farther from the cell's pivot than from its own nearest pivot, and
- it is at most e farther from the cell's pivot than the farthest set assigned to that cell.

The sets in this window are replicated to the cell, which then becomes an independent region. Spark
partitions regions this way until each fits in a task, and the task continues splitting locally.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    row_number,
    size,
    transform,
    xxhash64,
)

from routewarden.llm.jaccard import Threshold
from routewarden.llm.links import find_linked_components, intersection_sizes
from routewarden.llm.staging import stage
from routewarden.operators.lookup import Lookup, join_lookups

_PIVOTS = 8
_SETS_PER_PIVOT = 4
_MIN_SPLIT_SIZE = 16
# Split only if at most this fraction of the work remains; in a dense cluster windows prune nothing.
_SPLIT_RATIO_THRESHOLD = 0.75
# Rounding error must only ever widen a window or defer a pair to the exact comparison.
_ROUNDING_TOLERANCE = 1e-9


def join(
    items: DataFrame, members: DataFrame, threshold: Threshold, region_load: int
) -> DataFrame:
    """Group similar sets with `find_linked_components`, given regions that cover all links."""
    return find_linked_components(
        items,
        _split_large_regions(
            items, members, threshold.distance + _ROUNDING_TOLERANCE, region_load
        ),
        compare=partial(linked_sets, threshold=threshold),
        within_half=lambda a, b: _jaccard_distance(a, b)
        <= threshold.distance / 2 - _ROUNDING_TOLERANCE,
        chunk_load=region_load,
    )


def linked_sets(
    homes: pa.ListArray, others: pa.ListArray, threshold: Threshold
) -> np.ndarray:
    """Return a boolean matrix of matches between a region's home sets and ``others``."""
    reach = threshold.distance + _ROUNDING_TOLERANCE
    pivots = homes.take(
        np.arange(0, len(homes), max(_SETS_PER_PIVOT, len(homes) // _PIVOTS))
    )
    home_dists = _jaccard_distance_matrix(homes, pivots)
    other_dists = _jaccard_distance_matrix(others, pivots)
    home_cells = home_dists.argmin(axis=1)
    linked = np.zeros((len(homes), len(others)), bool)
    for cell in np.unique(home_cells):
        rows = np.flatnonzero(home_cells == cell)
        bound = (
            np.minimum(other_dists.min(axis=1) + reach, home_dists[rows, cell].max())
            + reach
        )
        window = np.flatnonzero(other_dists[:, cell] <= bound)
        if not len(window):
            continue
        cell_sets = homes.take(rows)
        candidates = others.take(window)
        if (
            len(rows) >= _MIN_SPLIT_SIZE
            and len(window) <= len(others) * _SPLIT_RATIO_THRESHOLD
        ):
            matches = linked_sets(cell_sets, candidates, threshold)
        else:
            matches = threshold.is_met(
                intersection_sizes(cell_sets, candidates),
                _pairwise_size_sums(cell_sets, candidates),
            )
        linked[np.ix_(rows, window)] = matches
    return linked


def _split_large_regions(
    items: DataFrame, members: DataFrame, reach: float, region_load: int
) -> DataFrame:
    """Split regions into Voronoi cells until each fits in a task or splitting no longer helps."""
    finished = []
    cost = (count_if("home").cast("double") * count("*")).alias("work")
    while True:
        regions = members.groupBy("region").agg(F.sum("load").alias("total"), cost)
        oversized = stage(regions.filter(col("total") > region_load))
        if not oversized.row_count:
            break
        cells = stage(
            _cells(items, _filter_by_regions(members, oversized.rows), reach)
        ).rows
        split_costs = (
            cells.groupBy("region", "cell")
            .agg(cost)
            .groupBy("region")
            .agg(F.sum("work"))
        )
        costs = oversized.rows.join(split_costs.toDF("region", "work_left"), "region")
        to_split = stage(
            costs.filter(col("work_left") <= col("work") * _SPLIT_RATIO_THRESHOLD)
        )
        if not to_split.row_count:
            break
        finished.append(_filter_by_regions(members, to_split.rows, "left_anti"))
        cells = _filter_by_regions(cells, to_split.rows).withColumn(
            "region", xxhash64("region", "cell")
        )
        members = stage(cells.select(members.columns)).rows
    return reduce(DataFrame.unionByName, finished, members)


def _cells(items: DataFrame, members: DataFrame, reach: float) -> DataFrame:
    """Assign each member to its nearest pivot's ``cell`` and to all cells whose window covers it."""
    sets = items.select("node", "value")
    rank = row_number().over(
        Window.partitionBy("region").orderBy(xxhash64("region", "node"))
    )
    ranked = members.filter("home").select("region", "node", rank.alias("draw"))
    pivots = ranked.filter(col("draw") <= _PIVOTS).join(sets, "node").groupBy("region")
    pivots = Lookup(
        stage(pivots.agg(collect_list("value").alias("pivots"))).rows, ["region"]
    )

    with_pivots = join_lookups(
        members.join(sets, "node"), pivots, spread_by=["node"], sample=lambda: members
    )
    distances = transform(
        "pivots", lambda pivot: _jaccard_distance(col("value"), pivot)
    )
    with_distances = stage(
        with_pivots.select(*members.columns, distances.alias("distances"))
    ).rows

    min_distance = array_min("distances")
    distance = col("distance")
    candidates = with_distances.select(
        "*", posexplode("distances").alias("cell", "distance")
    )
    is_nearest = col("cell") == array_position("distances", min_distance) - 1
    candidates = candidates.filter(distance <= min_distance + 2 * reach)
    candidates = candidates.withColumn("home", col("home") & is_nearest)
    radii = (
        candidates.filter("home")
        .groupBy("region", "cell")
        .agg(F.max(distance).alias("radius"))
    )
    in_window = distance <= col("radius") + reach
    radius_lookup = Lookup(radii, ["region", "cell"], "left_semi", where=in_window)
    return join_lookups(candidates, radius_lookup, spread_by=["node"]).select(
        *members.columns, "cell"
    )


def _filter_by_regions(
    members: DataFrame, regions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_lookups(
        members, Lookup(regions.select("region"), ["region"], how), spread_by=["node"]
    )


def _jaccard_distance(a: Column, b: Column) -> Column:
    return 2 - (size(a) + size(b)) / size(array_union(a, b))


def _jaccard_distance_matrix(sets: pa.ListArray, pivots: pa.ListArray) -> np.ndarray:
    overlap = intersection_sizes(pivots, sets).T
    return 1 - overlap / (_pairwise_size_sums(sets, pivots) - overlap)


def _pairwise_size_sums(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    return np.add.outer(np.diff(left.offsets), np.diff(right.offsets), dtype=np.int64)
