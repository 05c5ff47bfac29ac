"""Find near-duplicate embeddings: list-decode to spherical-cap filters, join on them, then verify.

The filter join shuffles a compact sign sketch instead of the full vector. Vectors are fetched only
for the few postings with a candidate match, and every link is verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from routewarden.llm.batches import unflatten_lists, slice_by_size
from routewarden.llm.cap_filters import ProductCode, max_hamming_distance
from routewarden.llm.columns import digest
from routewarden.llm.links import (
    CHUNK_LOAD,
    neighbourhoods_to_regions,
    deduplicate_items,
    find_linked_components,
)
from routewarden.llm.neighbourhoods import (
    filter_candidate_postings,
    build_neighbourhoods,
)
from routewarden.llm.staging import leaves_only_its_result, stage
from routewarden.operators.lookup import Lookup, sample_keys, join_lookups

_VECTORS_PER_BATCH = 500


@leaves_only_its_result
def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    filters_per_vector: int = 24,
    seed: int = 0,
    chunk_load: int = CHUNK_LOAD,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, share a filter
    and have a cosine similarity of at least ``min_cosine``. With the defaults, recall exceeds 99%
    at the threshold and approaches 100% for closer pairs; a lower threshold needs more
    ``filters_per_vector``. ``component_id`` is the minimum ID in the component, and rows with that
    ID are kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows count as separate vectors; a null ID is never the
    minimum. Extra columns are ignored. Empty input produces no rows.
    """
    value = col("embedding")
    is_finite = forall(value, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(value, lambda x: x != 0)
    dedup_key = digest(value).withField("space", xxhash64("label", size(value)))
    rows = vectors.select(
        col("vec_id").alias("id"),
        when(is_valid, dedup_key).alias("digest"),
        value.alias("value"),
    )
    items = deduplicate_items(rows.filter("digest IS NOT NULL"))

    decoded = stage(_assign_filters_and_sketches(items, filters_per_vector, seed)).rows
    hamming_distance = expr(
        "bit_count(own.high ^ other.high) + bit_count(own.low ^ other.low)"
    )
    is_candidate = hamming_distance <= max_hamming_distance(min_cosine)
    candidates = filter_candidate_postings(
        _build_postings(decoded), is_candidate, _build_postings(sample_keys(decoded))
    )

    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    groups = find_linked_components(
        items,
        neighbourhoods_to_regions(build_neighbourhoods(candidates), items),
        compare=lambda left, right: _normalize_vectors(left)
        @ _normalize_vectors(right).T
        >= min_cosine,
        within_half=lambda a, b: _cosine_similarity(a, b).between(half_angle_cosine, 2),
        chunk_load=chunk_load,
    )
    joined = join_lookups(
        rows.drop("value"), Lookup(groups, ["digest"]), spread_by=["id"]
    )
    component_id = coalesce("component_id", "id")
    return joined.select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _assign_filters_and_sketches(
    items: DataFrame, filters_per_vector: int, seed: int
) -> DataFrame:
    """Compute the matching ``filters`` and sign sketch (``high``, ``low``) for each ``node``."""
    n_items = items.count()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {}
        for batch in batches:
            dims = batch["value"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                if dim not in codes:
                    codes[dim] = ProductCode.draw(
                        dim, n_items, filters_per_vector, seed
                    )
                dim_batch = batch.filter(dims == dim)
                for chunk in slice_by_size(
                    dim_batch, np.ones(len(dim_batch), int), _VECTORS_PER_BATCH
                ):
                    unit_vectors = _normalize_vectors(chunk["value"])
                    filters = unflatten_lists(*codes[dim].decode(unit_vectors))
                    columns = [
                        chunk["node"],
                        chunk["space"],
                        *codes[dim].sketch(unit_vectors).T,
                    ]
                    yield pa.record_batch([*columns, filters], column_names)

    column_names = ["node", "space", "high", "low", "filters"]
    return items.select("node", "digest.space", "value").mapInArrow(
        decode_partition,
        "node bigint, space bigint, high bigint, low bigint, filters array<bigint>",
    )


def _build_postings(decoded: DataFrame) -> DataFrame:
    exploded = decoded.withColumn("filter", explode("filters"))
    join_key = xxhash64("space", "filter").alias("key")
    return exploded.select(join_key, "node", "high", "low", lit(True).alias("indexed"))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarity(a: Column, b: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(a, b), sqrt(dot(a, a)) * sqrt(dot(b, b)))
