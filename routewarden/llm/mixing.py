"""Mix sources to target weights by systematic sampling.

Within a source, documents occupy consecutive intervals whose length is their expected copy count.
All intervals are shifted by one random offset, and a document is emitted once per integer in its
interval, so its copy count is the expected value rounded up or down. Because documents are sorted
by size, each source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from routewarden.llm.columns import pack_row, unpack_row
from routewarden.llm.staging import stage
from routewarden.operators.lookup import Lookup, join_lookups

# Number of salt buckets per source and size, so that tasks can compute prefix sums in parallel.
_RUNS = 1024
_SIZES_PER_BAND = 256
_EXACT_DECIMAL_TYPE = "decimal(18, 12)"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``docs``, unchanged, once per copy assigned by `plan_mix`."""
    plan = _build_mix_plan(docs, weights, size, max_epochs, seed).filter("copies > 0")
    return unpack_row(plan.select("row", explode(sequence(lit(1), "copies"))))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add per-source ``source_size`` and ``target`` and per-row ``copies`` columns to ``docs``.

    ``weights`` has ``source`` and ``weight`` columns; see `compute_source_targets`. A null source
    is treated as a regular source, and a null size as 0. Duplicate rows count as separate
    documents. The result is deterministic for the same rows and seed, regardless of partitioning.
    Output columns overwrite input columns of the same name. Empty input returns no rows.
    """
    plan = _build_mix_plan(docs, weights, size, max_epochs, seed)
    return unpack_row(
        plan, **{name: col(name) for name in ("source_size", "target", "copies")}
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit(list(weights)), source_index % len(weights))
    return docs.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by allocating the total ``source_size`` by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    among the uncapped sources. Sources without a positive weight get a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        n_capped, remaining_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(col("source_size") - when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * size_per_weight))
        size_per_weight = remaining_size / uncapped_weight
        prev_n_capped = n_capped


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, size: Column, max_epochs: float, seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("source")
    rows = pack_row(
        docs, source_key, coalesce(size.cast("bigint"), lit(0)).alias("size")
    )
    rows = rows.withColumn("lot", xxhash64(lit(seed), col("row").cast("string")))
    rows = rows.withColumns(
        {"band": floor(col("size") / _SIZES_PER_BAND), "run": pmod("lot", lit(_RUNS))}
    )
    bucket_keys = ["source", "band", "size", "run"]
    buckets = stage(rows.groupBy(*bucket_keys).count()).rows

    source_sizes = buckets.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(source_key).agg(F.sum("weight").alias("weight"))
    sources = compute_source_targets(
        stage(source_sizes.join(source_weights, "source", "left")).rows, max_epochs
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9
    sources = sources.withColumns(
        {
            "expected": expected_copies.cast(_EXACT_DECIMAL_TYPE),
            "offset": offset.cast(_EXACT_DECIMAL_TYPE),
        }
    )

    buckets = join_lookups(
        _with_prefix_sum(buckets, bucket_keys),
        Lookup(sources, ["source"]),
        spread_by=bucket_keys,
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("lot")
    )
    # The expected copy count is constant within a source, so its prefix sum is rank * expected.
    interval_end = col("offset") + col("place").cast("decimal(15, 0)") * col("expected")
    copies = floor(interval_end) - floor(interval_end - col("expected"))
    ranked = rows.join(buckets, bucket_keys).withColumn("place", rank)
    return ranked.withColumn("copies", copies.cast("int"))


def _with_prefix_sum(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``count`` per first key, ordered by the rest.

    The sum is computed one key level at a time to keep every window partition small.
    """
    *parent_keys, order_key = keys
    window = Window.partitionBy(*parent_keys).orderBy(order_key)
    local_sums = counts.withColumn("before", F.sum("count").over(window) - col("count"))
    if len(parent_keys) == 1:
        return local_sums
    parent_sums = _with_prefix_sum(
        counts.groupBy(*parent_keys).agg(F.sum("count").alias("count")), parent_keys
    )
    joined = local_sums.join(
        parent_sums.select(*parent_keys, col("before").alias("above")), parent_keys
    )
    return joined.withColumn("before", col("before") + col("above")).drop("above")
