"""Low-cost estimates and samples for exploring a very large routes table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    when,
    xxhash64,
)

from routewarden.functions.predicates import any_null
from routewarden.operators.ranking import top_n_per_group
from routewarden.plans.volume import count_routes_by_foreign_key
from routewarden.schemas import AIRLINE, AIRPORT_PAIR, SOURCE

# 2^13 registers give a standard error of about 1.15 percent, and far less at low cardinality.
_SKETCH_BITS = 13


def estimate_airline_reach(routes: DataFrame) -> DataFrame:
    """Count each airline's routes and estimate its distinct airports and pairs with HyperLogLog."""
    airport_sketches = [hll_sketch_agg(id_col, _SKETCH_BITS) for id_col in AIRPORT_PAIR]
    pair_hash = when(~any_null(AIRPORT_PAIR), xxhash64(*AIRPORT_PAIR))
    return routes.groupBy("airline_id").agg(
        count("*").alias("route_count"),
        hll_sketch_estimate(hll_union(*airport_sketches)).alias("approx_airports"),
        hll_sketch_estimate(hll_sketch_agg(pair_hash, _SKETCH_BITS)).alias(
            "approx_pairs"
        ),
    )


def find_busiest_airports(routes: DataFrame, share: float = 0.002) -> DataFrame:
    """Find departure airports with at least ``share`` of all routes that have a non-null source.

    This scans a single column once and pre-aggregates counts per airport in each task, which is
    exact and faster than Spark's frequent-items sketch.
    """
    counts = count_routes_by_foreign_key(
        routes, SOURCE, "approx_routes", drop_null_keys=True
    )
    with_total = counts.withColumn(
        "all_routes", counts.agg(F.sum("approx_routes")).scalar()
    )
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    return with_total.filter(
        col("approx_routes") * denominator >= col("all_routes") * numerator
    )


def sample_routes_for_review(
    routes: DataFrame, per_airline: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``per_airline`` routes for each airline.

    ``sample_weight`` is the number of routes each sampled row represents. Sampling uses a seeded
    hash of the route ID, so it is deterministic regardless of input order.
    """
    sample_hash = xxhash64(lit(seed), "route_id").alias("lot")
    candidates = routes.select("route_id", "airline_id", sample_hash)
    sampled = top_n_per_group(
        candidates, ["airline_id"], ["lot", "route_id"], per_airline
    )
    stratum_sizes = count_routes_by_foreign_key(
        routes, AIRLINE, "size"
    ).withColumnRenamed("airline_id", "stratum")
    weight = col("size") / least("size", lit(per_airline))
    return sampled.join(stratum_sizes, equal_null("airline_id", "stratum")).select(
        "route_id", "airline_id", weight.alias("sample_weight")
    )
