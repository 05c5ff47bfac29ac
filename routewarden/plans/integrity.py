"""Route integrity checks: missing references, null IDs and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    equal_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from routewarden.functions.codes import normalize_code
from routewarden.functions.predicates import any_null, any_of
from routewarden.operators.keys import count_by, find_duplicate_keys
from routewarden.operators.lookup import HotKeys, Lookup, sample_keys, join_lookups
from routewarden.plans import volume
from routewarden.plans.references import (
    PARENT_KEY,
    Parents,
    is_unknown,
    build_missing_id_filters,
    select_parent_ids,
    unpivot_route_references,
    with_missing_flags,
)
from routewarden.schemas import (
    AIRLINE,
    AIRPORT_PAIR,
    DESTINATION,
    FOREIGN_KEYS,
    ROUTE_KEY,
    SOURCE,
    ForeignKey,
)
from routewarden.sizes import sort_partition_count
from routewarden.workspace import materialize_if_large

_VARIANT_COLUMNS = ("codeshare", "stops", "equipment")
# A key that can skew a task has many thousands of routes, so a small sample is enough to detect it.
_HOT_KEY_SAMPLE_FRACTION = 0.001


def find_missing_references(
    routes: DataFrame, parent: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Return routes whose ID for ``fk`` is null or not in ``parent``. Codes are ignored."""
    missing_id_filter = build_missing_id_filters(routes, {fk: parent})[fk]
    return join_lookups(routes, missing_id_filter, spread_by=["route_id"])


def incomplete_routes(routes: DataFrame) -> DataFrame:
    """Return routes with a null airline, source or destination ID."""
    return routes.filter(any_null(ROUTE_KEY))


def count_routes_by_key(routes: DataFrame) -> DataFrame:
    """Return one row per route key with its ``route_count``."""
    return count_by(routes, ROUTE_KEY, "route_count")


def duplicate_routes(routes: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Return duplicate route keys. Nulls compare equal unless ``drop_null_keys`` excludes them."""
    return find_duplicate_keys(
        routes.dropna(subset=ROUTE_KEY) if drop_null_keys else routes, ROUTE_KEY
    )


def find_duplicate_airport_pairs(routes: DataFrame) -> DataFrame:
    """Return ordered airport pairs that have multiple routes, with each pair's airline count."""
    return (
        count_routes_by_key(routes)
        .groupBy(*AIRPORT_PAIR)
        .agg(F.sum("route_count").alias("dup_count"), count("*").alias("airline_count"))
        .filter("dup_count > 1")
    )


def find_duplicate_route_conflicts(routes: DataFrame) -> DataFrame:
    """Return route keys whose duplicates differ in codeshare, stops or equipment.

    Empty strings are treated as null. Most keys have a single route, so pre-aggregating would add
    a second shuffle without reducing the data. Only hot keys are pre-aggregated. They are detected
    by sampling, which never affects the result.
    """
    normalized_columns = {
        name: nullif(name, lit("")) for name in ("codeshare", "equipment")
    }
    normalized = routes.select(*_VARIANT_COLUMNS, *ROUTE_KEY, "route_id").withColumns(
        normalized_columns
    )
    sample = routes.select(*ROUTE_KEY).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    num_partitions = sort_partition_count(routes)
    hot_routes, other_routes = HotKeys.find(
        sample, ROUTE_KEY, partitions=num_partitions
    ).split(normalized)
    return _conflicts_by_sorting(other_routes, num_partitions).unionByName(
        _conflicts_by_aggregating(hot_routes)
    )


def _conflicts_by_sorting(routes: DataFrame, num_partitions: int) -> DataFrame:
    """Find conflicts in one shuffle, using each key's highest dense rank as its variant count."""
    variant_window = Window.partitionBy(*ROUTE_KEY).orderBy(*_VARIANT_COLUMNS)
    key_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = routes.repartition(num_partitions, *ROUTE_KEY).select(
        *ROUTE_KEY,
        count("*").over(key_window).alias("dup_count"),
        dense_rank().over(variant_window).cast("bigint").alias("variant_count"),
        F.min("route_id").over(key_window).alias("first_route_id"),
        row_number().over(variant_window).alias("copy_no"),
    )
    return ranked.filter("copy_no = dup_count AND variant_count > 1").drop("copy_no")


def _conflicts_by_aggregating(routes: DataFrame) -> DataFrame:
    """Find conflicts in two shuffles, so no task receives all routes or variants of a key."""
    variants = routes.groupBy(*ROUTE_KEY, *_VARIANT_COLUMNS).agg(
        count("*").alias("copies"), F.min("route_id").alias("route_id")
    )
    per_key = variants.groupBy(*ROUTE_KEY).agg(
        F.sum("copies").alias("dup_count"),
        count("*").alias("variant_count"),
        F.min("route_id").alias("first_route_id"),
    )
    return per_key.filter("variant_count > 1")


def with_foreign_key_flags(routes: DataFrame, parents: Parents) -> DataFrame:
    """Add ``accepted`` and a ``bad_`` flag per foreign key. As in SQL, null is not a violation."""
    violation_flags = {f"bad_{fk.short_name}": is_unknown(fk) for fk in FOREIGN_KEYS}
    return with_missing_flags(routes, parents, ["route_id"]).select(
        *routes.columns,
        (~any_of(violation_flags.values())).alias("accepted"),
        *(flag.alias(name) for name, flag in violation_flags.items()),
    )


def with_anomaly_flags(routes: DataFrame, parents: Parents) -> DataFrame:
    """Return the six anomaly flags per route. All routes with a duplicate key are flagged."""
    route_keys = routes.select("route_id", *ROUTE_KEY)
    known_airports = select_parent_ids(
        parents.airports, SOURCE, lit(True).alias("is_known")
    )
    # Combine both source airport flags into one lookup to avoid an extra shuffle of all routes.
    source_flags = volume.compute_route_count_stats(routes, SOURCE).join(
        known_airports, SOURCE.id_column, "left"
    )
    source_flags = source_flags.select(SOURCE.id_column, "is_known", "is_outlier")
    joined = join_lookups(
        with_missing_flags(
            route_keys, parents, ["route_id"], links=[DESTINATION, AIRLINE]
        ),
        Lookup(
            materialize_if_large(source_flags), [SOURCE.id_column], nulls_match=True
        ),
        Lookup(
            materialize_if_large(duplicate_routes(routes)), ROUTE_KEY, nulls_match=True
        ),
        spread_by=["route_id"],
        sample=lambda: sample_keys(route_keys),
    )
    return joined.select(
        "route_id",
        isnull("is_known").alias(SOURCE.missing_flag),
        DESTINATION.missing_flag,
        AIRLINE.missing_flag,
        any_null(ROUTE_KEY).alias("is_incomplete"),
        isnotnull("dup_count").alias("is_duplicate"),
        col("is_outlier").alias("outlier_source"),
    )


def find_broken_references(routes: DataFrame, parents: Parents) -> DataFrame:
    """Return one row per route and null or unknown foreign key; see `unpivot_route_references`."""
    flags = {fk.kind: col(fk.missing_flag) for fk in FOREIGN_KEYS}
    affected_routes = with_missing_flags(routes, parents, ["route_id"]).filter(
        any_of(flags.values())
    )
    is_broken = any_of((col("ref_kind") == kind) & flag for kind, flag in flags.items())
    references = unpivot_route_references(affected_routes, "route_id", *flags.values())
    return references.filter(is_broken).drop(*flags.values())


def build_missing_reference_worklist(routes: DataFrame, parents: Parents) -> DataFrame:
    """Return each unknown ID with its route count and most frequent code."""
    is_self_loop = equal_null(*AIRPORT_PAIR).alias("is_loop")
    already_counted = col("is_loop") & (col("ref_kind") == DESTINATION.kind)
    per_code = (
        unpivot_route_references(routes, is_self_loop)
        .filter("ref_id IS NOT NULL")
        .groupBy(*PARENT_KEY, normalize_code("ref_code").alias("code"))
        .agg(count("*").alias("mentions"), count_if(~already_counted).alias("routes"))
    )
    frequency_sort_key = when(isnotnull("code"), struct(-col("mentions"), "code"))
    per_id = per_code.groupBy(*PARENT_KEY).agg(
        F.sum("routes").alias("route_count"),
        F.min(frequency_sort_key)["code"].alias("usual_code"),
    )
    unknown_ids = per_id.join(parents.stacked(), list(PARENT_KEY), "left_anti")
    return unknown_ids.withColumnRenamed("ref_id", "missing_id")
