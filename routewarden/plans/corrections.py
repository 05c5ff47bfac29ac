"""Transformations that clean, repair and merge tables. `jobs.maintenance` writes the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from routewarden.functions.codes import normalize_code
from routewarden.functions.predicates import any_null, any_of
from routewarden.operators.keys import first_per_key, last_per_key, find_duplicate_keys
from routewarden.operators.lookup import Lookup, sample_keys, join_lookups
from routewarden.plans.geography import cluster_duplicate_airports
from routewarden.plans.integrity import find_broken_references
from routewarden.plans.references import PARENT_KEY, Parents, with_missing_flags
from routewarden.schemas import AIRPORT_PAIR, FOREIGN_KEYS, ROUTE_KEY, ROUTES, Table
from routewarden.sources.lines import parse_rows_with_id, parse_typed_rows
from routewarden.workspace import materialize_if_large

# Versions of an ID are ordered by export time, then by delivery order. Nulls sort as oldest.
VERSION_ORDER = ("exported_at", "line_id")
# The original airport IDs of a remapped route; null where the airport did not change.
OLD_ID_COLUMNS = ("old_source_id", "old_destination_id")


def with_quarantine_reason(routes: DataFrame, parents: Parents) -> DataFrame:
    """Add ``reason``: incomplete, unknown_reference, duplicate, or null for a valid route.

    Among duplicate routes, the one loaded first is kept.
    """
    duplicate_keys = find_duplicate_keys(
        routes, ROUTE_KEY, F.min("route_id").alias("first_route_id")
    )
    flagged = join_lookups(
        with_missing_flags(routes, parents, ["route_id"]),
        Lookup(materialize_if_large(duplicate_keys), ROUTE_KEY),
        spread_by=["route_id"],
        sample=lambda: sample_keys(routes),
    )
    reason = (
        when(any_null(ROUTE_KEY), "incomplete")
        .when(any_of(col(fk.missing_flag) for fk in FOREIGN_KEYS), "unknown_reference")
        .when(col("route_id") > col("first_route_id"), "duplicate")
    )
    return flagged.select(*routes.columns, reason.alias("reason"))


def find_id_repairs(routes: DataFrame, parents: Parents) -> DataFrame:
    """Look up each null or unknown foreign key by its code and report the ``outcome``.

    A key is repaired with a ``new_id`` only if exactly one parent record has that code.
    """
    codes = array_distinct(array(normalize_code("iata"), normalize_code("icao")))
    parents_by_code = (
        parents.stacked("iata", "icao")
        .select(*PARENT_KEY, explode(codes).alias("code"))
        .groupBy("parent_table", "code")
        .agg(count("*").alias("holders"), F.min("ref_id").alias("holder_id"))
    )
    broken_refs = materialize_if_large(
        find_broken_references(routes, parents).withColumn(
            "code", normalize_code("ref_code")
        )
    )
    is_unique_match = col("holders") == 1
    outcome = when(is_unique_match, "repaired").when(col("holders") > 1, "ambiguous")
    joined = join_lookups(
        broken_refs,
        Lookup(parents_by_code, ["parent_table", "code"]),
        spread_by=["route_id"],
    )
    return joined.select(
        "route_id",
        "ref_kind",
        col("ref_id").alias("old_id"),
        when(is_unique_match, col("holder_id")).alias("new_id"),
        outcome.otherwise("unmatched").alias("outcome"),
    )


def apply_repairs(
    routes: DataFrame, repairs: DataFrame, flag: str | None = None
) -> DataFrame:
    """Return all routes with the IDs recovered by `find_id_repairs` applied.

    If ``flag`` is given, a boolean column of that name marks the repaired routes.
    """
    new_ids = [
        F.max(when(col("ref_kind") == fk.kind, col("new_id"))).alias(f"new_{fk.kind}")
        for fk in FOREIGN_KEYS
    ]
    repairs_by_route = (
        repairs.filter("new_id IS NOT NULL").groupBy("route_id").agg(*new_ids)
    )
    repaired_cols = {
        fk.id_column: coalesce(f"new_{fk.kind}", fk.id_column) for fk in FOREIGN_KEYS
    }
    flag_cols = (
        {flag: any_of(isnotnull(f"new_{fk.kind}") for fk in FOREIGN_KEYS)}
        if flag
        else {}
    )
    joined = routes.join(repairs_by_route, "route_id", "left")
    return joined.withColumns(repaired_cols | flag_cols).select(
        *routes.columns, *flag_cols
    )


def retired_airports(airports: DataFrame, limit_km: float = 1.0) -> DataFrame:
    """Return duplicate airport records, each with its cluster's lowest ID as ``survivor_id``."""
    duplicates = cluster_duplicate_airports(airports, limit_km).filter(
        "airport_id <> cluster_id"
    )
    id_mapping = duplicates.selectExpr("airport_id", "cluster_id AS survivor_id")
    return airports.join(id_mapping, "airport_id")


def remap_retired_airports(routes: DataFrame, retired: DataFrame) -> DataFrame:
    """Replace retired airport IDs with survivor IDs, keeping the originals in `OLD_ID_COLUMNS`."""
    old_col_by_id_col = dict(zip(AIRPORT_PAIR, OLD_ID_COLUMNS, strict=True))
    id_mapping = retired.select("airport_id", "survivor_id")
    lookups = (
        Lookup(id_mapping.toDF(id_col, f"new_{id_col}"), [id_col])
        for id_col in old_col_by_id_col
    )
    updates = {}
    for id_col, old_id_col in old_col_by_id_col.items():
        updates[id_col] = coalesce(f"new_{id_col}", id_col)
        updates[old_id_col] = when(isnotnull(f"new_{id_col}"), col(id_col))
    joined = join_lookups(routes, *lookups, spread_by=["route_id"])
    return joined.withColumns(updates).select(*routes.columns, *OLD_ID_COLUMNS)


def get_latest_versions(lines: DataFrame, table: Table) -> DataFrame:
    """Return the latest incoming record for each airport or airline ID."""
    versions = parse_rows_with_id(lines, table).select(*table.columns, *VERSION_ORDER)
    return last_per_key(versions, [table.key], VERSION_ORDER)


def upsert_records(target: DataFrame, lines: DataFrame, table: Table) -> DataFrame:
    """Upsert the latest incoming version of each ID into ``target`` and add ``merge_action``."""
    record = struct(*table.columns)
    existing = target.select(table.key, record.alias("old"))
    incoming = get_latest_versions(lines, table).select(table.key, record.alias("new"))
    action = when(isnull("old"), "inserted").when(col("old") != col("new"), "updated")
    return (
        existing.join(incoming, table.key, "full")
        .select(
            coalesce("new", "old").alias("record"),
            action.otherwise("unchanged").alias("merge_action"),
        )
        .select("record.*", "merge_action")
    )


def find_new_routes(routes: DataFrame, route_lines: DataFrame) -> DataFrame:
    """Return the earliest incoming record per route key not in ``routes`` (null-safe match)."""
    incoming = parse_typed_rows(route_lines, ROUTES).select(
        "line_id", *ROUTES.delivered_columns
    )
    # Struct fields compare null-safely, so the join can reuse the partitioning of both aggregates.
    join_key = struct(*ROUTE_KEY).alias("key")
    deduplicated = first_per_key(incoming.select("*", join_key), ["key"], ["line_id"])
    return deduplicated.join(
        routes.select(join_key).distinct(), "key", "left_anti"
    ).drop("key")
