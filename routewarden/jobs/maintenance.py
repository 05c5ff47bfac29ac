"""Jobs that publish corrected routes or merge deliveries into the stored tables."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from routewarden.jobs.load import highest_route_id
from routewarden.operators.numbering import with_increasing_ids
from routewarden.plans import corrections, integrity
from routewarden.plans.references import read_stored_parents
from routewarden.schemas import AIRPORTS, ROUTES, Table
from routewarden.sources.base import StoredTables
from routewarden.sources.database import Database
from routewarden.sources.folders import publish
from routewarden.workspace import TemporaryTables, materialize


class SplitRoutes(NamedTuple):
    """The stored accepted and rejected routes. Each input route appears in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame


class RepairResult(NamedTuple):
    """All routes with the recovered IDs, and the outcome for each null or unknown ID."""

    routes: DataFrame
    outcomes: DataFrame


def enforce_foreign_keys(tables: StoredTables, output_path: str) -> SplitRoutes:
    """Publish the routes, split by whether they satisfy all foreign key constraints.

    Both outputs have a ``bad_`` flag per foreign key.
    """
    flagged = integrity.with_foreign_key_flags(
        tables.read(ROUTES), read_stored_parents(tables)
    )
    return _publish_split(flagged, output_path)


def clean_routes(tables: StoredTables, output_path: str) -> SplitRoutes:
    """Publish the routes that pass all five integrity checks, and quarantine the rest.

    Each quarantined route has a ``reason``.
    """
    flagged = corrections.with_quarantine_reason(
        tables.read(ROUTES), read_stored_parents(tables)
    )
    clean, quarantined = _publish_split(
        flagged.withColumn("accepted", isnull("reason")), output_path
    )
    return SplitRoutes(clean.drop("reason"), quarantined)


def repair_route_ids(tables: StoredTables, output_path: str) -> RepairResult:
    """Recover null or unknown IDs from codes matching exactly one parent; publish the routes."""
    routes = tables.read(ROUTES)
    repairs = corrections.find_id_repairs(routes, read_stored_parents(tables))
    outcomes = publish(repairs, f"{output_path}/outcomes").read()
    repaired = publish(
        corrections.apply_repairs(routes, outcomes), f"{output_path}/routes"
    ).read()
    return RepairResult(repaired, outcomes)


def upsert(database: Database, table: Table, lines: DataFrame) -> DataFrame:
    """Upsert delivered airports or airlines, keeping the latest version of each record.

    Returns the stored table with each row's ``merge_action``. The write is atomic: an interrupted
    run leaves the table either unchanged or fully merged.
    """
    return database.replace(
        table, corrections.upsert_records(database.read(table), lines, table)
    )


def merge_routes(database: Database, route_lines: DataFrame) -> DataFrame:
    """Append the delivered routes whose key is not stored yet, and return the inserted rows.

    The append is atomic and existing keys are skipped, so the merge is idempotent.
    """
    existing_routes = database.read(ROUTES)
    new_routes = with_increasing_ids(
        corrections.find_new_routes(existing_routes, route_lines),
        order="line_id",
        name="route_id",
        above=highest_route_id(existing_routes),
        bounds_from=route_lines,
        scheme=database.route_ids,
    )
    batch = f"merge-{uuid.uuid4().hex}"
    database.append(ROUTES, new_routes, batch)
    return database.read_batch(ROUTES, batch)


def merge_duplicate_airports(
    database: Database, max_distance_km: float = 1.0
) -> DataFrame:
    """Deduplicate airports, keeping the lowest ID in each cluster and remapping routes to it.

    Duplicates move to ``database.retired_airports``. They are deleted from the airports table only
    after the routes are remapped, so an interrupted run leaves no orphaned routes and a rerun
    completes the merge. Returns the stored routes with the IDs that this run replaced.
    """
    with TemporaryTables():
        airports = database.read(AIRPORTS)
        retired = materialize(corrections.retired_airports(airports, max_distance_km))
        newly_retired = retired.exceptAll(database.retired_airports.read())
        database.retired_airports.append(newly_retired, uuid.uuid4().hex)
        routes = database.replace(
            ROUTES, corrections.remap_retired_airports(database.read(ROUTES), retired)
        )
        database.replace(AIRPORTS, airports.join(retired, AIRPORTS.key, "left_anti"))
    return routes


def _publish_split(flagged: DataFrame, path: str) -> SplitRoutes:
    """Publish accepted and rejected routes in one write, so both are replaced atomically."""
    table = publish(flagged, path, split_by="accepted")
    return SplitRoutes(
        *(table.part("accepted", value).read() for value in ("true", "false"))
    )
