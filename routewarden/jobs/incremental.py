"""Update the anomaly summary incrementally from each delivery, without rescanning all routes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from routewarden.operators.keys import union_all
from routewarden.plans import summary
from routewarden.plans.integrity import count_routes_by_key
from routewarden.plans.references import Parents, read_delivered_parents
from routewarden.schemas import PARENTS, ROUTE_KEY, ROUTE_KEY_DDL, ROUTES, Table
from routewarden.session import run_concurrently, create_local_df
from routewarden.sources.base import Deliveries
from routewarden.sources.folders import (
    BatchTable,
    HashSortedLayout,
    live_segments,
    create_staging_folder,
)
from routewarden.sources.lines import parse_typed_rows
from routewarden.workspace import TemporaryTables, materialize

_KEYS_DDL = f"{ROUTE_KEY_DDL}, route_count bigint"


class IncrementalSummary:
    """Persisted state for computing the six anomaly counts while reading each route only once.

    Each update saves its own route key counts, plus the running totals and known parent IDs,
    which scale with the parent tables. Previous key counts are used only to detect duplicates
    among the new routes. They are sorted by airline and route, so a delivery reads only the pages
    that contain its keys. All parts are committed with a single rename, so updates are atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._updates = BatchTable(spark, path, _KEYS_DDL)
        self._keys = HashSortedLayout(spark, _KEYS_DDL, ROUTE_KEY)

    def add(self, routes: DataFrame, parents: Parents, update_id: str) -> None:
        """Add routes and parents to the summary, unless ``update_id`` was already applied."""
        applied_updates = self._updates.batches()
        if any(name.partition("-")[2] == update_id for name in applied_updates):
            return
        update_index = len(applied_updates)
        staging = create_staging_folder(self.spark, self._updates.path)
        segments_to_compact = live_segments(update_index - 1) - live_segments(
            update_index
        )
        keys_folder = f"{staging.path}/route_keys"

        def save_key_counts(key_counts: DataFrame) -> None:
            if segments_to_compact:
                grouped = key_counts.unionByName(
                    self._saved_keys(segments_to_compact)
                ).groupBy(*ROUTE_KEY)
                key_counts = grouped.agg(F.sum("route_count").alias("route_count"))
            self._keys.write(key_counts, keys_folder)

        def save_running_totals(
            key_counts: DataFrame, key_anomalies: DataFrame
        ) -> None:
            # Reuse the sorted copy just written, unless compaction merged older segments into it.
            new_counts = (
                key_counts if segments_to_compact else self._keys.read([keys_folder])
            )
            id_counts = summary.count_routes_by_id(
                new_counts, col("route_count"), is_sorted=not segments_to_compact
            )
            totals = summary.merge_partial_counts(
                union_all([self._tallies(), id_counts, key_anomalies])
            )
            totals.write.parquet(f"{staging.path}/tallies")

        def save_route_counts() -> None:
            key_counts = materialize(count_routes_by_key(routes))
            steps = [
                partial(save_key_counts, key_counts),
                partial(self._added_key_tallies, key_counts),
            ]
            _, key_anomalies = run_concurrently(self.spark, steps)
            save_running_totals(key_counts, key_anomalies)

        def save_parent_ids() -> None:
            for table in PARENTS:
                known_ids = self._known(table).unionByName(
                    parents.of(table).select(table.key)
                )
                known_ids.distinct().write.parquet(f"{staging.path}/{table.name}")

        with TemporaryTables():
            run_concurrently(self.spark, [save_route_counts, save_parent_ids])
        staging.keep_as(self._updates.folder(f"{update_index:09d}-{update_id}"))

    def add_delivery(self, deliveries: Deliveries, update_id: str) -> None:
        """Add a delivery as is, registering all its parent IDs and rejecting no routes."""
        routes = parse_typed_rows(deliveries.lines(ROUTES), ROUTES)
        self.add(routes, read_delivered_parents(deliveries), update_id)

    def read(self) -> DataFrame:
        """Return the anomaly summary for all updates applied so far."""
        known_parents = Parents(*(self._known(table) for table in PARENTS))
        return summary.summarize_counts(self._tallies(), known_parents)

    def _added_key_tallies(self, key_counts: DataFrame) -> DataFrame:
        """Count the route key anomalies introduced by this update.

        A key is counted as a duplicate only in the update that adds its second route.
        """
        if not self._updates.batches():
            return summary.count_key_anomalies(key_counts, col("route_count") > 1)
        saved_counts = self._saved_keys(
            live_segments(len(self._updates.batches()) - 1), near=key_counts
        )
        merged = (
            saved_counts.selectExpr(
                *ROUTE_KEY, "route_count AS before", "0 AS route_count"
            )
            .unionByName(key_counts.withColumn("before", lit(0)))
            .groupBy(*ROUTE_KEY)
            .agg(
                F.sum("before").alias("before"),
                F.sum("route_count").alias("route_count"),
            )
        )
        return summary.count_key_anomalies(
            merged, expr("before < 2 AND before + route_count >= 2")
        )

    def _tallies(self) -> DataFrame:
        return self._latest("tallies", summary.PARTIAL_COUNTS_DDL)

    def _known(self, table: Table) -> DataFrame:
        return self._latest(table.name, f"{table.key} bigint")

    def _latest(self, subfolder: str, ddl: str) -> DataFrame:
        updates = self._updates.batches()
        if not updates:
            return create_local_df(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(
            f"{self._updates.folder(updates[-1])}/{subfolder}"
        )

    def _saved_keys(
        self, segments: set[int], near: DataFrame | None = None
    ) -> DataFrame:
        updates = self._updates.batches()
        folders = [
            f"{self._updates.folder(updates[segment])}/route_keys"
            for segment in segments
        ]
        return self._keys.read(folders, near)
