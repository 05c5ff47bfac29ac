"""Streaming jobs that update data quality findings as routes arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from routewarden.operators.keys import find_duplicate_keys
from routewarden.plans.deliveries import daily_quality
from routewarden.plans.integrity import find_broken_references
from routewarden.plans.references import Parents
from routewarden.schemas import ROUTE_KEY, ROUTE_KEY_DDL, ROUTES
from routewarden.sources.folders import BatchTable, KeyedTable, VersionedTable
from routewarden.sources.lines import parse_typed_rows
from routewarden.streaming.job import StreamJob
from routewarden.workspace import materialize


class OrphanAlerts(StreamJob):
    """Appends an alert for each null or unmatched foreign key in incoming routes."""

    def start(self, routes: DataFrame, parents: Parents) -> StreamingQuery:
        problem = when(isnull("ref_id"), "null_id").otherwise("unknown_id")

        def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
            orphans_df = find_broken_references(
                batch_df, parents.named_by(batch_df)
            ).drop("parent_table")
            self._table.append(orphans_df.withColumn("problem", problem), str(batch_id))

        return self._start(routes.writeStream, append_alerts)

    def alerts(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> BatchTable:
        ddl = "route_id bigint, ref_kind string, ref_id bigint, ref_code string, problem string"
        return BatchTable(self.spark, f"{self.folder}/alerts", ddl)


class DuplicateTracker(StreamJob):
    """Maintains a table of duplicate route keys, with no limit on the time between duplicates."""

    def start(self, routes: DataFrame) -> StreamingQuery:
        first_id = F.min("route_id")
        last_id = F.max("route_id")
        duplicates_df = find_duplicate_keys(
            routes,
            ROUTE_KEY,
            first_id.alias("first_route_id"),
            last_id.alias("last_route_id"),
        )
        writer = duplicates_df.writeStream.outputMode("update")
        return self._start(
            writer, lambda batch_df, _: self._table.upsert(materialize(batch_df))
        )

    def duplicates(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        ddl = f"{ROUTE_KEY_DDL}, dup_count bigint, first_route_id bigint, last_route_id bigint"
        return KeyedTable(
            self.spark, f"{self.folder}/duplicates", ddl, ROUTE_KEY, ["dup_count"]
        )


class DailyQualityMonitor(StreamJob):
    """Maintains defect counts per export date. A late file updates the date it was exported on."""

    _COUNTS = (
        "route_count",
        "missing_source_count",
        "missing_destination_count",
        "missing_airline_count",
        "incomplete_count",
    )

    def start(self, route_lines: DataFrame, parents: Parents) -> StreamingQuery:
        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            if not self._table.read().filter(col("last_batch") >= batch_id).isEmpty():
                return
            counts_df = daily_quality(
                batch_df, parents.named_by(parse_typed_rows(batch_df, ROUTES))
            )
            grouped_by_day = self.days().unionByName(counts_df).groupBy("export_day")
            totals_df = grouped_by_day.agg(
                *(F.sum(name).alias(name) for name in self._COUNTS)
            )
            self._table.replace(
                totals_df.withColumn("last_batch", lit(batch_id).cast("bigint"))
            )

        return self._start(route_lines.writeStream, update_counts)

    def days(self) -> DataFrame:
        return self._table.read().drop("last_batch")

    @cached_property
    def _table(self) -> VersionedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        ddl = f"export_day date, {counts_ddl}, last_batch bigint"
        return VersionedTable(self.spark, f"{self.folder}/days", ddl)
