"""Streaming jobs that incrementally load delivered lines into stored tables."""

import uuid
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from routewarden.jobs.load import highest_route_id
from routewarden.operators.numbering import with_row_numbers
from routewarden.plans.corrections import VERSION_ORDER, get_latest_versions
from routewarden.schemas import AIRLINES, ROUTES, fields_to_ddl
from routewarden.sources.database import Database
from routewarden.sources.folders import BatchTable, KeyedTable, VersionedTable
from routewarden.sources.lines import BLANK, parse_typed_lines
from routewarden.streaming.job import StreamJob
from routewarden.workspace import materialize


class RouteLoader(StreamJob):
    """Loads each route line exactly once, no matter how often or how late its file is redelivered.

    Lines are deduplicated on file name, line number and text. Foreign keys are not enforced.
    """

    def start(
        self, route_lines: DataFrame, database: Database | None = None
    ) -> StreamingQuery:
        """Start the query. If ``database`` is given, also append the routes to it with new IDs."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(batch_df, batch_id)
            if database:
                self._append_to(database, batch_id)

        # Deduplication relies solely on Spark's state store, which holds a 32-byte digest per line.
        lines = route_lines.select("file_name", "line_no", "raw_line")
        digest = unhex(sha2(to_json(struct("*")), 256))
        hashed_df = lines.select("*", digest.alias("digest"))
        deduplicated_df = _deduplicate_within_partitions(hashed_df).dropDuplicates(
            ["digest"]
        )
        parsed_df = parse_typed_lines(deduplicated_df, ROUTES).filter(
            ~equal_null("defect", lit(BLANK))
        )
        return self._start(parsed_df.writeStream, write_batch)

    def routes(self) -> DataFrame:
        return self._routes.read()

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined for malformed quoting."""
        return self._quarantine.read()

    @cached_property
    def _routes(self) -> BatchTable:
        ddl = f"file_name string, line_no int, {fields_to_ddl(ROUTES.delivered_fields)}"
        return BatchTable(self.spark, f"{self.folder}/routes", ddl)

    @cached_property
    def _quarantine(self) -> BatchTable:
        ddl = "file_name string, line_no int, raw_line string"
        return BatchTable(self.spark, f"{self.folder}/quarantine", ddl)

    @cached_property
    def _last_batch(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/_last_batch", self._routes.ddl
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the routes and quarantine tables.

        A replayed batch is staged again, as Spark's state store requires, but not appended twice.
        """
        is_malformed = isnotnull("defect")
        output_df = lines.select(
            "file_name",
            "line_no",
            *ROUTES.delivered_columns,
            when(is_malformed, col("raw_line")).alias("raw_line"),
            is_malformed.alias("broken"),
        )
        self._last_batch.replace(output_df, split_by="broken")
        self._routes.adopt(self._last_batch.part("broken", "false").path, str(batch_id))
        self._quarantine.adopt(
            self._last_batch.part("broken", "true").path, str(batch_id)
        )

    def _append_to(self, database: Database, batch_id: int) -> None:
        batch_name = (
            f"stream-{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}-{batch_id}"
        )
        database.create([ROUTES])
        if not database.has_batch(ROUTES, batch_name):
            batch_df = self._routes.read(str(batch_id))
            max_id = highest_route_id(database.read(ROUTES))
            numbered_df = with_row_numbers(batch_df, ["file_name", "line_no"], "number")
            database.append(
                ROUTES,
                numbered_df.withColumn("route_id", col("number") + max_id),
                batch_name,
            )


class AirlineUpserter(StreamJob):
    """Upserts the latest version of each airline. Late-arriving older versions have no effect."""

    def start(
        self,
        airline_lines: DataFrame,
        initial: DataFrame,
        database: Database | None = None,
    ) -> StreamingQuery:
        """Seed the table with ``initial`` and start the query.

        Seed rows are unversioned, so any delivered line supersedes them. If ``database`` is given,
        the airlines in each micro-batch are also upserted there.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = get_latest_versions(batch_df, AIRLINES)
            self._table.upsert(updates_df)
            if database:
                keys_df = materialize(updates_df.select(AIRLINES.key))
                latest_df = self._table.read(near=keys_df).join(
                    keys_df, AIRLINES.key, "left_semi"
                )
                unchanged_df = database.read(AIRLINES).join(
                    keys_df, AIRLINES.key, "left_anti"
                )
                database.replace(
                    AIRLINES,
                    unchanged_df.unionByName(latest_df.select(AIRLINES.columns)),
                )

        if database:
            database.create([AIRLINES])
        self._table.start_from(initial.select(AIRLINES.columns))
        return self._start(airline_lines.writeStream, upsert_batch)

    def airlines(self) -> DataFrame:
        """Return the airlines with their source ``line_id``, which is null for seed rows."""
        return self._table.read().drop("exported_at")

    @cached_property
    def _table(self) -> KeyedTable:
        ddl = f"{AIRLINES.ddl}, exported_at timestamp, line_id bigint"
        return KeyedTable(
            self.spark, f"{self.folder}/airlines", ddl, [AIRLINES.key], VERSION_ORDER
        )


def _deduplicate_within_partitions(lines: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle; streaming ``dropDuplicates`` does not."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return lines.mapInArrow(deduplicate_batches, lines.schema)
