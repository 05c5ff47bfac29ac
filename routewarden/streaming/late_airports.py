"""Detect late-arriving airports by matching the route stream against the airport stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.schemas import AIRPORTS, ROUTES, SOURCE, Table
from routewarden.sources.folders import KeyedTable
from routewarden.sources.lines import parse_typed_rows
from routewarden.streaming.job import StreamJob
from routewarden.workspace import materialize

_AIRPORT_ID_COLUMN = SOURCE.id_column


class LateAirportTracker(StreamJob):
    """Finds route lines whose departure airport was exported after the route, or not at all.

    An airport is known as of its earliest export time. That timestamp can only decrease, so an
    on-time route stays on time and is not stored. Findings are re-evaluated whenever their airport
    arrives again. A stream-stream outer join cannot do this, as it requires a bounded delay.
    """

    def start(self, route_lines: DataFrame, airport_lines: DataFrame) -> StreamingQuery:
        references_df = _extract_airport_references(
            route_lines, ROUTES, _AIRPORT_ID_COLUMN
        ).unionByName(
            _extract_airport_references(airport_lines, AIRPORTS, AIRPORTS.key)
        )
        return self._start(references_df.writeStream, self._revise)

    def findings(self) -> DataFrame:
        """Return the flagged route lines with ``status`` (late or never) and ``wait_seconds``."""
        return self._findings.read().select(
            "line_id",
            _AIRPORT_ID_COLUMN,
            when(isnull("known_from"), "never").otherwise("late").alias("status"),
            expr("(known_from - exported) div 1000000").alias("wait_seconds"),
        )

    @cached_property
    def _airports(self) -> KeyedTable:
        ddl = f"{_AIRPORT_ID_COLUMN} bigint, known_from bigint"
        earliest_export_order = [-col("known_from")]
        return KeyedTable(
            self.spark,
            f"{self.folder}/airports",
            ddl,
            [_AIRPORT_ID_COLUMN],
            earliest_export_order,
        )

    @cached_property
    def _findings(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/findings",
            f"line_id bigint, {_AIRPORT_ID_COLUMN} bigint, exported bigint, known_from bigint",
            key=["line_id", _AIRPORT_ID_COLUMN],
            order=[-col("known_from")],
            keep=expr("known_from IS NULL OR known_from > exported"),
            found_by=[_AIRPORT_ID_COLUMN],
        )

    def _revise(self, references_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(references_df)
        airports, routes = (
            batch_df.filter(col("feed") == t.name) for t in (AIRPORTS, ROUTES)
        )
        first_exports_df = airports.groupBy(_AIRPORT_ID_COLUMN).agg(
            F.min("exported").alias("known_from")
        )
        self._airports.upsert(first_exports_df)

        route_columns = ["line_id", _AIRPORT_ID_COLUMN, "exported"]
        batch_airport_lookup = Lookup(
            first_exports_df.select(_AIRPORT_ID_COLUMN),
            [_AIRPORT_ID_COLUMN],
            "left_semi",
        )
        affected_findings_df = join_lookups(
            self._findings.read(near=airports),
            batch_airport_lookup,
            spread_by=["line_id"],
        )
        pending_df = routes.select(
            *route_columns, lit(False).alias("was_found")
        ).unionByName(
            affected_findings_df.select(*route_columns, lit(True).alias("was_found"))
        )
        known_airport_lookup = Lookup(
            self._airports.read(near=batch_df), [_AIRPORT_ID_COLUMN]
        )
        joined_df = join_lookups(
            pending_df, known_airport_lookup, spread_by=["line_id"]
        )
        self._findings.upsert(
            materialize(joined_df.filter(col("was_found") | self._findings.keep))
        )


def _extract_airport_references(
    lines: DataFrame, table: Table, id_column: str
) -> DataFrame:
    """Extract each line's airport ID and export time in epoch microseconds."""
    references_df = parse_typed_rows(lines, table).select(
        lit(table.name).alias("feed"),
        "line_id",
        col(id_column).alias(_AIRPORT_ID_COLUMN),
        unix_micros("exported_at").alias("exported"),
    )
    return references_df.dropna()
