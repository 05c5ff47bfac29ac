"""Continuous validation: incrementally update and log the anomaly summary as routes arrive."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from routewarden.functions.moments import Moments, is_outlier
from routewarden.functions.predicates import any_null, sum_where
from routewarden.jobs.validation import ValidationHistory
from routewarden.operators.keys import count_by
from routewarden.plans.history import with_run_metadata
from routewarden.plans.references import PARENT_KEY, Parents
from routewarden.plans.summary import DUPLICATES, INCOMPLETE
from routewarden.schemas import (
    AIRLINE,
    ANOMALY_TYPES,
    DESTINATION,
    ROUTE_KEY,
    ROUTE_KEY_DDL,
    SOURCE,
    SUMMARY_DDL,
)
from routewarden.session import create_local_df
from routewarden.sources.folders import KeyedTable, VersionedTable
from routewarden.streaming.job import StreamJob
from routewarden.workspace import materialize

_COUNTER_KEY = ("tally", *ROUTE_KEY)
# Counter types. Airport counters store the ID in the source column, even for destinations.
_OF_KEY, _OF_INCOMPLETE, _OF_AIRLINE, _OF_AIRPORT = range(4)
# Total occurrences of a route key or ID, and occurrences as the source airport.
_COUNTS = ("mentions", "departures")
# Totals with this name form a histogram: the number of airports per departure count.
_AIRPORTS = "airports"


class ContinuousValidation(StreamJob):
    """Refreshes the six anomaly counts after each micro-batch and logs each refresh once.

    Spark's state store holds a counter per route key and per ID. Counters for IDs and duplicate
    keys are mirrored in a table, which is used to compute each batch's deltas. Only the deltas are
    applied to the running totals, so a refresh scans neither the routes nor all counters.
    """

    def start(
        self, routes: DataFrame, parents: Parents, time_zone: str = "UTC"
    ) -> StreamingQuery:
        """Start the query, validating each route against ``parents`` as of its arrival."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            totals = self._totals.read()
            # Counters are upserted after the totals are written, so a replayed batch either sees
            # the previous counters or skips this step.
            if totals.filter(col("last_batch") >= batch_id).isEmpty():
                counters = materialize(
                    _with_previous_counts(batch_df, self._tallies.read(near=batch_df))
                )
                reference_deltas = _compute_missing_reference_deltas(counters, parents)
                deltas = _compute_count_deltas(counters).unionByName(reference_deltas)
                self._totals.replace(_apply_deltas(totals, deltas, batch_id))
            self._tallies.upsert(batch_df)
            self._summary.replace(_summarize_totals(self._totals.read()))
            history_df = with_run_metadata(
                self._summary.read(), datetime.now(UTC), time_zone
            )
            self.history.append(history_df, f"refresh-{batch_id}")

        return self._start(
            _compute_running_counts(routes).writeStream.outputMode("update"),
            process_batch,
        )

    def summary(self) -> DataFrame:
        """Return the latest anomaly counts, or zeros before the first refresh."""
        if self._summary.is_new():
            return create_local_df(
                self.spark, [(name, 0) for name in ANOMALY_TYPES], SUMMARY_DDL
            )
        return self._summary.read()

    @cached_property
    def history(self) -> ValidationHistory:
        return ValidationHistory(self.spark, f"{self.folder}/history")

    @cached_property
    def _summary(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/summary", SUMMARY_DDL)

    @cached_property
    def _totals(self) -> VersionedTable:
        ddl = "total string, departures bigint, amount bigint, last_batch bigint"
        return VersionedTable(self.spark, f"{self.folder}/totals", ddl)

    @cached_property
    def _tallies(self) -> KeyedTable:
        ddl = f"tally int, {ROUTE_KEY_DDL}, mentions bigint, departures bigint"
        return KeyedTable(
            self.spark, f"{self.folder}/tallies", ddl, _COUNTER_KEY, ["mentions"]
        )


def _compute_running_counts(routes: DataFrame) -> DataFrame:
    """Compute running counts per duplicate route key, per ID, and for incomplete routes.

    Each task shuffles one row per counter, so an airport uses a single counter for both its source
    and destination roles.
    """

    def counter_struct(
        counter_type: Column | int, *ids: Column | None, is_departure: bool = False
    ) -> Column:
        key = zip(ROUTE_KEY, ids, strict=True)
        key_columns = (lit(value).cast("bigint").alias(name) for name, value in key)
        return struct(
            lit(counter_type).alias("tally"),
            *key_columns,
            lit(is_departure).alias("departs"),
        )

    airline, source, destination = map(col, ROUTE_KEY)
    entries = array(
        counter_struct(_OF_KEY, airline, source, destination),
        counter_struct(when(any_null(ROUTE_KEY), _OF_INCOMPLETE), None, None, None),
        counter_struct(_OF_AIRLINE, airline, None, None),
        counter_struct(_OF_AIRPORT, None, source, None, is_departure=True),
        counter_struct(_OF_AIRPORT, None, destination, None),
    )
    exploded = routes.select(inline(entries)).filter("tally IS NOT NULL")
    counters = count_by(
        exploded, _COUNTER_KEY, "mentions", count_if("departs").alias("departures")
    )
    return counters.filter((col("tally") != _OF_KEY) | (col("mentions") > 1))


def _with_previous_counts(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add the pre-batch ``mentions_before`` and ``departures_before`` to each updated counter.

    Spark eliminates the join when ``previous`` is empty, as it is for the large first batch.
    """
    join_condition = [current[name].eqNullSafe(previous[name]) for name in _COUNTER_KEY]
    previous_counts = (
        coalesce(previous[name], lit(0)).alias(f"{name}_before") for name in _COUNTS
    )
    return current.join(previous, join_condition, "left").select(
        current["*"], *previous_counts
    )


def _compute_missing_reference_deltas(
    counters: DataFrame, parents: Parents
) -> DataFrame:
    """Compute the delta that each null or unmatched ID adds to the missing-reference counts."""
    counter_type = col("tally")
    id_counters = counters.filter(counter_type.isin(_OF_AIRLINE, _OF_AIRPORT))
    parent_table = when(counter_type == _OF_AIRLINE, AIRLINE.parent.name).otherwise(
        SOURCE.parent.name
    )
    increments = id_counters.select(
        parent_table.alias("parent_table"),
        coalesce(*ROUTE_KEY).alias("ref_id"),
        *(_count_increment(name).alias(name) for name in _COUNTS),
    )
    unmatched = increments.join(
        parents.named_by(id_counters).stacked(), list(PARENT_KEY), "left_anti"
    )

    mentions, departures = map(col, _COUNTS)
    amounts = {
        AIRLINE: mentions,
        SOURCE: departures,
        DESTINATION: mentions - departures,
    }
    deltas = (
        _delta_struct(col("parent_table") == fk.parent.name, fk.anomaly_type, amount)
        for fk, amount in amounts.items()
    )
    return _explode_deltas(unmatched, *deltas)


def _compute_count_deltas(counters: DataFrame) -> DataFrame:
    """Compute deltas for the duplicate count, the incomplete count and the departure histogram."""
    counter_type = col("tally")
    before = col("departures_before")
    after = col("departures")
    return _explode_deltas(
        counters,
        _delta_struct(
            (counter_type == _OF_KEY) & (col("mentions_before") == 0),
            DUPLICATES,
            lit(1),
        ),
        _delta_struct(
            counter_type == _OF_INCOMPLETE, INCOMPLETE, _count_increment("mentions")
        ),
        _delta_struct(after > 0, _AIRPORTS, lit(1), departures=after),
        _delta_struct(before > 0, _AIRPORTS, lit(-1), departures=before),
    )


def _count_increment(count_column: str) -> Column:
    return col(count_column) - col(f"{count_column}_before")


def _delta_struct(
    condition: Column, total_name: str, amount: Column, departures: Column | None = None
) -> Column:
    delta = struct(lit(total_name), lit(departures), when(condition, amount))
    return delta.cast("struct<total: string, departures: bigint, amount: bigint>")


def _explode_deltas(counters: DataFrame, *deltas: Column) -> DataFrame:
    """Return one row for each `_delta_struct` that applies to a counter."""
    return counters.select(inline(array(*deltas))).filter("amount IS NOT NULL")


def _apply_deltas(totals: DataFrame, deltas: DataFrame, batch_id: int) -> DataFrame:
    combined = totals.drop("last_batch").unionByName(deltas)
    summed = combined.groupBy("total", "departures").agg(
        F.sum("amount").alias("amount")
    )
    return summed.filter("amount <> 0").withColumn(
        "last_batch", lit(batch_id).cast("bigint")
    )


def _summarize_totals(totals: DataFrame) -> DataFrame:
    total_name = col("total")
    departures = col("departures")
    amount = col("amount")
    moments = totals.filter(total_name == _AIRPORTS).agg(
        Moments.of(departures, amount).centred()
    )
    conditions = {name: total_name == name for name in ANOMALY_TYPES}
    conditions["outlier_airports"] = is_outlier(departures, col("spread"))
    wide_summary = totals.withColumn("spread", moments.scalar()).agg(
        *(
            sum_where(condition, amount).alias(name)
            for name, condition in conditions.items()
        )
    )
    return wide_summary.unpivot([], None, "anomaly_type", "anomaly_count")
