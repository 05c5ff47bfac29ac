"""Summary counts for the six anomaly types.

Routes are first aggregated into *partial counts*: routes per ID for each of the three foreign keys,
incomplete routes, and duplicate keys. Parents are joined afterwards, with one row per ID, so hubs
cannot skew the join. Partial counts are additive, so the incremental and streaming jobs can store
them instead of the routes.

The six counts overlap and use different units (routes, keys, airports), so do not sum them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    when,
)

from routewarden.functions.moments import Moments, is_outlier
from routewarden.functions.predicates import any_null, sum_where
from routewarden.operators.keys import union_all
from routewarden.operators.ranking import order_by_count_desc
from routewarden.plans.integrity import count_routes_by_key
from routewarden.plans.references import PARENT_KEY, Parents
from routewarden.schemas import AIRLINE, ANOMALY_TYPES, FOREIGN_KEYS, ROUTE_KEY, SOURCE

DUPLICATES = "duplicate_routes"
INCOMPLETE = "incomplete_routes"
PARTIAL_COUNTS_DDL = "tally string, ref_id bigint, amount bigint"


def anomaly_summary(
    routes: DataFrame,
    parents: Parents,
    drop_null_keys: bool = False,
    by_id: DataFrame | None = None,
) -> DataFrame:
    """Return the ``anomaly_count`` for each ``anomaly_type``, including zero counts.

    ``drop_null_keys`` applies the rules for raw files: keys containing a null are not counted as
    duplicates, and routes with a null source are excluded from the outlier test. Pass ``by_id``
    to reuse a precomputed result of `count_routes_by_id`.
    """
    is_duplicate = col("route_count") > 1
    if drop_null_keys:
        is_duplicate &= ~any_null(ROUTE_KEY)
    if by_id is None:
        by_id = count_routes_by_id(routes, lit(1))
    key_anomaly_counts = count_key_anomalies(count_routes_by_key(routes), is_duplicate)
    return summarize_counts(
        by_id.unionByName(key_anomaly_counts), parents, drop_null_keys
    )


def count_routes_by_id(
    routes: DataFrame, route_count: Column, is_sorted: bool = False
) -> DataFrame:
    """Count routes per foreign key and ID, weighting each row by ``route_count``.

    If the input is sorted by route key, each task sees few distinct IDs, so one scan counts all
    foreign keys. Otherwise each foreign key column is scanned separately, so no task holds the IDs
    of all three. Both strategies give the same counts for any input order, and both group by a
    single integer, which is Spark's fastest aggregation path.
    """
    if is_sorted:
        exploded = routes.select(
            "*", posexplode(array(*ROUTE_KEY)).alias("role", "ref_id")
        )
        agg_exprs = (
            F.sum(when(col("role") == position, route_count)).alias(fk.kind)
            for position, fk in enumerate(FOREIGN_KEYS)
        )
        counts = (
            exploded.groupBy("ref_id")
            .agg(*agg_exprs)
            .unpivot("ref_id", None, "tally", "amount")
        )
        return counts.filter("amount IS NOT NULL").select("tally", "ref_id", "amount")
    return union_all(
        routes.groupBy(col(fk.id_column).alias("ref_id"))
        .agg(F.sum(route_count).alias("amount"))
        .select(lit(fk.kind).alias("tally"), "*")
        for fk in FOREIGN_KEYS
    )


def get_airline_counts(by_id: DataFrame) -> DataFrame:
    """Extract the ``route_count`` per ``airline_id`` from the result of `count_routes_by_id`."""
    airline_counts = by_id.filter(col("tally") == AIRLINE.kind)
    return airline_counts.selectExpr("ref_id AS airline_id", "amount AS route_count")


def count_key_anomalies(key_counts: DataFrame, is_duplicate: Column) -> DataFrame:
    """Count incomplete routes and duplicate keys, given the ``route_count`` per route key."""
    totals = key_counts.agg(
        lit(None).cast("bigint").alias("ref_id"),
        sum_where(any_null(ROUTE_KEY), "route_count").alias(INCOMPLETE),
        count_if(is_duplicate).alias(DUPLICATES),
    )
    return totals.unpivot("ref_id", None, "tally", "amount")


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts from multiple sets of routes into one row per ``tally`` and ID."""
    return partial_counts.groupBy("tally", "ref_id").agg(
        F.sum("amount").alias("amount")
    )


def summarize_counts(
    partial_counts: DataFrame, parents: Parents, drop_null_keys: bool = False
) -> DataFrame:
    """Compute the six anomaly counts from partial counts with one row per foreign key and ID."""
    count_type = col("tally")
    amount = col("amount")
    in_outlier_test = isnotnull("ref_id") if drop_null_keys else lit(True)
    departure_moments = Moments.of(amount, frequency=when(in_outlier_test, 1))
    departure_stats = (
        partial_counts.filter(count_type == SOURCE.kind)
        .agg(departure_moments.centred())
        .scalar()
    )
    parent_table = when(count_type == AIRLINE.kind, AIRLINE.parent.name).otherwise(
        SOURCE.parent.name
    )
    joined = (
        partial_counts.withColumn("parent_table", parent_table)
        .join(parents.stacked(lit(True).alias("is_known")), list(PARENT_KEY), "left")
        .withColumn("spread", departure_stats)
    )

    agg_exprs = {
        name: sum_where(count_type == name, amount) for name in (DUPLICATES, INCOMPLETE)
    }
    for fk in FOREIGN_KEYS:
        agg_exprs[fk.anomaly_type] = sum_where(
            (count_type == fk.kind) & isnull("is_known"), amount
        )
    is_outlier_airport = (
        (count_type == SOURCE.kind)
        & in_outlier_test
        & is_outlier(amount, col("spread"))
    )
    agg_exprs["outlier_airports"] = count_if(is_outlier_airport)
    totals = joined.agg(*(agg_exprs[name].alias(name) for name in ANOMALY_TYPES))
    return totals.unpivot([], None, "anomaly_type", "anomaly_count")


def build_summary_bars(summary: DataFrame) -> DataFrame:
    """Build bar chart data for the anomaly summary, in ascending order of count."""
    return _build_bars(
        summary, "anomaly_type", "anomaly_count", ["anomaly_count", "anomaly_type"]
    )


def build_top_airline_bars(top_airlines: DataFrame) -> DataFrame:
    """Build bar chart data for the top airlines, in descending order of route count."""
    order_by = order_by_count_desc("route_count", col("airline_id").cast("bigint"))
    return _build_bars(top_airlines, "airline_id", "route_count", order_by)


def build_chart_series(summary: DataFrame, top_airlines: DataFrame) -> DataFrame:
    """Combine the data for both report charts in a format any plotting tool can use."""
    summary_bars = build_summary_bars(summary).select(
        lit("anomaly_summary").alias("chart"), "*"
    )
    airline_bars = build_top_airline_bars(top_airlines).select(
        lit("top_airlines").alias("chart"), "*"
    )
    return summary_bars.unionByName(airline_bars)


def _build_bars(
    small_df: DataFrame, label_column: str, value_column: str, order_by: list
) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("bar_no"),
        col(label_column).cast("string").alias("bar_label"),
        col(value_column).alias("bar_value"),
    )
