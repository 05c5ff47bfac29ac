"""Integrity check results aggregated by airline, airport and country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, lit, when

from routewarden.functions.predicates import any_null, sum_where
from routewarden.operators.lookup import sample_keys
from routewarden.plans.integrity import count_routes_by_key
from routewarden.plans.references import Parents, select_parent_ids, with_missing_flags
from routewarden.schemas import AIRLINE, DESTINATION, ROUTE_KEY, SOURCE, ForeignKey
from routewarden.session import create_local_df


def build_airline_scorecard(routes: DataFrame, parents: Parents) -> DataFrame:
    """Return each airline's defect counts and the share of its routes that pass every check."""
    has_both_airports = ~col(SOURCE.missing_flag) & ~col(DESTINATION.missing_flag)
    counts = (
        _count_and_flag_keys(routes, parents, [SOURCE, DESTINATION])
        .groupBy("airline_id")
        .agg(
            F.sum("route_count").alias("route_count"),
            _missing_count(SOURCE),
            _missing_count(DESTINATION),
            sum_where(any_null(ROUTE_KEY), "route_count").alias("incomplete_count"),
            _duplicate_key_count(),
            count_if(has_both_airports & (col("route_count") == 1)).alias(
                "sound_routes"
            ),
        )
    )
    airline_names = parents.airlines.select(
        "airline_id", lit(True).alias("is_known"), "airline_name"
    )
    clean_route_count = when(col("is_known"), col("sound_routes")).otherwise(0)
    return (
        airline_names.join(counts, "airline_id", "right")
        .fillna(False, "is_known")
        .withColumn("clean_share", clean_route_count / col("route_count"))
        .drop("sound_routes")
    )


def build_country_rollup(routes: DataFrame, parents: Parents) -> DataFrame:
    """Roll up defect counts at each ``row_level``: departure airport, country and grand total."""
    per_airport = (
        _count_and_flag_keys(routes, parents, [DESTINATION, AIRLINE])
        .groupBy(SOURCE.id_column)
        .agg(
            F.sum("route_count").alias("route_count"),
            _missing_count(DESTINATION),
            _missing_count(AIRLINE),
            _duplicate_key_count(),
        )
    )
    measures = per_airport.columns[1:]
    level = (
        when(grouping("country") == 1, "total")
        .when(grouping(SOURCE.id_column) == 1, "country")
        .otherwise("airport")
    )
    # A rollup of empty input has no grand total, so add a placeholder row and filter it out later.
    placeholder = create_local_df(routes.sparkSession, [(0,)], "route_count bigint")
    countries = select_parent_ids(parents.airports, SOURCE, col("country"))
    return (
        per_airport.join(countries, SOURCE.id_column, "left")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", SOURCE.id_column)
        .agg(level.alias("row_level"), *(F.sum(name).alias(name) for name in measures))
        .select("row_level", "country", SOURCE.id_column, *measures)
        .fillna(0, measures)
        .filter("route_count > 0 OR row_level = 'total'")
    )


def _count_and_flag_keys(
    routes: DataFrame, parents: Parents, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count routes per key before flagging missing parents, so each key is looked up only once."""
    key_counts = count_routes_by_key(routes)
    return with_missing_flags(
        key_counts, parents, ROUTE_KEY, foreign_keys, sample=lambda: sample_keys(routes)
    )


def _missing_count(fk: ForeignKey) -> Column:
    return sum_where(col(fk.missing_flag), "route_count").alias(
        f"{fk.missing_flag}_count"
    )


def _duplicate_key_count() -> Column:
    return count_if(col("route_count") > 1).alias("duplicate_key_count")
