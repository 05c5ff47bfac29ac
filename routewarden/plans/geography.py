"""Geospatial checks based on airport coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    split,
    stddev_pop,
)

from routewarden.functions import geo
from routewarden.functions.codes import ascii_upper
from routewarden.operators.components import with_component_totals
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.operators.proximity import cluster_by_proximity
from routewarden.plans.references import select_parent_ids
from routewarden.schemas import DESTINATION, SOURCE
from routewarden.workspace import is_large, materialize, materialize_if_large

_DEGREES_PER_HOUR = 15
_ONE_METRE_IN_KM = 0.001
_LINK_TOLERANCE_KM = 0.5e-6
# A quantile's rank error is at most the number of routes divided by this value.
_QUANTILE_ACCURACY = 1000


def get_geolocated_airports(airports: DataFrame) -> DataFrame:
    """Return airports with valid coordinates, adding their unit vector as ``position``."""
    coordinates = col("latitude"), col("longitude")
    valid_airports = airports.filter(geo.is_valid_position(*coordinates))
    return valid_airports.withColumn("position", geo.unit_vector(*coordinates))


def with_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return routes between geolocated airports, with ``distance_km`` and source ``country``."""
    geolocated = get_geolocated_airports(airports)
    sources = select_parent_ids(
        geolocated, SOURCE, col("position").alias("start"), col("country")
    )
    destinations = select_parent_ids(
        geolocated, DESTINATION, col("position").alias("end")
    )
    distance = geo.great_circle_km(col("start"), col("end"))
    return join_lookups(
        routes,
        Lookup(destinations, [DESTINATION.id_column], "inner"),
        Lookup(sources, [SOURCE.id_column], "inner"),
        spread_by=["route_id"],
    ).select(*routes.columns, "country", distance.alias("distance_km"))


def find_distance_outliers(
    routes: DataFrame, airports: DataFrame, deviations: float = 2
) -> DataFrame:
    """Find routes whose distance is an outlier for one of their aircraft types.

    A one-metre tolerance prevents false positives from rounding when all routes of a type have the
    same distance. Distances are used twice, so they are materialized if they require shuffles.
    """
    distances = with_distance(routes, airports).select(
        "route_id", "equipment", "distance_km"
    )
    if is_large(airports):
        distances = materialize(distances)
    aircraft_type = explode(array_distinct(split(ascii_upper(col("equipment")), " ")))
    flights = distances.select(
        "route_id", aircraft_type.alias("aircraft_type"), "distance_km"
    )
    flights = flights.filter("aircraft_type <> ''")
    distance_stats = flights.groupBy("aircraft_type").agg(
        avg("distance_km").alias("avg_km"), stddev_pop("distance_km").alias("std_km")
    )
    threshold_km = deviations * col("std_km") + _ONE_METRE_IN_KM
    is_outlier = F.abs(col("distance_km") - col("avg_km")) > threshold_km
    stats_lookup = Lookup(
        materialize_if_large(distance_stats),
        ["aircraft_type"],
        "inner",
        where=is_outlier,
    )
    return join_lookups(flights, stats_lookup, spread_by=["route_id"])


def estimate_distance_quantiles(
    routes: DataFrame, airports: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate route distance quantiles using one mergeable sketch per departure country."""
    fractions = [percentile / 100 for percentile in percentiles]
    country_quantiles = (
        with_distance(routes, airports)
        .groupBy("country")
        .agg(
            count("*").alias("route_count"),
            percentile_approx("distance_km", fractions, _QUANTILE_ACCURACY).alias(
                "lengths"
            ),
        )
    )
    quantile_entries = explode(map_from_arrays(lit(list(percentiles)), "lengths"))
    return country_quantiles.select(
        "*", quantile_entries.alias("percent_level", "approx_km")
    ).select("country", "percent_level", "route_count", "approx_km")


def find_misplaced_airports(
    airports: DataFrame, allowed_hours: float = 3.5
) -> DataFrame:
    """Find airports whose UTC offset is over ``allowed_hours`` from what their longitude implies.

    Civil time never deviates from solar time by much more than the default. ``looks_swapped``
    indicates whether swapping latitude and longitude gives coordinates consistent with the offset.
    """
    latitude = col("latitude")
    longitude = col("longitude")

    def offset_error_degrees(lon: Column) -> Column:
        return F.abs(
            pmod(col("timezone") * _DEGREES_PER_HOUR - lon + 180, lit(360)) - 180
        )

    allowed_degrees = allowed_hours * _DEGREES_PER_HOUR
    is_valid_if_swapped = geo.is_valid_position(longitude, latitude)
    return (
        airports.filter(
            geo.is_valid_position(latitude, longitude) | is_valid_if_swapped
        )
        .filter(
            col("timezone").between(*geo.UTC_OFFSET_RANGE)
            & (offset_error_degrees(longitude) > allowed_degrees)
        )
        .select(
            "airport_id",
            latitude,
            longitude,
            "timezone",
            (offset_error_degrees(longitude).cast("double") / _DEGREES_PER_HOUR).alias(
                "hours_off"
            ),
            (
                is_valid_if_swapped
                & (offset_error_degrees(latitude) <= allowed_degrees)
            ).alias("looks_swapped"),
        )
    )


def cluster_duplicate_airports(airports: DataFrame, limit_km: float = 1.0) -> DataFrame:
    """Cluster airports by single linkage within ``limit_km``, omitting singleton clusters."""
    points = get_geolocated_airports(airports).select(
        col("airport_id").alias("node"), "position.*"
    )
    members = cluster_by_proximity(
        points, geo.chord_length(limit_km), geo.chord_length(_LINK_TOLERANCE_KM)
    )
    clusters = with_component_totals(materialize(members))
    return clusters.toDF("airport_id", "cluster_id", "cluster_size").filter(
        "cluster_size > 1"
    )
