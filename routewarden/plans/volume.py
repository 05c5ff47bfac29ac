"""Route count statistics, outliers and rankings for airports and airlines.

Every plan first aggregates routes to one count per ID. Duplicate routes are all counted, IDs need
not exist in a parent table, and null IDs form their own group unless ``drop_null_keys`` is set.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from routewarden.operators import outliers, ranking
from routewarden.operators.keys import count_by
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.plans.references import select_parent_ids
from routewarden.schemas import AIRLINE, SOURCE, ForeignKey

TOP_N = 10

_STAT_COLUMN_NAMES = {"mean": "avg_routes", "deviation": "std_routes"}


def count_routes_by_foreign_key(
    routes: DataFrame, fk: ForeignKey, count_column: str, drop_null_keys: bool = False
) -> DataFrame:
    """Count routes per value of ``fk``, returning the count in ``count_column``."""
    filtered_routes = (
        routes.filter(isnotnull(fk.id_column)) if drop_null_keys else routes
    )
    return count_by(filtered_routes, [fk.id_column], count_column)


def compute_route_count_stats(
    routes: DataFrame,
    fk: ForeignKey,
    drop_null_keys: bool = False,
    num_stddevs: float = 2,
) -> DataFrame:
    """Compute each ID's ``total_routes`` and ``is_outlier`` flag.

    Every row also includes ``avg_routes`` and ``std_routes``, computed across all IDs.
    """
    counts = count_routes_by_foreign_key(routes, fk, "total_routes", drop_null_keys)
    flagged_counts = outliers.with_sigma_test(counts, "total_routes", num_stddevs)
    return flagged_counts.withColumnsRenamed(_STAT_COLUMN_NAMES)


def find_route_count_outliers(
    routes: DataFrame,
    fk: ForeignKey,
    drop_null_keys: bool = False,
    num_stddevs: float = 2,
) -> DataFrame:
    """Return IDs with a count over ``num_stddevs`` population standard deviations from the mean."""
    return _filter_outliers(
        compute_route_count_stats(routes, fk, drop_null_keys, num_stddevs)
    )


def find_outliers_within_country(
    routes: DataFrame, airports: DataFrame, num_stddevs: float = 2
) -> DataFrame:
    """Return known airports whose departure count is an outlier within their country."""
    airport_countries = select_parent_ids(airports, SOURCE, col("country"))
    counts = airport_countries.join(
        count_routes_by_foreign_key(routes, SOURCE, "total_routes"), SOURCE.id_column
    )
    flagged_counts = outliers.with_grouped_sigma_test(
        counts, "total_routes", SOURCE.id_column, "country", num_stddevs
    )
    return _filter_outliers(flagged_counts.withColumnsRenamed(_STAT_COLUMN_NAMES))


def find_robust_outliers(
    routes: DataFrame, fk: ForeignKey, num_mads: float = 5
) -> DataFrame:
    """Return outlier IDs by median absolute deviation (MAD), which is robust to an extreme hub."""
    counts = count_routes_by_foreign_key(routes, fk, "total_routes")
    flagged_counts = outliers.with_median_test(counts, "total_routes", num_mads)
    column_renames = {"median": "median_routes", "mad": "mad_routes"}
    return _filter_outliers(flagged_counts.withColumnsRenamed(column_renames))


def airline_rank(
    routes: DataFrame, dense: bool = False, drop_null_keys: bool = False
) -> DataFrame:
    """Return every airline with its ``route_count`` and ``airline_rank``."""
    counts = count_routes_by_foreign_key(routes, AIRLINE, "route_count", drop_null_keys)
    return ranking.with_rank(counts, "route_count", "airline_id", "airline_rank", dense)


def top_airlines(
    routes: DataFrame,
    dense: bool = False,
    drop_null_keys: bool = False,
    size: int = TOP_N,
) -> DataFrame:
    """Return the top ``size`` rows of `airline_rank`, breaking ties by lowest ID."""
    return get_top_airlines_from_counts(
        count_routes_by_foreign_key(routes, AIRLINE, "route_count", drop_null_keys),
        dense,
        size,
    )


def get_top_airlines_from_counts(
    counts: DataFrame, dense: bool = False, size: int = TOP_N
) -> DataFrame:
    """`top_airlines`, given the ``route_count`` of each ``airline_id``."""
    return ranking.get_top_ranked(
        counts, "route_count", "airline_id", "airline_rank", size, dense
    )


def get_top_delivered_airlines(delivered_routes: DataFrame) -> DataFrame:
    """Return the top airlines using the raw file rules: dense ranks and non-null string IDs."""
    return get_top_delivered_airlines_from_counts(
        count_routes_by_foreign_key(delivered_routes, AIRLINE, "route_count")
    )


def get_top_delivered_airlines_from_counts(counts: DataFrame) -> DataFrame:
    """Compute `get_top_delivered_airlines` from a precomputed ``route_count`` per ``airline_id``."""
    top_airlines = get_top_airlines_from_counts(
        counts.filter("airline_id IS NOT NULL"), dense=True
    )
    return top_airlines.withColumn("airline_id", col("airline_id").cast("string"))


def get_top_airlines_by_country(
    routes: DataFrame, airports: DataFrame, size: int = TOP_N
) -> DataFrame:
    """Return the top airlines by route count for each departure country."""
    country_lookup = Lookup(
        select_parent_ids(airports, SOURCE, col("country")), [SOURCE.id_column], "inner"
    )
    routes_with_country = join_lookups(routes, country_lookup, spread_by=["route_id"])
    counts = count_by(routes_with_country, ["country", "airline_id"], "route_count")
    order_by = ranking.order_by_count_desc("route_count", "airline_id")
    rank = F.rank().over(Window.partitionBy("country").orderBy(desc("route_count")))
    top_airlines = ranking.top_n_per_group(counts, ["country"], order_by, size)
    return top_airlines.select(
        *counts.columns, rank.cast("bigint").alias("airline_rank")
    )


def _filter_outliers(flagged_counts: DataFrame) -> DataFrame:
    return flagged_counts.filter("is_outlier").drop("is_outlier")
