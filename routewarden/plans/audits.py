"""Data quality audits for problems that key constraints do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    when,
)

from routewarden.functions.codes import (
    is_code_mismatch,
    is_malformed_code,
    normalize_code,
)
from routewarden.functions.delimited import is_blank
from routewarden.functions.geo import UTC_OFFSET_RANGE
from routewarden.functions.predicates import any_null, sum_where
from routewarden.operators.keys import union_all
from routewarden.operators.lookup import Lookup, sample_keys, join_lookups
from routewarden.plans.connections import count_routes_by_direction, is_one_way
from routewarden.plans.references import PARENT_KEY, Parents
from routewarden.schemas import (
    AIRPORT_PAIR,
    DESTINATION,
    FOREIGN_KEYS,
    PARENTS,
    SOURCE,
    ForeignKey,
    Table,
)
from routewarden.session import create_local_df
from routewarden.sizes import full_partition_count

INACTIVE_FLAGS = ("N", "n")


def find_invalid_airports(airports: DataFrame) -> DataFrame:
    """Return one row per airport and ``problem`` in its name, coordinates, UTC offset or codes."""
    latitude = col("latitude")
    longitude = col("longitude")
    checks = {
        "missing_name": isnull("airport_name") | is_blank(col("airport_name")),
        "missing_position": any_null(["latitude", "longitude"]),
        "zero_position": (latitude == 0) & (longitude == 0),
        "bad_latitude": ~latitude.between(-90, 90),
        "bad_longitude": ~longitude.between(-180, 180),
        "bad_timezone": ~col("timezone").between(*UTC_OFFSET_RANGE),
        "bad_iata": is_malformed_code(col("iata"), 3),
        "bad_icao": is_malformed_code(col("icao"), 4),
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    return airports.select("airport_id", explode(problems).alias("problem")).dropna()


def find_code_id_mismatches(routes: DataFrame, parents: Parents) -> DataFrame:
    """Find route references whose code matches neither the parent's IATA nor its ICAO code.

    Each foreign key is projected to two IDs and a code, then joined only to its own parent table.
    """
    parent_codes = {f"parent_{kind}": normalize_code(kind) for kind in ("iata", "icao")}
    is_mismatch = is_code_mismatch("route_code", *parent_codes)

    def find_mismatches(fk: ForeignKey) -> DataFrame:
        route_refs = routes.select(
            "route_id",
            col(fk.id_column).alias("ref_id"),
            normalize_code(fk.code_column).alias("route_code"),
        )
        parent = parents.of(fk.parent).withColumns(parent_codes)
        codes_by_id = parent.select(col(fk.parent.key).alias("ref_id"), *parent_codes)
        lookup = Lookup(codes_by_id, ["ref_id"], "inner", where=is_mismatch)
        return join_lookups(route_refs, lookup, spread_by=["route_id"]).select(
            "route_id",
            lit(fk.kind).alias("ref_kind"),
            "ref_id",
            "route_code",
            *parent_codes,
        )

    return union_all(map(find_mismatches, FOREIGN_KEYS))


def find_shared_codes(parents: Parents) -> DataFrame:
    """Find codes duplicated within the IATA or ICAO column of the airports or airlines table."""
    codes = parents.stacked("iata", "icao").unpivot(
        list(PARENT_KEY), ["iata", "icao"], "code_kind", "code"
    )
    return (
        codes.withColumn("code", normalize_code("code"))
        .filter("code IS NOT NULL")
        .groupBy("parent_table", "code_kind", "code")
        .agg(
            count("*").alias("holder_count"),
            F.min("ref_id").alias("lowest_id"),
            F.max("ref_id").alias("highest_id"),
        )
        .filter("holder_count > 1")
    )


def find_unused_references(routes: DataFrame, parents: Parents) -> DataFrame:
    """Find airports and airlines whose ID is not referenced by any route."""

    def find_unreferenced(table: Table) -> DataFrame:
        ids = array(*(fk.id_column for fk in FOREIGN_KEYS if fk.parent == table))
        referenced_ids = routes.select(explode(ids).alias("parent_id")).distinct()
        records = parents.of(table).select(
            lit(table.name).alias("parent_table"),
            col(table.key).alias("parent_id"),
            col(f"{table.entity}_name").alias("parent_name"),
            "country",
        )
        return records.join(referenced_ids, "parent_id", "left_anti").select(
            records.columns
        )

    return union_all(find_unreferenced(table) for table in PARENTS)


def find_inactive_airlines_with_routes(
    routes: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return inactive airlines that still have routes, with their route and airport counts."""
    inactive_airlines = airlines.filter(col("active").isin(*INACTIVE_FLAGS))
    inactive_lookup = Lookup(
        inactive_airlines.select("airline_id"), ["airline_id"], "left_semi"
    )
    counts = (
        join_lookups(routes, inactive_lookup, spread_by=["route_id"])
        .select(
            "airline_id", posexplode(array(*AIRPORT_PAIR)).alias("end", "airport_id")
        )
        .groupBy("airline_id")
        .agg(
            count_if(col("end") == 0).alias("route_count"),
            count_distinct("airport_id").alias("airport_count"),
        )
    )
    return inactive_airlines.select("airline_id", "airline_name").join(
        counts, "airline_id"
    )


def find_one_way_routes(routes: DataFrame) -> DataFrame:
    """Find complete route keys that have no return route on the same airline.

    ``other_return`` indicates whether another airline flies the return route.
    """
    is_ascending = col("up.count") > 0
    lower_id = col("lower_end")
    upper_id = col("upper_end")
    one_way = (
        count_routes_by_direction(routes)
        .filter(is_one_way())
        .select(
            "airline_id",
            when(is_ascending, lower_id).otherwise(upper_id).alias(SOURCE.id_column),
            when(is_ascending, upper_id)
            .otherwise(lower_id)
            .alias(DESTINATION.id_column),
            greatest("up.count", "down.count").alias("route_count"),
        )
    )
    reversed_pairs = (
        routes.select(*reversed(AIRPORT_PAIR)).toDF(*AIRPORT_PAIR).distinct()
    )
    return_lookup = Lookup(
        reversed_pairs.withColumn("other_return", lit(True)), AIRPORT_PAIR
    )
    joined = join_lookups(
        one_way,
        return_lookup,
        spread_by=["airline_id"],
        sample=lambda: sample_keys(routes),
    )
    return joined.fillna(False, "other_return")


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute null and distinct counts per column, plus blank count and max length for text.

    Each column is scanned separately as (column, value) rows, so a task aggregates only one column.
    Keys are nearly unique, so they are repartitioned into small tasks before aggregation rather
    than aggregated map-side.
    """

    def unpivot_column(name: str) -> DataFrame:
        position = lit(table.columns.index(name)).alias("position")
        return df.select(position, col(name).cast("string").alias("value"))

    key_cells = unpivot_column(table.key)
    if num_partitions := full_partition_count(df):
        key_cells = key_cells.repartition(num_partitions, "value")
    non_key_cells = union_all(
        unpivot_column(name) for name in table.columns if name != table.key
    )
    column_stats = union_all(map(_compute_column_stats, (key_cells, non_key_cells)))
    column_metadata = create_local_df(
        df.sparkSession,
        [
            (position, field.name, field.is_text)
            for position, field in enumerate(table.fields)
        ],
        "position int, column_name string, is_text boolean",
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        column_metadata.join(column_stats, "position", "left")
        .fillna(0, [*count_cols, "blank_count"])
        .select(
            lit(table.name).alias("table_name"),
            "column_name",
            *count_cols,
            when(col("is_text"), col("blank_count")).alias("blank_count"),
            when(col("is_text"), col("max_length")).alias("max_length"),
        )
    )


def _compute_column_stats(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(isnull("value"), "count").alias("null_count"),
            count("value").alias("distinct_count"),
            sum_where(is_blank(col("value")), "count").alias("blank_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
