"""Queries for creating and loading tables, inspecting delivered files and exporting data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from routewarden.jobs import load, relational
from routewarden.operators.keys import union_all
from routewarden.plans import deliveries
from routewarden.plans.references import read_stored_parents
from routewarden.queries.scratch import (
    copy_tables,
    get_empty_jdbc_database,
    create_scratch_database,
    create_report_folder,
)
from routewarden.schemas import (
    AIRLINES,
    AIRPORTS,
    PARENTS,
    ROUTE_KEY,
    ROUTES,
    TABLES,
    Table,
)
from routewarden.session import create_local_df
from routewarden.sources.lines import parse_raw_rows, parse_typed_rows
from routewarden.sources.parquet import ParquetFolder

_LOAD_ID = "delivery"


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the tables, rerun creation, and return their schemas and row counts."""
    database = create_scratch_database(spark)
    database.create()
    copy_tables(ParquetFolder(spark, data_dir), database, *TABLES)
    database.create()

    def describe_table(table: Table) -> DataFrame:
        df = database.read(table)
        columns = [
            (table.name, position, *column)
            for position, column in enumerate(df.dtypes, 1)
        ]
        ddl = "table_name string, column_no int, column_name string, data_type string"
        row_count = df.agg(count("*")).scalar()
        return create_local_df(spark, columns, ddl).withColumn("row_count", row_count)

    return union_all(map(describe_table, TABLES))


def run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into empty tables and return line counts by outcome."""
    data = ParquetFolder(spark, data_dir)
    counts = load.run_load(
        data, create_scratch_database(spark), create_report_folder(spark), _LOAD_ID
    )
    return counts.select(
        "table_name", "line_count", "blank_count", "rejected_count", "row_count"
    )


def run_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the stored tables and return row and distinct key counts."""
    data = ParquetFolder(spark, data_dir)
    database = copy_tables(data, create_scratch_database(spark), *TABLES)
    counts = load.run_load(data, database, create_report_folder(spark), _LOAD_ID)
    distinct_key_counts = union_all(
        database.read(table).agg(
            lit(table.name).alias("table_name"),
            count_distinct(table.key).alias("distinct_ids"),
        )
        for table in TABLES
    )
    rows_before = (col("row_count") - col("rows_added")).alias("rows_before")
    return counts.join(distinct_key_counts, "table_name").select(
        "table_name", rows_before, "rows_added", "row_count", "distinct_ids"
    )


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed airport rows from the delivered files, keeping the first line per ID."""
    return _load_single_table(spark, data_dir, AIRPORTS).drop("line_id")


def load_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed airline rows from the delivered files, keeping the first line per ID."""
    return _load_single_table(spark, data_dir, AIRLINES).drop("line_id")


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every parseable route line with a new route ID, without enforcing foreign keys."""
    return _load_single_table(spark, data_dir, ROUTES)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table, or null if the table cannot be read."""
    data = ParquetFolder(spark, data_dir)
    counts = [(table.name, load.stored_row_count(data, table)) for table in TABLES]
    return create_local_df(spark, counts, "table_name string, row_count bigint")


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by an initial load, with their rejection reasons."""
    database = create_scratch_database(spark)
    for table_load in load.load_tables(
        ParquetFolder(spark, data_dir), database, _LOAD_ID
    ):
        table_load.require_success()
    return database.rejected_lines.read().drop("load_id")


def read_raw_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fields of the delivered route lines, without any conversion."""
    return _read_raw_fields(spark, data_dir, ROUTES)


def read_raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fields of the delivered airport lines, without any conversion."""
    return _read_raw_fields(spark, data_dir, AIRPORTS)


def read_raw_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fields of the delivered airline lines, without any conversion."""
    return _read_raw_fields(spark, data_dir, AIRLINES)


def load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered values per column that a load would silently truncate, null or drop."""
    data = ParquetFolder(spark, data_dir)
    return union_all(
        deliveries.load_warnings(data.lines(table), table) for table in TABLES
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the defects in each delivered route file, validated against the stored parents."""
    data = ParquetFolder(spark, data_dir)
    return deliveries.file_quality(data.lines(ROUTES), read_stored_parents(data))


def reconcile_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route keys that differ between the delivered files and the stored table."""
    data = ParquetFolder(spark, data_dir)
    return deliveries.reconcile_routes(data.routes, data.lines(ROUTES))


def read_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the routes to a relational database and read them back."""
    database = get_empty_jdbc_database(spark)
    database.append(ROUTES, ParquetFolder(spark, data_dir).routes)
    return database.read(ROUTES)


def load_relational_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a relational database and return its keys and contents."""
    data = ParquetFolder(spark, data_dir)
    target = get_empty_jdbc_database(spark)
    relational.load_relational(
        data, target, create_scratch_database(spark), create_report_folder(spark)
    )
    return relational.stored_columns(target)


def readmit_rejected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined routes after loading their parents, and return each route's outcome."""
    data = ParquetFolder(spark, data_dir)
    database = copy_tables(data, create_scratch_database(spark), *TABLES)
    load.TableLoad(database, ROUTES, _LOAD_ID).run(data)
    initial_rejects = database.rejected_lines.read().withColumnRenamed(
        "reason", "first_reason"
    )
    for parent in PARENTS:
        load.TableLoad(database, parent, _LOAD_ID).run(data)
    readmitted = load.readmit_routes(database).select("line_id", "route_id")
    final_rejects = database.rejected_lines.read().filter(
        col("table_name") == ROUTES.name
    )
    return (
        parse_typed_rows(initial_rejects, ROUTES)
        .select("line_id", *ROUTE_KEY, "first_reason")
        .join(
            final_rejects.selectExpr("line_id", "reason AS final_reason"),
            "line_id",
            "left",
        )
        .join(readmitted, "line_id", "left")
    )


def write_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the airports as a CSV report and read it back."""
    reports = create_report_folder(spark)
    reports.save(AIRPORTS.name, ParquetFolder(spark, data_dir).airports)
    return reports.read(AIRPORTS.name, AIRPORTS.ddl)


def _read_raw_fields(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    lines = ParquetFolder(spark, data_dir).lines(table)
    return parse_raw_rows(lines, table).select("line_id", *table.delivered_columns)


def _load_single_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    database = create_scratch_database(spark)
    table_load = load.TableLoad(database, table, _LOAD_ID, enforce_foreign_keys=False)
    table_load.run(ParquetFolder(spark, data_dir))
    return database.read_batch(table, _LOAD_ID)
