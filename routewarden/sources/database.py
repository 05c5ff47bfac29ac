"""Table storage exposed as a database in the Spark catalog."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routewarden import filesystem
from routewarden.operators.numbering import IdScheme
from routewarden.schemas import AIRPORTS, TABLES, Table
from routewarden.sources.folders import BatchTable, VersionedTable

REJECTED_LINES_DDL = (
    "table_name string, line_id bigint, file_name string, line_no int, reason string,"
    " raw_line string, load_id string"
)
_REVISION_PATTERN = re.compile(r"(?:([0-9]+)-)?(.*)", re.DOTALL)


class Quarantine:
    """Storage for rejected lines, grouped by load.

    Revalidating a load's lines creates a new revision. Only the latest revision is read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchTable(spark, path, REJECTED_LINES_DDL)

    def read(self, *names: str) -> DataFrame:
        """Return the currently rejected lines for the named loads, or for all loads by default."""
        latest_revisions = self.revisions()
        batch_names = [
            _format_revision_name(name, latest_revisions[name])
            for name in names or latest_revisions
            if name in latest_revisions
        ]
        return self._batches.read_each(batch_names)

    def revisions(self) -> dict[str, int]:
        """Return the latest revision number for each load. Revisions start at 0."""
        parsed_batches = (
            _REVISION_PATTERN.fullmatch(batch).groups("0")
            for batch in self._batches.batches()
        )
        return {
            name: revision
            for revision, name in sorted((int(n), name) for n, name in parsed_batches)
        }

    def adopt(self, staging_path: str, name: str, revision: int = 0) -> None:
        self._batches.adopt(staging_path, _format_revision_name(name, revision))


class Database:
    """Airports, airlines and routes as Parquet tables under ``location``, queryable in SQL.

    Appends are idempotent per batch name and replacements are atomic. The files are the source of
    truth: the catalog is synced to them after a write, or in a session without a metastore.
    ``route_ids`` controls how loads and merges assign IDs to new routes.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        route_ids: IdScheme = IdScheme.AUTO,
    ):
        self.spark = spark
        self.name = name
        self.route_ids = IdScheme(route_ids)
        default_location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
        self.location = filesystem.qualify_path(spark, location or default_location)
        self.rejected_lines = Quarantine(spark, f"{self.location}/rejected_lines")
        self.retired_airports = BatchTable(
            spark,
            f"{self.location}/retired_airports",
            f"{AIRPORTS.ddl}, survivor_id bigint",
        )
        self._files = {
            table: VersionedTable(spark, f"{self.location}/{table.name}", table.ddl)
            for table in TABLES
        }

    def create(self, tables: Sequence[Table] = TABLES) -> None:
        """Create the database and its tables if they do not exist, preserving existing data."""
        for table in tables:
            self._attach(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table, raising an error if it was never created."""
        if filesystem.exists(self.spark, self._files[table].path):
            self._attach(table)
        return self.spark.table(self.sql_name(table))

    def sql_name(self, table: Table) -> str:
        return f"{_quote_identifier(self.name)}.{table.name}"

    def has_batch(self, table: Table, batch: str) -> bool:
        """Return whether the batch was ever committed, even if the table was later replaced."""
        return self._files[table].current.has(batch) or self._replaced_batches(
            table
        ).has(batch)

    def read_batch(self, table: Table, batch: str) -> DataFrame:
        """Return the rows added by a batch, each with its source ``line_id``, if any."""
        current_version = self._files[table].current
        return BatchTable(
            self.spark, current_version.path, f"line_id bigint, {table.ddl}"
        ).read(batch)

    def append(self, table: Table, df: DataFrame, batch: str) -> None:
        self._check_writable(table)
        if not self.has_batch(table, batch):
            self._files[table].current.append(df, batch)
        self._publish(table)

    def adopt(self, table: Table, staging_path: str, batch: str) -> None:
        """Like `append`, but for rows already staged in a directory on the same file system."""
        self._check_writable(table)
        if not self.has_batch(table, batch):
            self._files[table].current.adopt(staging_path, batch)
        self._publish(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows, including extra columns."""
        self._check_writable(table)
        versioned_table = self._files[table]
        for batch in versioned_table.current.batches():
            self._replaced_batches(table).add_empty(batch)
        versioned_table.replace(df)
        self._publish(table)
        return self.spark.read.schema(df.schema).parquet(versioned_table.current.path)

    def _replaced_batches(self, table: Table) -> BatchTable:
        return BatchTable(
            self.spark, f"{self._files[table].path}/_replaced_batches", table.ddl
        )

    def _attach(self, table: Table) -> bool:
        """Have the catalog show the current files. False if something else keeps the table."""
        versioned_table = self._files[table]
        if not self.spark.catalog.tableExists(self.sql_name(table)):
            self._register(table, versioned_table.current.path)
            return True
        location = self._catalog_location(table)
        is_owned = location.startswith(f"{versioned_table.path}/")
        if is_owned and location != versioned_table.current.path:
            self._publish(table)
        return is_owned

    def _register(self, table: Table, path: str) -> None:
        filesystem.make_directory(self.spark, path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}"
            f" LOCATION {_quote_literal(self.location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({table.ddl}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_literal(path)}"
        )

    def _catalog_location(self, table: Table) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name(table)}"
        ).collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        return filesystem.qualify_path(self.spark, location)

    def _check_writable(self, table: Table) -> None:
        if not self._attach(table):
            raise ValueError(
                f"{self.sql_name(table)} is kept at {self._catalog_location(table)} by something"
                " else; it can be checked but not loaded"
            )

    def _publish(self, table: Table) -> None:
        quoted_path = _quote_literal(self._files[table].current.path)
        self.spark.sql(f"ALTER TABLE {self.sql_name(table)} SET LOCATION {quoted_path}")


def _format_revision_name(name: str, revision: int) -> str:
    return f"{revision}-{name}" if revision else name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
