"""Read a folder of Parquet tables, each a file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routewarden.schemas import (
    AIRLINES,
    AIRPORTS,
    HISTORY_DDL,
    LINES_DDL,
    REVIEWS_DDL,
    ROUTES,
    Table,
)


@dataclass(frozen=True)
class ParquetFolder:
    """Reads stored tables, delivered lines and logs using their declared schemas.

    ``files_per_batch`` limits the number of new files per streaming micro-batch.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, table: Table) -> DataFrame:
        return self._read(table.name, table.ddl)

    def lines(
        self,
        table: Table,
        skipped: list[str] | None = None,
        seen_files: set[str] | None = None,
    ) -> DataFrame:
        """Read the table's lines. The read is all-or-nothing, so ``skipped`` is never modified."""
        return self._read(f"{table.entity}_lines", LINES_DDL)

    def stream(self, table: Table) -> DataFrame:
        return self._stream(table.name, table.ddl)

    def stream_lines(self, table: Table) -> DataFrame:
        return self._stream(f"{table.entity}_lines", LINES_DDL)

    @property
    def airports(self) -> DataFrame:
        return self.read(AIRPORTS)

    @property
    def airlines(self) -> DataFrame:
        return self.read(AIRLINES)

    @property
    def routes(self) -> DataFrame:
        return self.read(ROUTES)

    @property
    def reviews(self) -> DataFrame:
        return self._read("route_reviews", REVIEWS_DDL)

    @property
    def history(self) -> DataFrame:
        return self._read("validation_history", HISTORY_DDL)

    def _read(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.path}/{name}.parquet")

    def _stream(self, name: str, ddl: str) -> DataFrame:
        reader = self.spark.readStream.schema(ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")
