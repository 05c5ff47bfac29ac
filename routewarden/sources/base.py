"""Data source protocols and shared error handling for jobs."""

from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from routewarden.schemas import Table

# Exceptions raised by failed reads, queries or writes, as opposed to bugs in Python code.
DATA_ERRORS = (PySparkException, Py4JJavaError, FileNotFoundError)


class StoredTables(Protocol):
    """A source of previously loaded airport, airline and route tables."""

    def read(self, table: Table) -> DataFrame: ...


class Deliveries(Protocol):
    """A source of raw lines from each table's delivered files, with schema ``schemas.LINES_DDL``."""

    def lines(
        self,
        table: Table,
        skipped_files: list[str] | None = None,
        processed_files: set[str] | None = None,
    ) -> DataFrame:
        """Read the raw lines delivered for the table.

        Unreadable files raise an error unless ``skipped_files`` is provided to record them.
        Sources that can skip files exclude those in ``processed_files`` and add newly read files
        to that set.
        """


class JobFailed(RuntimeError):
    """Raised when a job aborts to avoid publishing incorrect results."""


def require_success(status_df: DataFrame) -> None:
    """Raise ``JobFailed`` if any row has an ``error_text``, naming each by its first column."""
    failures = [
        f"{row[0]}: {row.error_text}" for row in status_df.collect() if row.error_text
    ]
    if failures:
        raise JobFailed("; ".join(failures))


def error_text(error: Exception) -> str:
    """Return a one-line error message for status tables and error reports."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def is_unreadable_input(error: Exception) -> bool:
    """Return whether the cause is a missing or corrupt file rather than, e.g., a cluster failure."""
    conditions = ("[PATH_NOT_FOUND]", "[FAILED_READ_FILE")
    is_spark_read_error = any(
        condition in error_text(error) for condition in conditions
    )
    return is_spark_read_error or isinstance(error, FileNotFoundError)
