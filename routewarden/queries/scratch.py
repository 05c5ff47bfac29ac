"""Temporary output folders and databases for jobs that run as queries."""

import atexit
import os
import uuid
from functools import partial

from pyspark.sql import SparkSession

from routewarden import filesystem
from routewarden.schemas import Table
from routewarden.session import is_single_process, run_concurrently
from routewarden.sources.base import StoredTables
from routewarden.sources.database import Database
from routewarden.sources.jdbc import JdbcDatabase
from routewarden.sources.reports import ReportFolder
from routewarden.workspace import create_scratch_folder

JDBC_URL_SETTING = "spark.routewarden.jdbc.url"

# Suppress the log file in the working directory and tune buffers for a single bulk insert.
_DERBY_SETTINGS = {
    "derby.stream.error.file": os.devnull,
    "derby.storage.pageSize": 32 << 10,
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 64 << 20,
    "derby.storage.checkpointInterval": 128 << 20,
}


def create_report_folder(spark: SparkSession) -> ReportFolder:
    return ReportFolder(spark, create_scratch_folder(spark))


def create_scratch_database(spark: SparkSession) -> Database:
    """Return a uniquely named database with no tables."""
    database = Database(
        spark, f"routewarden_{uuid.uuid4().hex}", create_scratch_folder(spark)
    )
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_drop_from_metastore, database)
    return database


def copy_tables(source: StoredTables, database: Database, *tables: Table) -> Database:
    """Copy the tables into the database so that a job can modify them safely."""
    database.create(tables)
    copy_actions = [
        partial(database.append, table, source.read(table), "copied")
        for table in tables
    ]
    run_concurrently(database.spark, copy_actions)
    return database


def get_empty_jdbc_database(spark: SparkSession) -> JdbcDatabase:
    """Return the empty database at the configured JDBC URL, defaulting to embedded Derby.

    Only one process can open an embedded database, so the URL is required on a cluster.
    """
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return JdbcDatabase(spark, url)
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    scheme, _, path = filesystem.qualify_path(
        spark, create_scratch_folder(spark)
    ).partition(":")
    for name, value in _DERBY_SETTINGS.items():
        spark._jvm.System.getProperties().putIfAbsent(name, str(value))
    storage = "directory" if scheme == "file" else "memory"
    return JdbcDatabase(
        spark, f"jdbc:derby:{storage}:{path}/database;create=true", connections=2
    )


def _drop_from_metastore(database: Database) -> None:
    if SparkSession.getActiveSession():
        database.spark.sql(f"DROP DATABASE IF EXISTS {database.name} CASCADE")
