"""Intermediate tables, written to the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from routewarden.filesystem import ManagedDirectory
from routewarden.session import is_single_process
from routewarden.sizes import fits_broadcast

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="routewarden-"))
    return spark.sparkContext.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> ManagedDirectory:
    return ManagedDirectory(
        spark, f"{shared_folder(spark)}/routewarden-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application ends."""
    return _create_temp_folder(spark).path


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: ManagedDirectory

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]

    def discard(self) -> None:
        """Delete the snapshot's files. ``rows`` must not be read afterwards."""
        self.folder.remove()


class TemporaryTables:
    """Context manager that deletes the snapshots created in its scope on exit."""

    current: ContextVar["TemporaryTables | None"] = ContextVar(
        "temporary_tables", default=None
    )

    def __enter__(self) -> "TemporaryTables":
        self.folders: list[ManagedDirectory] = []
        self._outer = self.current.get()
        self.current.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        self.current.set(self._outer)
        for folder in self.folders:
            folder.remove()

    def spare(self, result: Snapshot) -> None:
        """Exclude a snapshot from this scope's cleanup and move it to the outer scope, if any."""
        self.folders.remove(result.folder)
        if self._outer:
            self._outer.folders.append(result.folder)


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``rows`` to the shared folder and evaluate aggregate ``metrics`` in the same pass.

    Writing to Parquet truncates the lineage like a checkpoint. Unlike a checkpoint, the result is
    compressed, supports column pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark)
    if scope := TemporaryTables.current.get():
        scope.folders.append(folder)
    path = f"{folder.path}/rows"
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(
        observation, count("*").alias("row_count"), *metric_columns
    ).write.parquet(path)
    return Snapshot(
        spark.read.schema(rows.schema).parquet(path), observation.get, folder
    )


def stage(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Write a `snapshot` and have Spark clean up its shuffle files immediately.

    If cleanup were left to the garbage collector, shuffle files from every step of a job would
    accumulate on disk.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return snapshot(rows, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute and store ``rows``, for plans that read them more than once."""
    return snapshot(rows).rows


def is_large(table: DataFrame) -> bool:
    """Return whether the table is too large to broadcast, so its plans write intermediate tables.

    The shared folder is required regardless of size. Otherwise a small test run would pass with a
    configuration that fails at full scale.
    """
    shared_folder(table.sparkSession)
    return not fits_broadcast(table)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Like `materialize`, unless the input is small enough that recomputing it is cheaper.

    Use this for aggregates that serve as lookup tables: Spark estimates an aggregate to be as large
    as its input, whereas the materialized table is often small enough to broadcast.
    """
    return materialize(rows) if is_large(rows) else rows
