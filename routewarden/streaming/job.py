"""Base class for streaming jobs: output folder, checkpointing and query startup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routewarden.workspace import TemporaryTables, shared_folder

# Duplicates and corrections can arrive arbitrarily late, so state must never be evicted. The jobs
# therefore use no watermarks and keep state on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from there.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes the available data and exits, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def _start(
        self, writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that processes each micro-batch, then cleans up its temporary tables."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with TemporaryTables():
                process_batch(batch_df, batch_id)

        shared_folder(self.spark)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _default_state_store_settings(self.spark):
            return writer.foreachBatch(process_batch_with_cleanup).start()


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
