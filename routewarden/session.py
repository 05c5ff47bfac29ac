"""SparkSession setup and utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def build_session(
    app_name: str = "routewarden", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs that iterate or run many checks reuse more generated classes than the default 100.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation so that Spark knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Wait for all actions to finish, then raise the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
