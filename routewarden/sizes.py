"""Estimate DataFrame sizes and partition counts from plan statistics, without running a job."""

from pyspark.sql import DataFrame, SparkSession

from routewarden.session import get_shuffle_partitions

_MIN_BYTES_PER_TASK = 256 << 10
_SMALL_TABLE_BYTES = 32 << 20
# Measured in Parquet bytes; the rows are about 20 times larger in memory.
_MOST_BYTES_PER_TASK = 4 << 20
_SMALL_TASK_COUNT = 16
# Lower bound on the Parquet bytes per row needed to encode many distinct rows.
_MIN_BYTES_PER_ROW = 2
# Spark reports an exabyte-scale estimate for sources of unknown size.
_UNKNOWN_SIZE = 1 << 50


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, capped at the total size of the table's inputs.

    The optimizer multiplies the sizes of joined tables, which overestimates a join on a key.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(table) <= _get_broadcast_threshold(table.sparkSession)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled; a threshold of -1 disables them."""
    return _get_broadcast_threshold(spark) > 0


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of distinct rows that could fit within the broadcast threshold."""
    return _get_broadcast_threshold(spark) // _MIN_BYTES_PER_ROW


def bounded_partition_count(df: DataFrame) -> int | None:
    """Return a partition count that keeps partition size bounded as the table grows.

    Spark uses a fixed shuffle partition count and coalesces by compressed size. Return None for
    inputs that are small or of unknown size, where that default is sufficient.
    """
    size_bytes = 0 if df.isStreaming else estimate_size_bytes(df)
    num_partitions = size_bytes // _MOST_BYTES_PER_TASK
    if num_partitions < _SMALL_TASK_COUNT or size_bytes >= _UNKNOWN_SIZE:
        return None
    return max(num_partitions, get_shuffle_partitions(df.sparkSession))


def full_partition_count(df: DataFrame) -> int:
    """Return how many maximum-size partitions the DataFrame fills, or 0 if its size is unknown."""
    size_bytes = estimate_size_bytes(df)
    return size_bytes // _MOST_BYTES_PER_TASK if size_bytes < _UNKNOWN_SIZE else 0


def sort_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count for a sort, scaled up or down for the input size.

    By default, Spark coalesces partitions by compressed size, so highly compressible data
    results in more rows per task.
    """
    max_useful_partitions = 1 + estimate_size_bytes(df) // _MIN_BYTES_PER_TASK
    return max(
        min(max_useful_partitions, get_shuffle_partitions(df.sparkSession)),
        full_partition_count(df),
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table by a unique key to parallelize expensive per-row work.

    A few megabytes of Parquet form a single row group, which only one task can read. Streams and
    tables large enough to use all cores are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < _SMALL_TABLE_BYTES
        else df
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
