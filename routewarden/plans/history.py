"""The validation history: one row per run and anomaly type."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
)

from routewarden.functions.moments import Moments, is_outlier
from routewarden.operators.numbering import with_row_numbers
from routewarden.schemas import ANOMALY_TYPES


def run_id(run_time: datetime) -> str:
    """Format a timezone-aware datetime as a UTC run ID, such as ``20240102T030405Z``."""
    if run_time.tzinfo is None:
        raise ValueError("a run's instant needs a time zone")
    return run_time.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")


def with_run_metadata(
    summary: DataFrame, run_time: datetime, time_zone: str = "UTC"
) -> DataFrame:
    """Convert a summary to history rows by adding ``run_timestamp`` (local time) and ``run_id``."""
    local_time = run_time.astimezone(ZoneInfo(time_zone)).strftime("%Y-%m-%d %H:%M:%S")
    return summary.select(
        "anomaly_type",
        "anomaly_count",
        lit(local_time).alias("run_timestamp"),
        lit(run_id(run_time)).alias("run_id"),
    )


def get_latest_summary(history: DataFrame) -> DataFrame:
    """Return the latest run's rows as logged, without filling in missing anomaly types."""
    latest_timestamp = history.agg(F.max("run_timestamp")).scalar()
    return history.filter(col("run_timestamp") == latest_timestamp).select(
        "anomaly_type", "anomaly_count"
    )


def find_suspect_runs(history: DataFrame) -> DataFrame:
    """Find runs with unreliable history rows and report each run's most severe ``problem``.

    A run is conflicting if it has different counts for one anomaly type, partial if it is missing
    any of the six types (e.g. after failing midway), and repeated if it was logged more than once.
    """
    per_type = history.groupBy("run_timestamp", "anomaly_type").agg(
        F.count("*").alias("entries"),
        (F.min("anomaly_count") < F.max("anomaly_count")).alias("disagrees"),
    )
    missing_type_count = len(ANOMALY_TYPES) - count_if(
        col("anomaly_type").isin(*ANOMALY_TYPES)
    )
    problem = (
        when(bool_or("disagrees"), "conflicting")
        .when(missing_type_count > 0, "partial")
        .when(F.max("entries") > 1, "repeated")
    )
    runs = per_type.groupBy("run_timestamp").agg(
        problem.alias("problem"),
        F.sum("entries").alias("row_count"),
        missing_type_count.alias("absent_types"),
    )
    return runs.filter("problem IS NOT NULL")


def compute_trend(
    history: DataFrame, lookback_runs: int = 30, block_size: int = 1000
) -> DataFrame:
    """Compute run-over-run count changes and flag outliers against the previous ``lookback_runs``.

    Duplicate runs are deduplicated by taking the largest count. ``is_unusual`` uses a threshold of
    two standard deviations and is null until the lookback window is full. There are too few anomaly
    types to partition by type alone, so the window is also partitioned into blocks of consecutive
    runs, each padded with the preceding runs needed for its lookback.
    """
    key_cols = ["anomaly_type", "run_timestamp"]
    runs = history.groupBy(*key_cols).agg(F.max("anomaly_count").alias("anomaly_count"))
    primary_block = expr(f"position div {block_size}")
    last_block = expr(f"(position + {lookback_runs}) div {block_size}")
    blocks = with_row_numbers(runs, key_cols, "position").withColumn(
        "block", explode(sequence(primary_block, last_block))
    )

    count = col("anomaly_count")
    window = Window.partitionBy("block", "anomaly_type").orderBy("position")
    rolling_moments = Moments.of(count).over(window.rowsBetween(-lookback_runs, -1))
    with_stats = blocks.withColumns(
        {
            "count_change": count - lag(count).over(window),
            "recent": rolling_moments.centred(),
        }
    )
    is_unusual = when(
        col("recent.size") == lookback_runs, is_outlier(count, col("recent"))
    )
    return with_stats.filter(col("block") == primary_block).select(
        *key_cols, count, "count_change", is_unusual.alias("is_unusual")
    )
