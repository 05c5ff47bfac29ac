"""Outlier detection for DataFrames with one count per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from routewarden.functions import moments
from routewarden.functions.moments import Moments
from routewarden.operators.keys import count_by
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.workspace import materialize_if_large


def with_sigma_test(
    counts: DataFrame, value_col: str, threshold: float = 2
) -> DataFrame:
    """Add the global ``mean``, population standard ``deviation`` and an ``is_outlier`` flag.

    The statistics use a scalar subquery because an unpartitioned window would run in a single task.
    """
    stats = counts.agg(Moments.of(col(value_col)).centred()).scalar()
    return _with_outlier_columns(
        counts.withColumn("_spread", stats), value_col, threshold
    )


def with_grouped_sigma_test(
    counts: DataFrame,
    value_col: str,
    key_col: str,
    group_col: str,
    threshold: float = 2,
) -> DataFrame:
    """Like `with_sigma_test`, but compute the statistics per ``group_col``."""
    counts = materialize_if_large(counts)
    stats = counts.groupBy(group_col).agg(
        Moments.of(col(value_col)).centred().alias("_spread")
    )
    stats_lookup = Lookup(materialize_if_large(stats), [group_col], nulls_match=True)
    return _with_outlier_columns(
        join_lookups(counts, stats_lookup, spread_by=[key_col]), value_col, threshold
    )


def with_median_test(
    counts: DataFrame, value_col: str, threshold: float = 5
) -> DataFrame:
    """Add the exact ``median``, the median absolute deviation ``mad``, and ``is_outlier``.

    Both medians are computed from a histogram of the counts. Counts that sum to N have fewer than
    sqrt(2N) distinct values, so the histogram stays small.
    """
    histogram = count_by(counts, [value_col], "_frequency")
    median = histogram.agg(percentile(value_col, 0.5, col("_frequency"))).scalar()
    abs_deviation = F.abs(col(value_col) - col("median"))
    mad = histogram.withColumn("median", median).agg(
        percentile(abs_deviation, 0.5, col("_frequency"))
    )
    with_stats = counts.withColumns({"median": median, "mad": mad.scalar()})
    return with_stats.withColumn("is_outlier", abs_deviation > threshold * col("mad"))


def _with_outlier_columns(
    counts: DataFrame, value_col: str, threshold: float
) -> DataFrame:
    stats = col("_spread")
    return counts.withColumns(
        {
            "mean": moments.mean(stats),
            "deviation": moments.deviation(stats),
            "is_outlier": moments.is_outlier(col(value_col), stats, threshold),
        }
    ).drop("_spread")
