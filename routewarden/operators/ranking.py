"""Ranking and top-k operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    lit,
    pmod,
    xxhash64,
)

from routewarden.operators.keys import count_by
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.session import get_shuffle_partitions
from routewarden.workspace import materialize_if_large


def order_by_count_desc(count_col: str, key_col: Column | str) -> list[Column]:
    """Return sort expressions for count descending, then key ascending with nulls last."""
    return [desc(count_col), asc_nulls_last(key_col)]


def with_rank(
    counts: DataFrame, count_col: str, key_col: str, rank_col: str, dense: bool = False
) -> DataFrame:
    """Rank all rows by descending count: 1, 2, 2, 4, or 1, 2, 2, 3 if ``dense``.

    Only the histogram of the counts is sorted. Counts that sum to N have fewer than sqrt(2N)
    distinct values, about four million for ten trillion rows.
    """
    counts = materialize_if_large(counts)
    window = Window.orderBy(desc(count_col))
    rank = dense_rank().over(window)
    if not dense:
        rank = F.sum("_frequency").over(window) - col("_frequency") + 1
    ranks = count_by(counts, [count_col], "_frequency").select(
        count_col, rank.cast("bigint").alias(rank_col)
    )
    return join_lookups(
        counts, Lookup(materialize_if_large(ranks), [count_col]), spread_by=[key_col]
    )


def get_top_ranked(
    counts: DataFrame,
    count_col: str,
    key_col: str,
    rank_col: str,
    size: int,
    dense: bool = False,
) -> DataFrame:
    """Return the top ``size`` rows, ranked as in `with_rank`.

    Ranking after the limit is safe because every row with a larger count is also retained.
    """
    order_by = order_by_count_desc(count_col, key_col)
    rank = (dense_rank() if dense else F.rank()).over(Window.orderBy(desc(count_col)))
    return (
        counts.orderBy(*order_by).limit(size).withColumn(rank_col, rank.cast("bigint"))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
) -> DataFrame:
    """Return the first ``size`` rows per group, with a 1-based row number in ``place``.

    ``order_by`` must have no ties. Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark
    applies the limit in each task, which shrinks skewed groups before the shuffle. Above the
    threshold, each group is salted and limited per salt value first.
    """
    spark = df.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = _limit_by_row_number(df, [*group_cols, salt], order_by, size).drop("place")
    return _limit_by_row_number(df, group_cols, order_by, size)


def _limit_by_row_number(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    size: int,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= size)
