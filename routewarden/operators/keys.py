"""Counting and deduplication by key. Null is treated as a regular key value.

These operations use aggregations, so each task partially aggregates hot keys before the shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct


def count_by(
    df: DataFrame, keys: Sequence[str], count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row count per key as ``count_col``, along with any extra aggregates."""
    return df.groupBy(*keys).agg(count("*").alias(count_col), *extra_aggs)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``dup_count`` and any extra aggregates."""
    counts = df.groupBy(*keys).agg(count("*").alias("dup_count"), *extra_aggs)
    return counts.filter("dup_count > 1")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, with nulls sorted first."""
    return _one_per_key(df, keys, min_by(_non_key_struct(df, keys), struct(*order_by)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending ``order_by`` order, with nulls sorted first."""
    return _one_per_key(df, keys, max_by(_non_key_struct(df, keys), struct(*order_by)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(column for column in df.columns if column not in keys))


def _one_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(agg_expr.alias("_chosen"))
    return deduplicated.select(*keys, "_chosen.*").select(df.columns)
