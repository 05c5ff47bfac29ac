"""Skew-tolerant joins from a large DataFrame to lookup tables with few rows per key.

One hub can be the source of a third of all routes, and a plain shuffle join would send those rows
to a single task. A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to
avoid a shuffle. Larger tables use a salted join: each hot key is split into shards in proportion
to its frequency, and its lookup rows are replicated to every shard. The partition count of that
join scales with the input size. If the lookup table is much smaller than the input, a shuffle hash
join is used, so each task holds only its partition of the table and streams the input unsorted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from routewarden.functions.predicates import all_of
from routewarden.session import get_shuffle_partitions
from routewarden.sizes import (
    bounded_partition_count,
    estimate_size_bytes,
    fits_broadcast,
    max_broadcast_rows,
)
from routewarden.workspace import snapshot

_SAMPLE_BYTES = 16 << 20
_MIN_SAMPLE_FRACTION = 0.001
_SHARDS_PER_PARTITION = 8
_MAX_FILTERS = 200


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join specification.

    ``on`` lists the join keys, which must be the only column names the two sides share. ``how`` is
    left, inner, left_semi or left_anti. ``where`` is an additional join condition. ``many`` marks a
    many-to-many join, where the cost of a key is the product of its row counts on both sides.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    where: Column | None = None
    many: bool = False


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    sample: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join ``df`` to each lookup in order, producing the same result as plain joins.

    ``spread_by`` lists the columns used for salting, which should distinguish rows with the same
    key. Hot keys are estimated from a sample of ``df``; if ``df`` is expensive to compute,
    ``sample`` can supply a cheaper one with the same key columns. The sample affects only
    partitioning, never the result.
    """
    joined = df
    for lookup in lookups:
        if fits_broadcast(lookup.table):
            left = (
                _repartition_across_tasks(joined, spread_by) if lookup.many else joined
            )
            joined = _join(left, broadcast(lookup.table), lookup.on, lookup)
        else:
            fanout_table = lookup.table if lookup.many else None
            partitions = bounded_partition_count(df)
            hot_keys = HotKeys.find(
                sample() if sample else sample_keys(df),
                lookup.on,
                fanout_table,
                partitions,
            )
            left = hot_keys.deal(joined, spread_by)
            right = hot_keys.copy(lookup.table)
            if partitions:
                # Spark shuffles the left side to match the lookup table's partition count.
                right = right.repartition(partitions, *hot_keys.join_columns)
                if not lookup.many and 2 * estimate_size_bytes(
                    lookup.table
                ) < estimate_size_bytes(df):
                    right = right.hint("shuffle_hash")
            left = (
                _repartition_across_tasks(left, hot_keys.join_columns)
                if lookup.many
                else left
            )
            joined = _join(left, right, hot_keys.join_columns, lookup).drop(
                HotKeys.SHARD
            )
    return joined


def prefilter_table(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a best-effort filter for the integer keys in ``keys_df`` without shuffling ``table``.

    Small key sets become pushdown predicates, which let a sorted table skip files and pages. Larger
    sets use a broadcast semi join if they fit; otherwise the last key column is ignored. Null keys
    never match.
    """
    return _prefilter_table(table, keys_df.select(*_choose_prefilter_columns(keys_df)))


def _choose_prefilter_columns(keys_df: DataFrame) -> list[str]:
    """Return the longest column prefix whose estimated cardinality allows pushdown or broadcast.

    Estimating takes a single scan, whereas trying each prefix shuffles and writes its distinct
    rows. An inaccurate estimate only makes the filter less selective.
    """
    columns = keys_df.columns
    if len(columns) < 2 or fits_broadcast(keys_df):
        return columns
    prefix_hashes = (xxhash64(*columns[: i + 1]) for i in range(len(columns)))
    estimates = keys_df.agg(*map(approx_count_distinct, prefix_hashes)).first()
    max_keys = max(2 * _MAX_FILTERS, max_broadcast_rows(keys_df.sparkSession))
    return columns[: sum(estimate <= max_keys for estimate in estimates)]


def _prefilter_table(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    if not keys_df.columns:
        return table
    distinct = snapshot(keys_df.distinct())
    if distinct.row_count <= _MAX_FILTERS:
        # Parquet pushdown reduces an IN list to its min/max range, so emit one predicate per key.
        predicates = (
            " AND ".join(f"{name} = {value}L" for name, value in row.asDict().items())
            for row in distinct.rows.dropna().collect()
        )
        return table.filter(" OR ".join(predicates) or "false")
    if fits_broadcast(distinct.rows):
        return table.join(broadcast(distinct.rows), keys_df.columns, "semi").select(
            table.columns
        )
    return _prefilter_table(table, distinct.rows.drop(keys_df.columns[-1]))


def sample_keys(df: DataFrame) -> DataFrame:
    """Return a sample large enough to detect hot keys."""
    fraction = _SAMPLE_BYTES / max(estimate_size_bytes(df), 1)
    return (
        df if fraction >= 1 else df.sample(max(fraction, _MIN_SAMPLE_FRACTION), seed=0)
    )


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for salting the keys that would fill more than half a shuffle partition.

    The number of such keys is less than twice the partition count regardless of data size, so
    they are safe to collect and broadcast.
    """

    SHARD = "_shard"

    on: Sequence[str]
    key_hash: Column
    shard_counts: DataFrame | None

    @classmethod
    def find(
        cls,
        sample: DataFrame,
        on: Sequence[str],
        fanout_table: DataFrame | None = None,
        partitions: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys, weighting sampled rows by their matches in ``fanout_table`` if given."""
        spark = sample.sparkSession
        partitions = partitions or get_shuffle_partitions(spark)
        key_types = {name: sample.schema[name].dataType.simpleString() for name in on}
        key_hash = xxhash64(*(col(name).try_cast(key_types[name]) for name in on))
        counts = sample.groupBy(key_hash.alias("key_hash")).count()
        if fanout_table is not None:
            fanout = fanout_table.groupBy(key_hash.alias("key_hash")).agg(
                count("*").alias("met")
            )
            pair_count = col("count").cast("double") * col("met")
            counts = counts.join(fanout, "key_hash").select(
                "key_hash", pair_count.alias("count")
            )
        shares = counts.withColumn(
            "share", col("count") / counts.agg(F.sum("count")).scalar()
        )
        values_sql = ", ".join(
            f"({row.key_hash}L, {math.ceil(row.share * partitions * _SHARDS_PER_PARTITION)}L)"
            for row in shares.filter(
                f"count > 1 AND share * {partitions} > 0.5"
            ).collect()
        )
        shard_counts = (
            spark.sql(f"VALUES {values_sql} AS hot(_key_hash, _shards)")
            if values_sql
            else None
        )
        return cls(on, key_hash, shard_counts)

    @property
    def join_columns(self) -> list[str]:
        return list(self.on) if self.shard_counts is None else [*self.on, self.SHARD]

    def deal(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt each row with a hash of ``spread_by``, which is stable across task retries."""
        return self._with_shard(df, lambda shards: pmod(xxhash64(*spread_by), shards))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(
            table, lambda shards: explode(sequence(lit(0), shards - 1))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows. No key appears in both."""
        if self.shard_counts is None:
            return df.limit(0), df
        hot_keys = broadcast(self.shard_counts)
        is_hot = self.key_hash == col("_key_hash")
        return df.join(hot_keys, is_hot, "left_semi"), df.join(
            hot_keys, is_hot, "left_anti"
        )

    def _with_shard(
        self, df: DataFrame, shard_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.shard_counts is None:
            return df
        is_hot = self.key_hash == col("_key_hash")
        return df.join(broadcast(self.shard_counts), is_hot, "left").select(
            *df.columns, shard_fn(coalesce("_shards", lit(1))).alias(self.SHARD)
        )


def _repartition_across_tasks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce the small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], lookup: Lookup
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        equal_null(name, alias) if lookup.nulls_match else col(name) == col(alias)
        for name, alias in key_aliases.items()
    ]
    if lookup.where is not None:
        conditions.append(lookup.where)
    joined = left.join(
        right.withColumnsRenamed(key_aliases), all_of(conditions), lookup.how
    )
    return joined.drop(*key_aliases.values())
