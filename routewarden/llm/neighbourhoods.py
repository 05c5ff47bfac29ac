"""Generate similarity-join candidates as groups, without materializing pairs.

A posting associates a ``node`` with a ``key``. Similar nodes share a key that is ``indexed`` for at
least one of them. A thousand near-duplicates share dozens of keys, so self-joining their postings
would produce millions of rows. Instead, nodes sharing a key are grouped into a neighbourhood, and
keys with mostly the same nodes map to the same one. Every step is linear in the number of postings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, lit, when

from routewarden.llm.sketches import might_contain
from routewarden.llm.staging import stage
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.session import get_shuffle_partitions


def filter_candidate_postings(
    postings: DataFrame, condition: Column, sample: DataFrame
) -> DataFrame:
    """Keep postings that share a key with another node, where the pair satisfies ``condition``.

    The condition refers to the two sides as ``own.<name>`` and ``other.<name>``. Hot keys, which a
    ``sample`` of the postings shows to be too large for one task, bypass the join: all of their
    postings are kept.
    """
    is_hot_key = col("key").isin(_find_hot_keys(sample))
    shuffled = postings.filter(~is_hot_key).repartition("key")
    probe_side, index_side = (
        _filter_after_shuffle(shuffled, c) for c in (lit(True), col("indexed"))
    )
    matches = stage(_semi_join_postings(probe_side, index_side, condition)).rows

    # Few non-indexed postings match, so prefilter the index by their keys for the reverse join.
    matched_probes = matches.filter("NOT indexed")
    index = postings.filter(~is_hot_key).filter("indexed")
    filtered_index = index.filter(
        might_contain(matched_probes.select("key"), col("key"))
    )
    reverse_matches = _semi_join_postings(filtered_index, matched_probes, condition)
    candidates = matches.unionByName(reverse_matches).unionByName(
        postings.filter(is_hot_key)
    )
    return candidates.select("key", "node", "indexed")


def build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``neighbourhood``, ``indexed`` if any of its keys there is.

    Two nodes that share a key indexed for either of them have at least one neighbourhood in common.
    """
    postings = stage(postings).rows
    representative = F.min(when(col("indexed"), col("node"))).alias("founder")
    key_stats = postings.groupBy("key").agg(representative, count("*").alias("holders"))
    shared_keys = Lookup(
        key_stats.filter("holders > 1 AND founder IS NOT NULL"), ["key"], "inner"
    )
    any_indexed = F.max("indexed").alias("indexed")
    members = join_lookups(postings, shared_keys, spread_by=["node"]).groupBy(
        "node", "founder"
    )
    members = stage(members.agg(any_indexed)).rows

    # Remap each group to the lowest group its representative belongs to, merging most overlaps.
    mapping = (
        members.groupBy("node").agg(F.min("founder")).toDF("founder", "neighbourhood")
    )
    remapped = join_lookups(
        members, Lookup(mapping, ["founder"], "inner"), spread_by=["node"]
    )
    return remapped.groupBy("node", "neighbourhood").agg(any_indexed)


def _filter_after_shuffle(postings: DataFrame, condition: Column) -> DataFrame:
    """Filter postings by ``condition`` while letting both sides of a join reuse one shuffle.

    Spark would push a plain filter, or the join itself, below the exchange and shuffle twice.
    """
    return postings.withColumn("node", explode(when(condition, array("node"))))


def _semi_join_postings(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    join_condition = expr("own.key = other.key AND own.node <> other.node") & condition
    return left.alias("own").join(
        right.alias("other").hint("merge"), join_condition, "left_semi"
    )


def _find_hot_keys(sample: DataFrame) -> list[int]:
    """Collect keys that would fill over half a partition (fewer than 2x the partition count)."""
    counts = sample.groupBy("key").count()
    half_partition = counts.agg(
        F.sum("count") / (2 * get_shuffle_partitions(sample.sparkSession))
    )
    hot_keys = counts.filter(col("count") > greatest(half_partition.scalar(), lit(1)))
    return [row.key for row in hot_keys.collect()]
