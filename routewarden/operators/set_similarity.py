"""Exact all-pairs Jaccard similarity join using prefix filtering.

With each set's items ordered by ascending frequency, two similar sets must share an item in their
prefixes (Xiao, Wang, Lin and Yu, WWW 2008). Sets are therefore joined only on rare items, avoiding
hot keys that every set contains. Size, position and bitmap filters (Sandes, Teodoro and Melo, 2017)
prune nearly all candidate pairs inside the join, and the rest are verified exactly. Sets stay in
long format, one row per item, so even a very large set is distributed across tasks. Identical sets
are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from routewarden.operators.keys import count_by
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.operators.numbering import with_row_numbers
from routewarden.workspace import materialize, materialize_if_large

_SIGNATURE_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs of similar sets ``a`` < ``b`` with their ``shared_count`` and ``similarity``.

    ``members`` has one row per ``set_id`` and ``item``; duplicate rows are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(str(threshold))
    members = materialize(members.select("set_id", "item").distinct())
    set_metadata = materialize(_compute_set_metadata(members, min_size))
    distinct_sets = set_metadata.filter("set_id = leader").drop("leader")
    candidates = materialize(
        _find_candidate_pairs(_rank_items(members, distinct_sets), ratio)
    )

    overlap = col("shared_count")
    size_sum = col("sizes")
    similar_pairs = _with_shared_count(candidates, members).filter(
        _meets_threshold(overlap, size_sum, ratio)
    )
    return _expand_duplicate_sets(similar_pairs, set_metadata).select(
        least("one", "other").alias("a"),
        greatest("one", "other").alias("b"),
        overlap,
        (overlap / (size_sum - overlap)).alias("similarity"),
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compute_set_metadata(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's ``size``, bitmap signature and canonical ID.

    The canonical ID, ``leader``, is the lowest set ID with the same 128-bit digest.
    """
    digest = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2)))
    set_metadata = materialize_if_large(
        members.groupBy("set_id")
        .agg(count("*").alias("size"), digest.alias("digest"), *_signature_aggregates())
        .filter(col("size") >= min_size)
    )
    canonical_ids = set_metadata.groupBy("digest").agg(F.min("set_id").alias("leader"))
    return join_lookups(
        set_metadata, Lookup(canonical_ids, ["digest"]), spread_by=["set_id"]
    ).drop("digest")


def _rank_items(members: DataFrame, set_metadata: DataFrame) -> DataFrame:
    """Rank each set's items by ascending frequency and attach the set's metadata.

    ``remain`` is the length of the suffix starting at the item. Items in only one set are dropped.
    """
    with_frequency = join_lookups(
        members,
        Lookup(set_metadata.select("set_id"), ["set_id"], "left_semi"),
        Lookup(
            materialize_if_large(count_by(members, ["item"], "holders")),
            ["item"],
            "inner",
        ),
        spread_by=["set_id", "item"],
    )
    ranked = with_row_numbers(with_frequency, ["set_id", "holders", "item"], "position")
    last_positions = ranked.groupBy("set_id").agg(F.max("position").alias("last"))
    metadata_lookup = Lookup(
        materialize_if_large(set_metadata.join(last_positions, "set_id")),
        ["set_id"],
        "inner",
    )
    return (
        join_lookups(ranked.filter("holders > 1"), metadata_lookup, spread_by=["item"])
        .withColumn("remain", col("last") - col("position") + 1)
        .drop("holders", "position", "last")
    )


def _signature_aggregates() -> list[Column]:
    """Build the aggregates for a bitmap signature that sets one bit per item.

    Each bit that differs between two signatures implies an item that is in only one of the sets.
    """
    bit_mask = "shiftleft(1L, int(xxhash64(item) & 63))"
    word_index = f"pmod(shiftright(xxhash64(item), 6), {len(_SIGNATURE_COLUMNS)})"
    return [
        expr(f"bit_or(if({word_index} = {index}, {bit_mask}, 0))").alias(name)
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _find_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Join sets on their prefix items and return the pairs that pass every filter.

    An item can be a similar pair's rarest shared item only if its suffix is long enough to meet
    the threshold in the best case: against an equally large set for the smaller set of the pair,
    or against a subset for the larger.
    """
    metadata = struct(*(name for name in items.columns if name != "item"))
    suffix_length = col("remain")
    size = col("size")
    small_prefixes, large_prefixes = (
        items.filter(
            _meets_threshold(suffix_length, size + other_size, threshold)
        ).select("item", metadata.alias(side))
        for side, other_size in (("small", size), ("large", suffix_length))
    )

    size_sum = col("small.size") + col("large.size")
    hamming_distance = sum(
        expr(f"bit_count(small.{word} ^ large.{word})") for word in _SIGNATURE_COLUMNS
    )
    max_overlap = least(
        "small.remain", "large.remain", shiftright(size_sum - hamming_distance, 1)
    )
    is_ordered = struct("small.size", "small.set_id") < struct(
        "large.size", "large.set_id"
    )
    is_candidate = is_ordered & _meets_threshold(max_overlap, size_sum, threshold)
    prefix_lookup = Lookup(
        small_prefixes, ["item"], "inner", where=is_candidate, many=True
    )
    return (
        join_lookups(large_prefixes, prefix_lookup, spread_by=["large.set_id"])
        .select("small.set_id", "large.set_id", size_sum)
        .toDF("small_id", "large_id", "sizes")
        .distinct()
    )


def _with_shared_count(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's overlap by looking up the smaller set's items in the larger set."""
    small_items = members.toDF("small_id", "item")
    candidate_lookup = Lookup(candidates, ["small_id"], "inner", many=True)
    probe_items = join_lookups(
        small_items, candidate_lookup, spread_by=["small_id", "item"]
    )
    shared_items = probe_items.join(
        members.toDF("large_id", "item"), ["large_id", "item"], "left_semi"
    )
    return count_by(shared_items, candidates.columns, "shared_count")


def _expand_duplicate_sets(
    similar_pairs: DataFrame, set_metadata: DataFrame
) -> DataFrame:
    """Expand pairs of canonical sets to all pairs of original set IDs, ``one`` and ``other``.

    Identical sets are also paired with each other.
    """
    self_pairs = set_metadata.filter("set_id <> leader").selectExpr(
        "leader", "leader", "2 * size", "size"
    )
    pairs = materialize_if_large(
        similar_pairs.union(self_pairs.toDF(*similar_pairs.columns).distinct())
    )
    left_sets = set_metadata.selectExpr("set_id AS one", "leader AS small_id")
    right_sets = set_metadata.selectExpr("set_id AS other", "leader AS large_id")
    left_expanded = join_lookups(
        left_sets, Lookup(pairs, ["small_id"], "inner", many=True), spread_by=["one"]
    )
    is_unique_pair = expr("small_id <> large_id OR one < other")
    pair_lookup = Lookup(
        materialize(left_expanded),
        ["large_id"],
        "inner",
        where=is_unique_pair,
        many=True,
    )
    return join_lookups(right_sets, pair_lookup, spread_by=["other"])
