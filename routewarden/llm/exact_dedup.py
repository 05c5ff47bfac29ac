"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each step processes only the groups that still have multiple rows after the previous step. A Bloom
filter of those groups pushes the check down to the scan, so text is never shuffled, and a full hash
is computed only when another text has the same length and prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from routewarden.llm.columns import null_to_empty, pack_row, unpack_row
from routewarden.llm.sketches import might_contain
from routewarden.llm.staging import stage
from routewarden.operators.lookup import Lookup, join_lookups


def mark_exact_duplicates(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Return ``docs`` with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Texts match only if identical, with null treated as empty. Exactly one row per group is marked
    as kept, even if entire rows are duplicated: one with the largest ``doc_id``, where null sorts
    lowest. Output columns replace input columns of the same name. Empty input produces no rows.
    """
    text = null_to_empty("text")
    length_hash = xxhash64(octet_length(text))
    prefix_hash = xxhash64(length_hash, substring(text, 1, prefix_chars))

    signatures = stage(
        docs.select(length_hash.alias("length"), prefix_hash.alias("opening"))
    )
    same_length = signatures.rows.filter(
        _may_be_duplicate(signatures.rows, "length", col("length"))
    )
    may_share_prefix = _may_be_duplicate(same_length, "opening", prefix_hash)
    signatures.discard()

    full_hash = when(may_share_prefix, unhex(sha2(text, 256)))
    rank_key = struct("doc_id", monotonically_increasing_id().alias("tie_break"))
    hashed = pack_row(docs, full_hash.alias("full_hash"), rank_key.alias("claim"))
    hashed = stage(hashed.withColumn("row", col("row").dropFields("text"))).rows

    candidates = hashed.filter("full_hash IS NOT NULL")
    groups = candidates.groupBy("full_hash").agg(
        F.max("claim").alias("winner"), count("*").alias("group_size")
    )
    joined = join_lookups(
        candidates, Lookup(groups, ["full_hash"]), spread_by=["claim"]
    )
    canonical_key = coalesce("winner", "claim")
    return unpack_row(
        joined.unionByName(
            hashed.filter("full_hash IS NULL"), allowMissingColumns=True
        ),
        keep_id=canonical_key["doc_id"],
        group_size=coalesce("group_size", lit(1)),
        kept=canonical_key["tie_break"] == col("claim.tie_break"),
    )


def _may_be_duplicate(df: DataFrame, column: str, value: Column) -> Column:
    """Return a Bloom filter predicate for whether ``value`` may be duplicated in ``column``."""
    return might_contain(
        df.groupBy(column).count().filter("count > 1").select(column), value
    )
