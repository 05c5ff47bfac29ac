"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routewarden.session import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "node",
    "key",
    "size",
    "count",
    "kept",
    "score",
    "value",
    "odd.name",
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CLASHING_NAMES))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as an unordered multiset, converting list values to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random deletions, substitutions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_deleted, num_inserted = rng.choice([(1, 0), (1, 1), (0, 1)])
        words[position : position + num_deleted] = random_words(rng, num_inserted)
    return words
