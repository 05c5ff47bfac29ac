"""Bounded-size sketches that every task can query during a scan, avoiding a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from routewarden.llm.staging import stage

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21
FILTER_CAPACITY = _KEYS_PER_WORD * _MAX_WORDS


def dense_row(entries: DataFrame, length: int) -> DataFrame:
    """Collect sparse (``slot``, ``value``) entries into one zero-filled array of size ``length``."""
    zero = lit(0).cast(entries.schema["value"].dataType)
    slots = (
        entries.sparkSession.range(length).toDF("slot").join(entries, "slot", "left")
    )
    elements = collect_list(struct("slot", coalesce("value", zero).alias("value")))
    return slots.agg(sort_array(elements)["value"].alias("values"))


def dense_array(entries: DataFrame, length: int) -> Column:
    """Materialise the `dense_row` array and return it as a reusable scalar subquery."""
    return stage(dense_row(entries, length)).rows.scalar()


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63))


def might_contain(keys: DataFrame, key: Column) -> Column:
    """Test whether the 64-bit hash ``key`` may be in the single-column DataFrame ``keys``.

    Uses a blocked Bloom filter of at most 16 MB, so there are no false negatives. The false
    positive rate is about 1%, and rises beyond `FILTER_CAPACITY` (about eight million) keys.
    """
    staged = stage(keys.toDF("key"))
    n_words = min(staged.row_count // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def word_index(hashed: Column) -> Column:
        return (shiftrightunsigned(hashed, 18) % n_words).cast("int")

    def key_mask(hashed: Column) -> Column:
        first, second, third = (
            _bit_mask(shiftright(hashed, shift)) for shift in (0, 6, 12)
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    entries = staged.rows.groupBy(word_index(col("key")).alias("slot"))
    bitmap = dense_array(
        entries.agg(bit_or(key_mask(col("key"))).alias("value")), n_words
    )
    staged.discard()
    return get(bitmap, word_index(key)).bitwiseAND(key_mask(key)) == key_mask(key)
