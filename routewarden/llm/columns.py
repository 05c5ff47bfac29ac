"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize text for Python UDFs: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns as a struct of two 64-bit fields."""
    return struct(
        *(xxhash64(lit(field), *cols).alias(field) for field in ("high", "low"))
    )


def pack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
