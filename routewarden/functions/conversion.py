"""Casts from raw text to a column's declared type. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rtrim, substring, when

from routewarden.schemas import Field

# Stricter than Spark's casts, which also accept tabs, "NaN" and suffixes such as "12d".
_NUMBER = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_PLAIN_INTEGER = r"\A-?[0-9]++\z"
_ZERO = rf"\A(?![^eE1-9]*+[1-9]){_NUMBER}"
# A 64-bit integer has at most 19 significant digits, which decimal(38,19) holds without rounding.
_SHORT_NUMBER = rf"\A(?![^eE1-9]*+[1-9](?:\.?+[0-9]){{18}}[0.]*+[1-9]){_NUMBER}"
_DECIMAL_OVERFLOW_BOUND = 1e39


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an exact integer from text such as ``12``, `` +12 ``, ``12.0`` or ``1.2e1``."""
    as_decimal = text.try_cast("decimal(38,19)")
    is_integer = (
        text.rlike(_SHORT_NUMBER)
        & _approx_magnitude(text).between(1, 1e19)
        & (as_decimal % 1 == 0)
    )
    return (
        when(text.rlike(_PLAIN_INTEGER), text.try_cast(sql_type))
        .when(is_integer, as_decimal.try_cast(sql_type))
        .when(text.rlike(_ZERO), lit(0).cast(sql_type))
    )


def to_decimal(text: Column, sql_type: str) -> Column:
    """Parse a decimal at the scale of ``sql_type``, rounding half away from zero."""
    magnitude = _approx_magnitude(text)
    value = when(magnitude < 1 / _DECIMAL_OVERFLOW_BOUND, "0").when(
        magnitude < _DECIMAL_OVERFLOW_BOUND, text
    )
    return when(text.rlike(rf"\A{_NUMBER}"), value.try_cast(sql_type))


def to_declared_type(text: Column, field: Field) -> Column:
    if field.is_text:
        truncated = substring(text, 1, field.width)
        return rtrim(truncated) if field.padded else truncated
    if field.sql_type.startswith("decimal"):
        return to_decimal(text, field.sql_type)
    return to_integer(text, field.sql_type)


def _approx_magnitude(text: Column) -> Column:
    """A rough size, tested first because a decimal cast of ``1e-999999999`` expands the power."""
    return F.abs(text.try_cast("double"))
