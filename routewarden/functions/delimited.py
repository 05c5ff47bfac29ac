"""Parsing of comma-separated lines.

A field is either fully enclosed in double quotes or contains none. Inside quotes, both ``""`` and
``\\"`` escape a quote. Spark's CSV reader supports only one escape character at a time and silently
accepts malformed quoting, so splitting is implemented here. All regex quantifiers are possessive,
so matching takes linear time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    when,
)

NULL_MARKER = "\\N"

_QUOTED_TEXT = r'(?:[^"\\]++|""|\\"?+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'


def strip_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return ltrim(text) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes. Return null if quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_TEXT))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), quoted_fields
    )


def decode_field(field: Column) -> Column:
    """Unescape quotes in a split field. Return null for an empty field or the null marker."""
    quote = lit('"')
    unescaped = replace(replace(field, lit('""'), quote), lit('\\"'), quote)
    return when(~field.isin("", NULL_MARKER), unescaped)
