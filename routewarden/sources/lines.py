"""Parse delivered lines into fields and typed rows. Stateless, so it also works on streams."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from routewarden.functions import delimited
from routewarden.functions.conversion import to_declared_type
from routewarden.schemas import Table
from routewarden.sizes import repartition_if_small

BLANK = "blank"
BAD_QUOTING = "bad_quoting"


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array and a ``defect`` column: blank, bad_quoting, or null if valid."""
    line_col, fields_col, defect_col = _line_split_columns()
    split_df = (
        repartition_if_small(lines, "line_id")
        .select("*", line_col)
        .select("*", fields_col)
    )
    return split_df.select(*lines.columns, "fields", defect_col)


def parse_raw_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Parse well-formed lines into the table's columns, leaving the values as strings."""
    return (
        split_lines(lines)
        .filter("defect IS NULL")
        .select("*", *_raw_field_columns(table))
    )


def parse_typed_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse all lines into the table's typed columns, flagging bad lines in ``defect``."""
    casts = dict(typed_values(table))
    id_casts = {
        name: casts.pop(name)
        for name in table.delivered_columns
        if name.endswith("_id")
    }
    raw_df = split_lines(lines).select("*", *_raw_field_columns(table))
    return raw_df.select(
        *lines.columns, "defect", _optimizer_barrier(id_casts), *casts
    ).withColumns(casts)


def parse_typed_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Parse well-formed lines into the table's typed columns. Keys are not validated."""
    return parse_typed_lines(lines, table).filter("defect IS NULL").drop("defect")


def parse_rows_with_id(lines: DataFrame, table: Table) -> DataFrame:
    """Return the typed airport or airline rows with a non-null ID, without deduplicating."""
    return parse_typed_rows(lines, table).filter(isnotnull(table.key))


def get_delivered_ids(lines: DataFrame, table: Table) -> DataFrame:
    """Return the distinct airport or airline IDs in the delivered lines."""
    return parse_rows_with_id(lines, table).select(table.key).distinct()


@cache
def typed_values(table: Table) -> dict[str, Column]:
    """Map each delivered column to the expression that casts its raw text to the declared type."""
    return {
        field.name: to_declared_type(col(field.name), field)
        for field in table.delivered_fields
    }


@cache
def _line_split_columns() -> tuple[Column, Column, Column]:
    line = col("_line")
    defect = when(delimited.is_blank(line), BLANK).when(isnull("fields"), BAD_QUOTING)
    return (
        delimited.strip_carriage_return(col("raw_line")).alias("_line"),
        _optimizer_barrier({"fields": delimited.split_fields(line)}),
        defect.alias("defect"),
    )


@cache
def _raw_field_columns(table: Table) -> list[Column]:
    return [
        delimited.decode_field(get("fields", position)).alias(name)
        for position, name in enumerate(table.delivered_columns)
    ]


def _optimizer_barrier(columns: dict[str, Column]) -> Column:
    """Wrap the columns in a single-row generator that is opaque to the optimizer.

    Otherwise predicate pushdown would duplicate their expressions in every filter on them. A
    generator also starts a new method in the generated code, which keeps every method under the
    JVM's 8000-byte JIT compilation limit.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
