"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

TABLE_NAMES = (
    "airports",
    "airlines",
    "routes",
    "airport_lines",
    "airline_lines",
    "route_lines",
    "route_reviews",
    "validation_history",
)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a 1e-9 tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), _first_difference(
            actual, expected, name
        )
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def _first_difference(actual: pa.Table, expected: pa.Table, column: str) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{row} instead of {expected_row}"
        for row, expected_row in pairs
        if row[column] != expected_row[column]
    )
