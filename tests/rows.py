"""Small synthetic test tables and helpers for inspecting results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from routewarden.plans.references import Parents
from routewarden.schemas import AIRLINES, AIRPORTS, LINES_DDL, ROUTE_KEY, ROUTES, Table
from routewarden.session import create_local_df

# Valid IDs are 1-4 for airports and 10, 20, 30, 40 for airlines. A route's ID is its line number.
SMALL_CASE = {
    "airports": [
        f'{i},"Airport {code}",,"Land",{code}' for i, code in enumerate("ABCD", 1)
    ],
    "airlines": [f'{i},"Airline {i}"' for i in (10, 20, 30, 40)],
    "routes": [
        "XA,10,AAA,1,BBB,2,,0,320",
        "XA,10,AAA,1,BBB,2,Y,0,738",
        "XA,10,AAA,1,BBB,2,,1,320 738",
        "XA,10,BBB,2,AAA,1,,0,320",
        "XB,20,AAA,1,CCC,3,,0,320",
        "XB,20,ZZZ,99,AAA,1,,0,320",
        "XB,20,BBB,2,YYY,98,,0,320",
        "XC,30,QQQ,\\N,AAA,1,,0,320",
        "XC,30,CCC,3,QQQ,\\N,,0,320",
        "XC,30,CCC,3,CCC,3,,0,320",
        "XZ,77,AAA,1,BBB,2,,0,320",
        "XN,\\N,BBB,2,CCC,3,,0,320",
        "XM,\\N,BBB,2,CCC,3,,0,320",
    ],
}


class SimulatedCrash(BaseException):
    """Simulates the process being killed: no exception handler in the library catches it."""


@dataclass
class InMemoryTables:
    """Test double for stored tables or raw input lines, backed by DataFrames keyed by table name."""

    frames: dict[str, DataFrame]

    def read(self, table: Table) -> DataFrame:
        if table.name not in self.frames:
            raise FileNotFoundError(f"no table {table.name}")
        return self.frames[table.name]

    def lines(self, table: Table, skipped=None, taken=None) -> DataFrame:
        return self.read(table)


def make_records(spark, table: Table, columns, rows) -> DataFrame:
    """Build a DataFrame with the table's schema, leaving unspecified columns null."""
    columns = columns.split() if isinstance(columns, str) else columns
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    return create_local_df(
        spark, [[row.get(c) for c in table.columns] for row in row_dicts], table.ddl
    )


def make_routes(spark, keys) -> DataFrame:
    """Build routes from (airline, source, destination) ID tuples, with route IDs starting at 1."""
    rows = [(route_id, *key) for route_id, key in enumerate(keys, 1)]
    return make_records(spark, ROUTES, ["route_id", *ROUTE_KEY], rows)


def make_parents(spark, airport_ids=(), airline_ids=()) -> Parents:
    return Parents(
        make_records(spark, AIRPORTS, "airport_id", zip(airport_ids)),
        make_records(spark, AIRLINES, "airline_id", zip(airline_ids)),
    )


def make_lines(spark, texts, line_ids=None) -> DataFrame:
    numbered_lines = enumerate(
        zip(line_ids or range(1, len(texts) + 1), texts, strict=True), 1
    )
    rows = [
        (line_id, "file.dat", line_number, None, text)
        for line_number, (line_id, text) in numbered_lines
    ]
    return create_local_df(spark, rows, LINES_DDL)


def make_small_deliveries(spark) -> InMemoryTables:
    return InMemoryTables(
        {name: make_lines(spark, texts) for name, texts in SMALL_CASE.items()}
    )


def make_small_tables(spark) -> InMemoryTables:
    """Build the stored tables for SMALL_CASE without enforcing foreign keys."""

    def parse_value(text: str, is_text: bool):
        return None if text in ("", "\\N") else text if is_text else int(text)

    is_text_flags = [field.is_text for field in ROUTES.delivered_fields]
    rows = [
        (route_id, *map(parse_value, line.split(","), is_text_flags))
        for route_id, line in enumerate(SMALL_CASE["routes"], 1)
    ]
    parents = make_parents(spark, [1, 2, 3, 4], [10, 20, 30, 40])
    return InMemoryTables(
        {**parents._asdict(), "routes": create_local_df(spark, rows, ROUTES.ddl)}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    return sorted(row[0] for row in df.select(column).collect())


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def haversine_km(origin, destination) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its executed plan, stripping AQE initial plans (also in subqueries)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan, flags=re.MULTILINE
    )


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
