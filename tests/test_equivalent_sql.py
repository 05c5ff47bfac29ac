"""Compare each exact query with its SQL equivalent, with and without broadcast joins."""

import pyarrow.parquet as pq
import pytest

from routewarden.queries.catalog import all_queries
from routewarden.queries.equivalent_sql import load_sql_statements
from tests.compare import TABLE_NAMES, assert_same_table, run_duckdb_query
from tests.rows import settings

QUERIES = all_queries()
SQL = load_sql_statements()


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_NAMES:
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_query_matches_sql(spark, name: str, input_dir: str) -> None:
    result = QUERIES[name](spark, input_dir).toArrow()
    assert_same_table(result, run_duckdb_query(SQL[name], input_dir))


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_without_broadcast(
    spark, hostile_dir, no_broadcast, name
):
    assert_query_matches_sql(spark, name, hostile_dir)


@pytest.mark.parametrize(
    "name",
    ["run_load", "incremental_summary", "repair_route_ids", "stream_daily_quality"],
)
def test_matches_sql_with_low_broadcast_threshold(spark, data_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        assert_query_matches_sql(spark, name, data_dir)
