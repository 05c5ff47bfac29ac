"""Prefiltering a table by a large key set does not materialize the keys just to count them."""

import pytest

from routewarden.operators.lookup import prefilter_table
from routewarden.session import create_local_df
from tests.rows import collect_multiset, settings, values
from tests.task_metrics import recorded_tasks


@pytest.mark.parametrize("airlines", [50, 500, 100_000])
def test_large_key_set_is_not_shuffled_or_written(spark, tmp_path, airlines):
    lookup_keys = spark.range(100_000).selectExpr(
        f"id % {airlines} a", "id % 997 b", "id % 991 c"
    )
    table = spark.range(1000).selectExpr("id a", "id b", "id c")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with recorded_tasks(spark, tmp_path) as tasks:
            assert values(prefilter_table(table, lookup_keys), "a") == list(
                range(min(airlines, 1000))
            )
    assert sum(task.rows_sent + task.rows_written for task in tasks) < 50_000


def test_small_key_set_with_duplicates_and_nulls_filters_exactly(spark, no_broadcast):
    table = create_local_df(
        spark, [(1, 1), (1, 1), (1, 2), (1, None), (None, 1)], "a bigint, b bigint"
    )
    lookup_keys = spark.range(10_000).selectExpr("1L a", "nullif(id % 2, 0) b")
    assert collect_multiset(prefilter_table(table, lookup_keys)) == {(1, 1): 2}
    assert prefilter_table(table, lookup_keys.filter("b < 0")).isEmpty()
