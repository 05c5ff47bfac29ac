"""Conflicting duplicates are found with one shuffle of the routes and no skew from hot keys."""

import pytest

from routewarden.plans.integrity import find_duplicate_route_conflicts
from routewarden.schemas import ROUTE_KEY, ROUTES
from routewarden.workspace import materialize
from tests.rows import collect_multiset, make_records
from tests.task_metrics import recorded_tasks

COLUMNS = ["route_id", *ROUTE_KEY, "codeshare", "stops", "equipment"]
LARGE_ROW_COUNT = 400_000


def test_each_route_is_shuffled_once(spark, tmp_path, no_broadcast):
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id", "1L", "2L", "greatest(id, 2)", "''", "id % 2", "''"
    )
    routes = materialize(df.toDF(*COLUMNS))
    with recorded_tasks(spark, tmp_path) as tasks:
        assert collect_multiset(find_duplicate_route_conflicts(routes)) == {
            (1, 2, 2, 3, 2, 0): 1
        }
    assert sum(task.rows_sent for task in tasks) < 1.1 * LARGE_ROW_COUNT


@pytest.mark.parametrize("variants", [2, LARGE_ROW_COUNT // 2])
def test_hot_key_does_not_cause_skew(spark, tmp_path, no_broadcast, variants):
    key_exprs = ["if(id % 2 = 0, NULL, id)"] * len(ROUTE_KEY)
    routes = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id", *key_exprs, "''", "0", f"string(id div 2 % {variants})"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        conflicts = collect_multiset(
            find_duplicate_route_conflicts(routes.toDF(*COLUMNS))
        )
    assert conflicts == {(None, None, None, LARGE_ROW_COUNT // 2, variants, 0): 1}
    assert max(task.rows_received for task in tasks) < LARGE_ROW_COUNT / 4


@pytest.mark.parametrize("copies", [0, 1, 2, 200_000])
def test_edge_cases_are_handled_consistently_for_rare_and_hot_keys(spark, copies):
    rows = [
        (1, 1, 1, 1, "", None, None),
        (2, 1, 1, 1, None, None, ""),
        (3, None, None, None, "Y", 0, None),
        (4, None, None, None, None, 0, "Y"),
        (5, None, None, None, None, None, "Y"),
        (6, None, None, None, None, None, None),
        (7, 1, None, 1, None, 0, "a b"),
        (7, 1, None, 1, None, 0, "a b "),
        (None, 1, None, 1, None, 0, "A b"),
        (8, 1, None, 1, "", 0, "a b"),
        (9, 1, 1, None, None, 0, "b a"),
    ]
    routes = spark.range(copies).crossJoin(make_records(spark, ROUTES, COLUMNS, rows))
    conflicts = {
        (None, None, None, 4 * copies, 4, 3): 1,
        (1, None, 1, 4 * copies, 3, 7): 1,
    }
    assert collect_multiset(find_duplicate_route_conflicts(routes)) == (
        conflicts if copies else {}
    )
