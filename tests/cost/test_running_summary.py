"""An incremental summary update scans its route keys only a few times."""

from routewarden.jobs import incremental
from routewarden.jobs.incremental import IncrementalSummary
from routewarden.plans.summary import anomaly_summary
from routewarden.schemas import ROUTE_KEY
from routewarden.sources.folders import live_segments
from tests.rows import collect_multiset, make_parents, make_routes
from tests.task_metrics import recorded_tasks


def test_counts_all_foreign_keys_in_one_scan(spark, tmp_path):
    routes = (
        spark.range(200_000)
        .selectExpr("id % 50", "id % 997", "id % 991")
        .toDF(*ROUTE_KEY)
    )
    summary = IncrementalSummary(spark, f"{tmp_path}/state")
    parents = make_parents(spark, [1], [2])
    with recorded_tasks(spark, tmp_path) as tasks:
        summary.add(routes, parents, "stored")
    assert collect_multiset(summary.read()) == collect_multiset(
        anomaly_summary(routes, parents)
    )
    assert sum(task.rows_read for task in tasks) <= 5 * 200_000


def test_edge_case_routes_are_counted_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        incremental, "live_segments", lambda last: live_segments(last, 2)
    )
    edge_cases = [(None, None, None), (1, 1, 1), (1, 1, 1), (2, None, 0), (0, 3, None)]
    arrivals_only = [(1, 5, airport) for airport in range(10, 40)]
    summary = IncrementalSummary(spark, str(tmp_path))
    parents = make_parents(spark, [0, 1], [0, 2])
    keys = []
    for day, new_keys in enumerate(
        [[], edge_cases, edge_cases + arrivals_only, edge_cases]
    ):
        summary.add(make_routes(spark, new_keys), parents, f"day-{day}")
        keys += new_keys
        assert collect_multiset(summary.read()) == collect_multiset(
            anomaly_summary(make_routes(spark, keys), parents)
        )
