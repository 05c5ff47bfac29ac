"""Join parallelism scales with the route count when parent tables cannot be broadcast."""

from routewarden import sizes
from routewarden.plans.audits import find_code_id_mismatches
from routewarden.schemas import FOREIGN_KEYS
from tests.rows import make_parents, settings
from tests.task_metrics import recorded_tasks


def test_rows_per_task_stay_bounded_as_input_grows(
    spark, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(sizes, "_MOST_BYTES_PER_TASK", 32 << 10, raising=False)
    ids = [f"id % 5000 AS {fk.id_column}" for fk in FOREIGN_KEYS]
    codes = [f"string(id % 7) AS {fk.code_column}" for fk in FOREIGN_KEYS]
    parents = make_parents(spark, range(2500), range(2500))

    def measure_max_task_rows(row_count: int) -> int:
        routes = spark.range(row_count).selectExpr("id AS route_id", *ids, *codes)
        with recorded_tasks(spark, tmp_path_factory.mktemp("events")) as tasks:
            assert (
                find_code_id_mismatches(routes, parents).count()
                == len(ids) * row_count / 2
            )
        return max(task.rows_received for task in tasks)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_max_task_rows(160_000) < 1.5 * measure_max_task_rows(40_000)


def test_parent_joins_do_not_sort_routes(spark, monkeypatch):
    monkeypatch.setattr(sizes, "_MOST_BYTES_PER_TASK", 8 << 10)
    ids = [f"if(id % 2 = 0, 0, id % 100) AS {fk.id_column}" for fk in FOREIGN_KEYS]
    codes = [f"string(id % 7) AS {fk.code_column}" for fk in FOREIGN_KEYS]
    routes = spark.range(20_000).selectExpr("id AS route_id", *ids, *codes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mismatches = find_code_id_mismatches(
            routes, make_parents(spark, range(50), range(50))
        )
        assert "Sort" not in mismatches._jdf.queryExecution().executedPlan().toString()
        assert mismatches.count() == len(ids) * 15_000
