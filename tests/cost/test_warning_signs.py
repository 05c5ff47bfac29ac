"""Without broadcasts, a route's codes are not shuffled through joins on its other foreign keys."""

from routewarden.learning.route_errors import build_features
from routewarden.plans.references import Parents
from routewarden.schemas import FOREIGN_KEYS
from routewarden.workspace import materialize
from tests.rows import collect_multiset, make_parents, settings
from tests.task_metrics import recorded_tasks


def test_each_code_is_shuffled_once(spark, no_broadcast, tmp_path):
    row_count, code_length = 5000, 128
    ids = [f"id % 100 AS {fk.id_column}" for fk in FOREIGN_KEYS]
    codes = [f"sha2(id || '{fk.kind}', 512) AS {fk.code_column}" for fk in FOREIGN_KEYS]
    routes = materialize(
        spark.range(row_count).selectExpr("id AS route_id", *ids, *codes)
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        rows = build_features(
            routes, make_parents(spark, range(50), range(100))
        ).collect()
    assert len(rows) == row_count and all(row.wrong_airline_code for row in rows)
    assert all(row.wrong_source_code == (row.route_id % 100 < 50) for row in rows)
    assert all(row.unknown_source != row.wrong_source_code for row in rows)
    assert (
        sum(task.bytes_sent for task in tasks)
        < 2 * row_count * len(codes) * code_length
    )


def test_routes_are_not_shuffled_to_large_parents_if_few_codes_are_suspect(
    spark, tmp_path
):
    row_count = 30_000
    ids = [f"if(id % 97 = 0, -1, id % 100) AS {fk.id_column}" for fk in FOREIGN_KEYS]
    code_expr = "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN 'x' ELSE ' c' || id % 100 END"
    codes = [f"{code_expr} AS {fk.code_column}" for fk in FOREIGN_KEYS]
    routes = materialize(
        spark.range(0, row_count, 1, 1).selectExpr("id AS route_id", *ids, *codes)
    )
    columns = [
        "id AS airport_id",
        "id AS airline_id",
        "'C' || id AS iata",
        "'N' AS active",
    ]
    parent_df = materialize(
        spark.range(2000).selectExpr(*columns, "sha2(string(id), 512) AS icao")
    )
    parents = Parents(parent_df, parent_df)
    expected = collect_multiset(build_features(routes, parents))

    small_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "32k"}
    with settings(spark, small_broadcast_conf), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        assert collect_multiset(build_features(routes, parents)) == expected
    assert sum(task.rows_sent for task in tasks) < 4 * row_count
