"""A refresh shuffles few counters beyond those needed to update the state store."""

from routewarden.schemas import ANOMALY_TYPES, ROUTE_KEY, ROUTES
from routewarden.sources.parquet import ParquetFolder
from routewarden.streaming.validation import ContinuousValidation
from tests.rows import collect_dict, make_parents, make_routes
from tests.task_metrics import recorded_tasks


def get_counts_after_batch(routes, parents, folder) -> list[int]:
    """Append the routes as one file, run the job, and return the six counts in report order."""
    spark = routes.sparkSession
    routes.coalesce(1).write.parquet(f"{folder}/routes.parquet", mode="append")
    job = ContinuousValidation(spark, f"{folder}/job")
    job.start(
        ParquetFolder(spark, str(folder)).stream(ROUTES), parents
    ).awaitTermination()
    counts = collect_dict(job.summary(), "anomaly_type", "anomaly_count")
    return [counts[name] for name in ANOMALY_TYPES]


def test_duplicate_keys_are_shuffled_only_to_state_store_and_counter_table(
    spark, tmp_path, no_broadcast
):
    keys = spark.range(27_000).selectExpr("id % 30", "id div 30 % 30", "id div 900")
    routes = keys.union(keys).toDF(*ROUTE_KEY)
    parents = make_parents(spark, range(30), range(29))
    with recorded_tasks(spark, tmp_path) as tasks:
        assert get_counts_after_batch(routes, parents, tmp_path) == [
            0,
            0,
            1800,
            27_000,
            0,
            0,
        ]
    assert sum(task.rows_sent for task in tasks) < 2.5 * 27_000


def test_airport_is_shuffled_once_for_source_and_destination(
    spark, tmp_path, no_broadcast
):
    ring_routes = (
        spark.range(5000).selectExpr("1L", "id", "(id + 1) % 5000").toDF(*ROUTE_KEY)
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert get_counts_after_batch(
            ring_routes, make_parents(spark, [7], [1]), tmp_path
        ) == [4999, 4999, 0, 0, 0, 0]
    assert max(task.rows_sent for task in tasks) < 2.5 * 5000


def test_counts_for_null_ids_and_self_loops_accumulate_across_batches(
    spark, tmp_path, no_broadcast
):
    parents = make_parents(spark, [0, 1], [0])
    edge_cases = [(None, None, None), (0, 9, 9), (1, None, 0), (0, 0, None), (0, 1, 8)]
    assert get_counts_after_batch(make_routes(spark, []), parents, tmp_path) == [0] * 6
    assert get_counts_after_batch(
        make_routes(spark, edge_cases), parents, tmp_path
    ) == [3, 4, 2, 0, 3, 0]
    assert get_counts_after_batch(
        make_routes(spark, edge_cases), parents, tmp_path
    ) == [6, 8, 4, 5, 6, 0]
    first_departures = [(0, 7, 0)] * 3 + [(0, 8, 1)] * 50
    next_batch = make_routes(spark, edge_cases + first_departures)
    assert get_counts_after_batch(next_batch, parents, tmp_path) == [62, 12, 6, 7, 9, 1]
