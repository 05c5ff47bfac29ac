"""Composite key lookups read few Parquet pages beyond those that contain the keys."""

from routewarden.sources.folders import HashSortedLayout
from tests.rows import collect_multiset, settings
from tests.task_metrics import recorded_tasks


def test_lookup_skips_pages_between_airlines(spark, tmp_path):
    df = spark.range(910_000).selectExpr("id % 100 AS airline_id", "id AS route_id")
    layout = HashSortedLayout(spark, "airline_id bigint, route_id bigint", df.columns)
    lookup_keys = spark.range(20).selectExpr("id AS airline_id", "id AS route_id")
    folder = str(tmp_path / "table")
    single_file_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "20k",
    }
    with settings(spark, single_file_conf):
        layout.write(df, folder)
        with recorded_tasks(spark, tmp_path) as tasks:
            assert collect_multiset(
                layout.read([folder], near=lookup_keys)
            ) == collect_multiset(lookup_keys)
    assert sum(task.rows_read for task in tasks) < df.count() / 10


def test_write_does_not_shuffle_hashes_or_coalesce_partitions(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "nullif(id % 2, 0) a", "id % 991 b", "id % 997 c"
    )
    layout = HashSortedLayout(spark, df.schema.toDDL(), df.columns)
    folder = f"{tmp_path}/table"
    with recorded_tasks(spark, tmp_path) as tasks:
        layout.write(df, folder)
    assert collect_multiset(layout.read([folder])) == collect_multiset(df)
    assert sum(task.bytes_sent for task in tasks) < 20 * df.count()
    assert max(task.rows_received for task in tasks) < df.count() / 4
