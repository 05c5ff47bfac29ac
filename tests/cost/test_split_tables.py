"""Partitioned writes do not buffer rows in memory."""

from routewarden.sources.folders import publish
from tests.rows import settings, values
from tests.task_metrics import recorded_tasks


def test_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    df = spark.range(10_000).selectExpr("id", "id % 7 > 0 AS accepted")
    default_conf = {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    with settings(spark, default_conf), recorded_tasks(spark, tmp_path) as tasks:
        table = publish(df, str(tmp_path / "table"), split_by="accepted")
    accepted, rejected = (
        values(table.part("accepted", v).read(), "id") for v in ("true", "false")
    )
    assert rejected == list(range(0, 10_000, 7))
    assert sorted(accepted + rejected) == list(range(10_000))
    assert max(task.peak_memory for task in tasks) == 0
