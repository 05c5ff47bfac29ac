"""Run the anomaly report and append its summary, with run metadata, to the validation history."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from routewarden import filesystem
from routewarden.jobs.report import run_report
from routewarden.operators.keys import union_all
from routewarden.plans.history import run_id, with_run_metadata
from routewarden.schemas import ANOMALY_TYPES, HISTORY_DDL
from routewarden.sources.base import Deliveries, StoredTables
from routewarden.sources.folders import BatchTable
from routewarden.sources.reports import ReportFolder


class ValidationHistory:
    """Append-only validation history, stored in a Parquet folder that is created on first use.

    Existing files in the folder are included, with or without a ``run_id`` column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, HISTORY_DDL)

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows unless ``batch_name`` already exists. Legacy rows may lack ``run_id``."""
        if "run_id" not in map(str.lower, df.columns):
            df = df.withColumn("run_id", lit(None).cast("string"))
        self._table.append(df.to(StructType.fromDDL(HISTORY_DDL)), batch_name)

    def import_csv(self, path: str) -> None:
        """Import history from a CSV file with a header and either three or all four columns.

        Re-importing a file appends only the rows added since the last import.
        """
        spark = self._table.spark
        batch_prefix = f"import-{uuid.uuid5(uuid.NAMESPACE_URL, filesystem.qualify_path(spark, path)).hex}"
        previous_imports = [
            name for name in self._table.batches() if name.startswith(batch_prefix)
        ]
        df = spark.read.csv(path, HISTORY_DDL, header=True)
        if previous_imports:
            df = df.exceptAll(union_all(map(self._table.read, previous_imports)))
        self.append(df, f"{batch_prefix}-{len(previous_imports)}")


def run_validation(
    tables: StoredTables,
    reports: ReportFolder,
    history: ValidationHistory,
    run_timestamp: datetime,
    time_zone: str = "UTC",
    deliveries: Deliveries | None = None,
) -> DataFrame:
    """Run the report, append its summary to the history, and return the full history.

    Nothing is appended if the report fails. The append is idempotent per ``run_timestamp``.
    """
    batch_name = f"run-{run_id(run_timestamp)}"
    summary = run_report(tables, reports, deliveries)
    if summary.count() != len(ANOMALY_TYPES):
        raise RuntimeError(f"the report left no complete summary in {reports.path}")
    history.append(with_run_metadata(summary, run_timestamp, time_zone), batch_name)
    return history.read()
