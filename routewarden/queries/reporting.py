"""Queries for the anomaly summary, reports and validation history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from routewarden.jobs import report, validation
from routewarden.jobs.cycle import PipelineRun
from routewarden.jobs.findings import FindingsTracker
from routewarden.jobs.incremental import IncrementalSummary
from routewarden.plans import history, summary, volume
from routewarden.plans.references import (
    Parents,
    read_delivered_parents,
    read_stored_parents,
)
from routewarden.queries.scratch import create_scratch_database, create_report_folder
from routewarden.schemas import ROUTE_KEY, ROUTES
from routewarden.sources.lines import parse_typed_rows
from routewarden.sources.parquet import ParquetFolder
from routewarden.workspace import materialize, create_scratch_folder

# Use a fixed run timestamp so that query results are deterministic.
RUN_INSTANT = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six anomaly counts for the stored tables without writing any output."""
    source = ParquetFolder(spark, data_dir)
    return summary.anomaly_summary(source.routes, read_stored_parents(source))


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled series for the summary and top airlines bar charts, in plot order."""
    top_airlines_df = volume.top_airlines(ParquetFolder(spark, data_dir).routes)
    return summary.build_chart_series(anomaly_summary(spark, data_dir), top_airlines_df)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the stored tables and return its summary."""
    source = ParquetFolder(spark, data_dir)
    return report.run_report(source, create_report_folder(spark), deliveries=source)


def run_report_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report against an unreadable database, forcing a fallback to the delivered files."""
    missing_database = create_scratch_database(spark)
    return report.run_report(
        missing_database, create_report_folder(spark), ParquetFolder(spark, data_dir)
    )


def run_validation(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = RUN_INSTANT,
    time_zone: str = "UTC",
) -> DataFrame:
    """Report and log a new validation run, and return the updated history."""
    source = ParquetFolder(spark, data_dir)
    history_store = validation.ValidationHistory(spark, create_scratch_folder(spark))
    history_store.append(source.history, "earlier-runs")
    return validation.run_validation(
        source, create_report_folder(spark), history_store, instant, time_zone
    )


def run_full_cycle(
    spark: SparkSession, data_dir: str, instant: datetime = RUN_INSTANT
) -> DataFrame:
    """Create, load, check, analyse and validate a new database, and return the new history."""
    source = ParquetFolder(spark, data_dir)
    history_store = validation.ValidationHistory(spark, create_scratch_folder(spark))
    return PipelineRun(
        source,
        create_scratch_database(spark),
        create_report_folder(spark),
        history_store,
        instant,
    ).run()


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six anomaly counts before and after incrementally applying the deliveries."""
    source = ParquetFolder(spark, data_dir)
    state = IncrementalSummary(spark, create_scratch_folder(spark))
    state.add(source.routes, read_stored_parents(source), "stored")
    before_df = state.read().withColumnRenamed("anomaly_count", "count_before")
    state.add_delivery(source, "delivered")
    after_df = state.read().withColumnRenamed("anomaly_count", "count_after")
    return before_df.join(after_df, "anomaly_type")


def track_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify findings as new, still open or resolved after adding the deliveries."""
    source = ParquetFolder(spark, data_dir)
    tracker = FindingsTracker(spark, create_scratch_folder(spark))
    tracker.record(source.routes, read_stored_parents(source), "stored")
    delivered_df = materialize(
        parse_typed_rows(source.lines(ROUTES), ROUTES).select(*ROUTE_KEY)
    )
    parent_pairs = zip(
        read_stored_parents(source), read_delivered_parents(source), strict=True
    )
    merged_parents = (
        materialize(old_df.select(new_df.columns).union(new_df).distinct())
        for old_df, new_df in parent_pairs
    )
    routes_df = source.routes.select(*ROUTE_KEY).unionByName(delivered_df)
    return tracker.record(routes_df, Parents(*merged_parents), "delivered")


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly counts logged by the latest run."""
    return history.get_latest_summary(ParquetFolder(spark, data_dir).history)


def doubtful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged runs that are incomplete, duplicated or internally inconsistent."""
    return history.find_suspect_runs(ParquetFolder(spark, data_dir).history)


def history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged count with its change, flagging outliers against the previous 30 runs."""
    return history.compute_trend(ParquetFolder(spark, data_dir).history)
