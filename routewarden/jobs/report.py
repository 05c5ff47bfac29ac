"""Build the anomaly report: six anomaly counts and the top ten airlines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from routewarden.plans import summary, volume
from routewarden.plans.references import read_delivered_parents, read_stored_parents
from routewarden.schemas import ROUTE_KEY, ROUTES
from routewarden.session import run_concurrently
from routewarden.sources.base import DATA_ERRORS, Deliveries, StoredTables, error_text
from routewarden.sources.jdbc import JdbcDatabase
from routewarden.sources.lines import parse_typed_rows
from routewarden.sources.reports import ReportFolder
from routewarden.workspace import TemporaryTables, materialize, materialize_if_large

log = logging.getLogger(__name__)


def run_report(
    tables: StoredTables, reports: ReportFolder, deliveries: Deliveries | None = None
) -> DataFrame:
    """Save ``anomaly_summary``, ``top_10_airlines`` and ``chart_series``, and return the summary.

    If the stored tables cannot be reached or queried, the whole report falls back to
    ``deliveries``, as recorded in ``report_source``. If the fallback also fails, the error is
    raised and the existing reports are left unchanged.
    """
    with TemporaryTables():
        try:
            source, (counts, top_airlines) = "tables", _compute_from_tables(tables)
        except DATA_ERRORS as error:
            if deliveries is None:
                raise
            log.warning("reporting from the delivered files: %s", error_text(error))
            source, (counts, top_airlines) = "files", _compute_from_files(deliveries)

    counts = counts.withColumn("report_source", lit(source))
    run_concurrently(
        reports.spark,
        [
            lambda: reports.save_small("anomaly_summary", counts),
            lambda: reports.save_small("top_10_airlines", top_airlines),
            lambda: reports.save_small(
                "chart_series", summary.build_chart_series(counts, top_airlines)
            ),
        ],
    )
    return reports.read("anomaly_summary", counts.schema)


def _compute_from_tables(tables: StoredTables) -> list[DataFrame]:
    routes = tables.read(ROUTES).select(*ROUTE_KEY)
    if isinstance(tables, JdbcDatabase):
        # Materialize once, or each scan would query the database again and could see different data.
        routes = materialize(routes)
    id_counts = _count_routes_by_id(routes)
    counts = summary.anomaly_summary(
        routes, read_stored_parents(tables), by_id=id_counts
    )
    return _materialize_results(
        counts,
        volume.get_top_airlines_from_counts(summary.get_airline_counts(id_counts)),
    )


def _compute_from_files(deliveries: Deliveries) -> list[DataFrame]:
    routes = materialize(
        parse_typed_rows(deliveries.lines(ROUTES), ROUTES).select(*ROUTE_KEY)
    )
    id_counts = _count_routes_by_id(routes)
    parents = read_delivered_parents(deliveries)
    counts = summary.anomaly_summary(
        routes, parents, drop_null_keys=True, by_id=id_counts
    )
    return _materialize_results(
        counts,
        volume.get_top_delivered_airlines_from_counts(
            summary.get_airline_counts(id_counts)
        ),
    )


def _count_routes_by_id(routes: DataFrame) -> DataFrame:
    """Count routes per ID, for reuse by both the summary and the airline ranking."""
    return materialize_if_large(summary.count_routes_by_id(routes, lit(1)))


def _materialize_results(counts: DataFrame, top_airlines: DataFrame) -> list[DataFrame]:
    """Eagerly collect the 16 result rows, so source errors surface before anything is saved."""
    spark = counts.sparkSession
    results = run_concurrently(spark, [counts.toArrow, top_airlines.toArrow])
    return [spark.createDataFrame(result) for result in results]
