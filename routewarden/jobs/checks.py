"""Run data-quality checks on the stored tables and save their findings."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from routewarden.plans import integrity, volume
from routewarden.schemas import AIRLINE, DESTINATION, ROUTES, SOURCE, ForeignKey
from routewarden.session import run_concurrently, create_local_df
from routewarden.sources.base import DATA_ERRORS, StoredTables, error_text
from routewarden.sources.reports import ReportFolder

log = logging.getLogger(__name__)

STATUS_DDL = "check_name string, row_count bigint, error_text string"


class CheckStatus(NamedTuple):
    """The outcome of a check.

    A failed check has no row count, so it cannot be mistaken for a check with no findings.
    """

    check_name: str
    row_count: int | None = None
    error_text: str | None = None


def run_integrity_checks(tables: StoredTables, reports: ReportFolder) -> DataFrame:
    """Save the five integrity reports and return their statuses.

    A failure in one check does not stop the others.
    """

    def find_orphans(fk: ForeignKey) -> DataFrame:
        return integrity.find_missing_references(
            tables.read(ROUTES), tables.read(fk.parent), fk
        )

    checks = {
        **{
            fk.anomaly_type: partial(find_orphans, fk)
            for fk in (SOURCE, DESTINATION, AIRLINE)
        },
        "duplicate_routes": lambda: integrity.duplicate_routes(tables.read(ROUTES)),
        "incomplete_routes": lambda: integrity.incomplete_routes(tables.read(ROUTES)),
    }
    tasks = [
        partial(run_check, reports, name, check_fn) for name, check_fn in checks.items()
    ]
    return create_local_df(
        reports.spark, run_concurrently(reports.spark, tasks), STATUS_DDL
    )


def run_window_checks(tables: StoredTables, reports: ReportFolder) -> DataFrame:
    """Save the outlier airports and then the airline ranking, stopping at the first failure."""
    outlier_status = run_check(
        reports,
        "outlier_airports",
        lambda: volume.find_route_count_outliers(tables.read(ROUTES), SOURCE),
    )
    if outlier_status.error_text is None:
        rank_status = run_check(
            reports, "airline_rank", lambda: volume.airline_rank(tables.read(ROUTES))
        )
    else:
        reports.archive("airline_rank")
        rank_status = CheckStatus(
            "airline_rank", error_text="not run, because outlier_airports failed"
        )
    return create_local_df(reports.spark, [outlier_status, rank_status], STATUS_DDL)


def run_check(
    reports: ReportFolder, name: str, findings: Callable[[], DataFrame]
) -> CheckStatus:
    """Run a check and save its findings, or a single-row ``<name>_error`` report on failure.

    The other report is archived so that a stale result cannot be mistaken for the current one.
    """
    try:
        row_count = reports.save(name, findings())
    except DATA_ERRORS as error:
        message = error_text(error)
        log.warning("%s failed: %s", name, message)
        reports.archive(name)
        reports.save_small(
            f"{name}_error",
            create_local_df(reports.spark, [(message,)], "error string"),
        )
        return CheckStatus(name, error_text=message)
    reports.archive(f"{name}_error")
    return CheckStatus(name, row_count)
