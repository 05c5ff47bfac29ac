"""Resumable pipeline that loads delivered files, runs checks and records the validation history."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from routewarden import filesystem
from routewarden.jobs.checks import run_integrity_checks, run_window_checks
from routewarden.jobs.load import run_load
from routewarden.jobs.validation import ValidationHistory, run_validation
from routewarden.plans.history import run_id
from routewarden.sources.base import Deliveries, require_success
from routewarden.sources.database import Database
from routewarden.sources.reports import ReportFolder

log = logging.getLogger(__name__)

STAGES = ("create", "load", "check", "analyse", "validate")


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run identified by its ``instant``. Reuse the same timestamp to resume the run."""

    deliveries: Deliveries
    database: Database
    reports: ReportFolder
    history: ValidationHistory
    instant: datetime
    time_zone: str = "UTC"

    def run(self, stage: str | None = None) -> DataFrame:
        """Run the given stage, or all unfinished stages, and return the validation history.

        Stages are idempotent, so completion markers only avoid redundant work. If a file or check
        fails, the stage finishes its remaining work and raises `JobFailed`, and no history entry
        is written.
        """
        if stage is not None and stage not in STAGES:
            raise ValueError(f"no stage {stage!r}; there are {', '.join(STAGES)}")
        spark = self.database.spark
        marker_dir = f"{self.database.location}/runs/{run_id(self.instant)}"
        completed_stages = filesystem.list_directory(spark, marker_dir)
        for name in (
            [stage]
            if stage
            else [name for name in STAGES if name not in completed_stages]
        ):
            log.info("stage %s", name)
            self._run_stage(name)
            filesystem.make_directory(spark, f"{marker_dir}/{name}")
        return self.history.read()

    def _run_stage(self, stage: str) -> None:
        database, reports = self.database, self.reports
        match stage:
            case "create":
                database.create()
            case "load":
                require_success(
                    run_load(self.deliveries, database, reports, run_id(self.instant))
                )
            case "check":
                require_success(run_integrity_checks(database, reports))
            case "analyse":
                require_success(run_window_checks(database, reports))
            case "validate":
                run_validation(
                    database, reports, self.history, self.instant, self.time_zone
                )
