"""Check, load and report on airport, airline and route tables."""

import argparse
import inspect
import logging
import sys
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routewarden.config import Config, ConfigError
from routewarden.jobs import checks, maintenance, relational
from routewarden.jobs.cleanup import run_cleanup
from routewarden.jobs.cycle import STAGES, PipelineRun
from routewarden.jobs.findings import FindingsTracker
from routewarden.jobs.incremental import IncrementalSummary
from routewarden.jobs.load import readmit_routes, run_load
from routewarden.jobs.report import run_report
from routewarden.jobs.validation import run_validation
from routewarden.learning import route_errors
from routewarden.plans.history import run_id
from routewarden.plans.references import read_stored_parents
from routewarden.queries.catalog import all_queries
from routewarden.schemas import AIRLINES, AIRPORTS, REVIEWS_DDL, ROUTES, TABLES
from routewarden.session import build_session
from routewarden.sources.base import JobFailed
from routewarden.sources.database import Database
from routewarden.sources.folders import encode_folder_name, publish
from routewarden.streaming.findings import (
    DailyQualityMonitor,
    DuplicateTracker,
    OrphanAlerts,
)
from routewarden.streaming.late_airports import LateAirportTracker
from routewarden.streaming.loading import AirlineUpserter, RouteLoader
from routewarden.streaming.text_deliveries import TextDeliveries
from routewarden.streaming.validation import ContinuousValidation

_MAX_DISPLAY_ROWS = 40
_TABLES = {table.name: table for table in TABLES}

# Each streaming job, and the arguments of its start method.
_STREAMS = {
    "text-deliveries": (TextDeliveries, lambda c: [c.inbox]),
    "load-routes": (
        RouteLoader,
        lambda c: [c.line_feeds.stream_lines(ROUTES), c.database],
    ),
    "upsert-airlines": (
        AirlineUpserter,
        lambda c: [
            c.line_feeds.stream_lines(AIRLINES),
            c.tables.read(AIRLINES),
            c.database,
        ],
    ),
    "orphan-alerts": (
        OrphanAlerts,
        lambda c: [c.feeds.stream(ROUTES), read_stored_parents(c.tables)],
    ),
    "duplicate-routes": (DuplicateTracker, lambda c: [c.feeds.stream(ROUTES)]),
    "daily-quality": (
        DailyQualityMonitor,
        lambda c: [c.line_feeds.stream_lines(ROUTES), read_stored_parents(c.tables)],
    ),
    "validation": (
        ContinuousValidation,
        lambda c: [c.feeds.stream(ROUTES), read_stored_parents(c.tables), c.time_zone],
    ),
    "late-airports": (
        LateAirportTracker,
        lambda c: [
            c.line_feeds.stream_lines(ROUTES),
            c.line_feeds.stream_lines(AIRPORTS),
        ],
    ),
}


def create(config: Config) -> None:
    """Create the database and its three tables where absent."""
    config.database.create()


def load(config: Config, load_id: str, allow_orphans: bool) -> DataFrame:
    """Append the delivered files to the stored tables."""
    return run_load(
        config.deliveries, config.database, config.reports, load_id, not allow_orphans
    )


def readmit(config: Config) -> DataFrame:
    """Store the quarantined routes whose airline and airports are known by now."""
    return readmit_routes(config.database).selectExpr("count(*) AS admitted_so_far")


def load_relational(config: Config, load_id: str) -> DataFrame:
    """Load the delivered files into the relational database, creating its tables if absent."""
    name = f"load_{uuid.uuid5(uuid.NAMESPACE_URL, config.output(load_id)).hex}"
    folder = config.output(f"relational_loads/{encode_folder_name(load_id)}")
    staging = Database(config.spark, name, folder, config.route_ids)
    return relational.load_relational(
        config.deliveries, config.relational, staging, config.reports
    )


def export(config: Config) -> None:
    """Add the stored rows that the relational database lacks to it."""
    relational.export_tables(config.tables, config.relational)


def check(config: Config) -> DataFrame:
    """Save the five integrity reports."""
    return checks.run_integrity_checks(config.tables, config.reports)


def analyse(config: Config) -> DataFrame:
    """Save the outlier airports and the airline ranking."""
    return checks.run_window_checks(config.tables, config.reports)


def report(config: Config) -> DataFrame:
    """Save the anomaly summary and the top ten airlines."""
    return run_report(config.tables, config.reports, config.fallback)


def validate(config: Config, at: datetime) -> DataFrame:
    """Save the report and log its summary in the history."""
    history = run_validation(
        config.tables,
        config.reports,
        config.history,
        at,
        config.time_zone,
        config.fallback,
    )
    return history.filter(col("run_id") == run_id(at))


def cycle(config: Config, at: datetime, stage: str | None) -> DataFrame:
    """Create, load, check, analyse and validate in one resumable run."""
    logging.getLogger(__name__).info(
        "to resume this run, repeat it with --at %s", at.isoformat()
    )
    run = PipelineRun(
        config.deliveries,
        config.database,
        config.reports,
        config.history,
        at,
        config.time_zone,
    )
    return run.run(stage).filter(col("run_id") == run_id(at))


def track(config: Config, at: datetime) -> DataFrame:
    """Save each finding as new, open or resolved against the run before."""
    tracker = FindingsTracker(config.spark, config.output("findings"))
    tables = config.tables
    tracked = tracker.record(
        tables.read(ROUTES), read_stored_parents(tables), run_id(at)
    )
    return tracked.groupBy("anomaly_type", "status").count()


def import_history(config: Config, csv_path: str) -> None:
    """Add a validation history that was kept as CSV."""
    config.history.import_csv(csv_path)


def update_summary(config: Config, update_id: str) -> DataFrame:
    """Add the delivered files to the running summary, which starts from the stored tables."""
    state = IncrementalSummary(config.spark, config.output("running_summary"))
    state.add(
        config.tables.read(ROUTES), read_stored_parents(config.tables), "stored tables"
    )
    state.add_delivery(config.deliveries, update_id)
    return state.read()


def merge(config: Config, table: str) -> DataFrame:
    """Merge a delivery: the newest airports or airlines win, and only new routes are added."""
    lines = config.deliveries.lines(_TABLES[table])
    if table == ROUTES.name:
        return maintenance.merge_routes(config.database, lines).selectExpr(
            "count(*) AS added"
        )
    merged = maintenance.upsert(config.database, _TABLES[table], lines)
    return merged.groupBy("merge_action").count()


def merge_airports(config: Config, within_km: float) -> DataFrame:
    """Retire duplicate airport records, and point their routes at the surviving ones."""
    maintenance.merge_duplicate_airports(config.database, within_km)
    return config.database.retired_airports.read().selectExpr(
        "count(*) AS retired_so_far"
    )


def cleanup(config: Config, within_km: float) -> DataFrame:
    """Publish all three tables repaired, merged and free of integrity findings."""
    published = run_cleanup(config.tables, config.output("clean_tables"), within_km)
    return published.outcomes.groupBy("outcome").count()


def enforce(config: Config) -> DataFrame:
    """Store the routes that satisfy the foreign keys apart from those that do not."""
    split = maintenance.enforce_foreign_keys(
        config.tables, config.output("enforced_routes")
    )
    return split.rejected.groupBy(
        "bad_airline", "bad_source", "bad_destination"
    ).count()


def clean(config: Config) -> DataFrame:
    """Publish the routes that pass all integrity checks, and quarantine the rest."""
    split = maintenance.clean_routes(config.tables, config.output("clean_routes"))
    return split.rejected.groupBy("reason").count()


def repair(config: Config) -> DataFrame:
    """Store the routes with null and unknown IDs recovered from their codes."""
    repaired = maintenance.repair_route_ids(
        config.tables, config.output("repaired_routes")
    )
    return repaired.outcomes.groupBy("ref_kind", "outcome").count()


def score(config: Config, reviews: str, model: route_errors.ModelKind) -> DataFrame:
    """Store each route's chance of being wrong, and show the quality on held-out reviews."""
    scored = route_errors.score_routes(
        config.tables.read(ROUTES),
        read_stored_parents(config.tables),
        config.spark.read.schema(REVIEWS_DDL).parquet(reviews),
        config.reports,
        model,
    )
    publish(scored, config.output("error_scores"))
    return config.reports.read(route_errors.QUALITY_REPORT, route_errors.QUALITY_DDL)


def stream(config: Config, job: str, every: str | None) -> None:
    """Run a streaming job on the feeds, from where it last stopped."""
    job_class, inputs = _STREAMS[job]
    running = job_class(config.spark, config.output(f"streams/{job}"), every)
    running.start(*inputs(config)).awaitTermination()


def query(name: str, data_dir: str, save_to: str | None) -> DataFrame | None:
    """Run one query on a folder of Parquet tables."""
    result = all_queries()[name](build_session(), data_dir)
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return None


def queries() -> None:
    """List the queries."""
    for name, function in all_queries().items():
        print(f"{name:32}{inspect.getdoc(function)}")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. Returns 1 if a file or check failed, and 2 for unusable settings."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    try:
        if "config" in options:
            options["config"] = Config.read(build_session(), options["config"])
        result = command(**options)
    except (ConfigError, JobFailed) as error:
        print(error, file=sys.stderr)
        return 2 if isinstance(error, ConfigError) else 1
    if result is None:
        return 0
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
    has_status = "error_text" in result.columns
    return int(has_status and not result.filter("error_text IS NOT NULL").isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routewarden", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = inspect.getdoc(command)
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        parameters = inspect.signature(command).parameters
        if "config" in parameters:
            options.add_argument("--config", type=Path, default="routewarden.toml")
        if "at" in parameters:
            now = datetime.now(UTC).replace(microsecond=0)
            options.add_argument(
                "--at", type=_instant, default=now, help="the run's ISO instant"
            )
        if "within_km" in parameters:
            meaning = "airport records this close are duplicates"
            options.add_argument("--within-km", type=float, default=1.0, help=meaning)
        if "load_id" in parameters:
            options.add_argument(
                "load_id", help="the delivery's name; repeat it to finish a load"
            )
        return options

    add(create)
    options = add(load)
    options.add_argument(
        "--allow-orphans", action="store_true", help="do not enforce foreign keys"
    )
    for command in (
        readmit,
        load_relational,
        export,
        check,
        analyse,
        report,
        validate,
        track,
    ):
        add(command)
    add(cycle).add_argument("--stage", choices=STAGES, help="run only this stage")
    add(import_history).add_argument("csv_path")
    add(update_summary).add_argument(
        "update_id", help="the delivery's name; each counts once"
    )
    add(merge).add_argument("table", choices=_TABLES)
    for command in (enforce, clean, repair, merge_airports, cleanup):
        add(command)
    options = add(score)
    options.add_argument("reviews", help="the Parquet table of manual reviews")
    kinds = route_errors.ModelKind
    options.add_argument("--model", type=kinds, choices=list(kinds), default=kinds.BEST)
    options = add(stream)
    options.add_argument("job", choices=_STREAMS)
    options.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    options = add(query)
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.add_argument("data_dir")
    options.add_argument(
        "--save-to", help="write the whole result to this new Parquet folder"
    )
    add(queries)
    return parser


def _instant(text: str) -> datetime:
    """An ISO 8601 time; UTC unless it names an offset."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
