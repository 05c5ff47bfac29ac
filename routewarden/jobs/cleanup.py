"""Publish clean tables: repair IDs, merge airports, quarantine invalid routes and validate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from routewarden.functions.predicates import any_of
from routewarden.plans import corrections
from routewarden.plans.references import Parents, read_stored_parents
from routewarden.plans.summary import anomaly_summary
from routewarden.schemas import AIRPORTS, ROUTES
from routewarden.session import run_concurrently
from routewarden.sources.base import JobFailed, StoredTables
from routewarden.sources.folders import VersionedTable, create_staging_folder
from routewarden.sources.parquet import ParquetFolder
from routewarden.workspace import TemporaryTables, materialize

_CLASSIFIED_ROUTES_DDL = (
    f"{ROUTES.ddl}, was_repaired boolean, was_redirected boolean, outcome string"
)


class CleanTables(ParquetFolder):
    """A published snapshot of clean tables, read by checks and reports like any `ParquetFolder`."""

    @classmethod
    def latest(cls, spark: SparkSession, output_path: str) -> "CleanTables":
        return cls(spark, VersionedTable(spark, output_path, ROUTES.ddl).current.path)

    @property
    def quarantine(self) -> DataFrame:
        """The quarantined routes, with their corrected IDs and ``outcome``."""
        return self._read("quarantine", _CLASSIFIED_ROUTES_DDL)

    @property
    def outcomes(self) -> DataFrame:
        """All input routes, published or quarantined, with the same schema as `quarantine`."""
        return self._read(ROUTES.name, _CLASSIFIED_ROUTES_DDL).unionByName(
            self.quarantine
        )

    @property
    def retired_airports(self) -> DataFrame:
        return self._read("retired_airports", f"{AIRPORTS.ddl}, survivor_id bigint")


def run_cleanup(
    tables: StoredTables, output_path: str, within_km: float = 1.0
) -> CleanTables:
    """Repair IDs from codes, merge airports within ``within_km`` and quarantine invalid routes.

    All five tables are written to a hidden staging directory, validated there and published with
    a single rename. A run that is interrupted or fails validation changes nothing and is safe to
    retry.
    """
    routes_df = tables.read(ROUTES)
    parents = read_stored_parents(tables)
    spark = routes_df.sparkSession
    staging_dir = create_staging_folder(spark, output_path)

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{staging_dir.path}/{name}.parquet")

    with TemporaryTables():
        retired_df, repairs_df = run_concurrently(
            spark,
            [
                lambda: materialize(
                    corrections.retired_airports(parents.airports, within_km)
                ),
                lambda: materialize(corrections.find_id_repairs(routes_df, parents)),
            ],
        )
        deduped_parents = parents._replace(
            airports=parents.airports.join(retired_df, AIRPORTS.key, "anti")
        )
        classified_df = materialize(
            _classify_routes(routes_df, repairs_df, retired_df, deduped_parents)
        )
        output_tables = {
            **deduped_parents._asdict(),
            ROUTES.name: classified_df.filter("outcome = 'published'"),
            "quarantine": classified_df.filter("outcome <> 'published'"),
            "retired_airports": retired_df,
        }
        run_concurrently(
            spark, [partial(write_table, *item) for item in output_tables.items()]
        )
        _require_integrity(ParquetFolder(spark, staging_dir.path))
    VersionedTable(spark, output_path, ROUTES.ddl).replace_by(staging_dir)
    return CleanTables.latest(spark, output_path)


def _classify_routes(
    routes_df: DataFrame, repairs_df: DataFrame, retired_df: DataFrame, parents: Parents
) -> DataFrame:
    repaired_df = corrections.apply_repairs(routes_df, repairs_df, flag="was_repaired")
    was_redirected = any_of(isnotnull(name) for name in corrections.OLD_ID_COLUMNS)
    remapped_df = corrections.remap_retired_airports(
        repaired_df, retired_df
    ).withColumn("was_redirected", was_redirected)
    classified_df = corrections.with_quarantine_reason(
        materialize(remapped_df), parents
    )
    outcome = coalesce("reason", lit("published")).alias("outcome")
    return classified_df.select(
        *ROUTES.columns, "was_repaired", "was_redirected", outcome
    )


def _require_integrity(tables: StoredTables) -> None:
    summary_df = anomaly_summary(tables.read(ROUTES), read_stored_parents(tables))
    violations = summary_df.filter(
        "anomaly_count > 0 AND anomaly_type <> 'outlier_airports'"
    ).collect()
    if violations:
        raise JobFailed(
            f"nothing was published, as the cleaned tables still have {dict(violations)}"
        )
