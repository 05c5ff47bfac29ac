"""Track the status of each finding across validation runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from routewarden.functions.predicates import any_null
from routewarden.plans.integrity import count_routes_by_key
from routewarden.plans.references import Parents, with_missing_flags
from routewarden.plans.summary import DUPLICATES, INCOMPLETE
from routewarden.plans.volume import find_route_count_outliers
from routewarden.schemas import FOREIGN_KEYS, ROUTE_KEY, ROUTE_KEY_DDL, SOURCE
from routewarden.sources.folders import BatchTable
from routewarden.workspace import TemporaryTables, materialize_if_large

_FINDING_KEY = ("anomaly_type", *ROUTE_KEY)
_TRACKED_DDL = (
    f"anomaly_type string, {ROUTE_KEY_DDL}, status string,"
    " routes_before bigint, routes_after bigint"
)


class FindingsTracker:
    """Stores each run's findings, marked new, open or resolved relative to the previous run."""

    def __init__(self, spark: SparkSession, path: str):
        self._runs = BatchTable(spark, path, _TRACKED_DDL)

    def record(self, routes: DataFrame, parents: Parents, run_name: str) -> DataFrame:
        """Run the checks, then save and return the comparison with the previous run.

        Idempotent per ``run_name``: repeating a name returns the saved result.
        """
        existing_batches = self._runs.batches()
        for batch in existing_batches:
            if batch.partition("-")[2] == run_name:
                return self._runs.read(batch)
        previous = self._runs.read_each(existing_batches[-1:]).filter(
            "status <> 'resolved'"
        )
        batch = f"{len(existing_batches):09d}-{run_name}"
        with TemporaryTables():
            self._runs.append(
                _compare_findings(previous, findings(routes, parents)), batch
            )
        return self._runs.read(batch)


def findings(routes: DataFrame, parents: Parents) -> DataFrame:
    """Return one row per ``anomaly_type`` and affected route key, with its ``route_count``.

    Outliers are keyed by source airport ID only.
    """
    key_counts = with_missing_flags(
        materialize_if_large(count_routes_by_key(routes)), parents, ROUTE_KEY
    )
    conditions = {
        **{fk.anomaly_type: col(fk.missing_flag) for fk in FOREIGN_KEYS},
        DUPLICATES: col("route_count") > 1,
        INCOMPLETE: any_null(ROUTE_KEY),
    }
    anomaly_types = explode(
        array(*(when(flag, name) for name, flag in conditions.items()))
    )
    key_findings = key_counts.select(
        anomaly_types.alias("anomaly_type"), *ROUTE_KEY, "route_count"
    )
    outliers = find_route_count_outliers(routes, SOURCE).selectExpr(
        "'outlier_airports' AS anomaly_type",
        SOURCE.id_column,
        "total_routes AS route_count",
    )
    return key_findings.dropna(subset="anomaly_type").unionByName(
        outliers, allowMissingColumns=True
    )


def _compare_findings(previous: DataFrame, current: DataFrame) -> DataFrame:
    combined = previous.selectExpr(
        *_FINDING_KEY, "routes_after AS before", "0 AS after"
    ).unionByName(
        current.selectExpr(*_FINDING_KEY, "0 AS before", "route_count AS after")
    )
    status = when(F.sum("before") == 0, "new").when(F.sum("after") == 0, "resolved")
    return combined.groupBy(*_FINDING_KEY).agg(
        status.otherwise("open").alias("status"),
        F.sum("before").alias("routes_before"),
        F.sum("after").alias("routes_after"),
    )
