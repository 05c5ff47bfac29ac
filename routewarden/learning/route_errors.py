"""Train a route error classifier on manual review verdicts.

Each route is described by boolean features. Spark counts the verdicts per feature combination, a
logistic regression is fitted to those counts, and every route is scored with a native column
expression. One in five reviewed routes is held out for evaluation.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from routewarden.functions.codes import is_code_mismatch, normalize_code
from routewarden.functions.predicates import any_null, any_of
from routewarden.operators.keys import last_per_key, union_all
from routewarden.operators.lookup import Lookup, join_lookups
from routewarden.plans.audits import INACTIVE_FLAGS
from routewarden.plans.connections import (
    CONNECTION_KEY,
    count_routes_by_direction,
    is_one_way,
    with_connection_key,
)
from routewarden.plans.integrity import with_anomaly_flags
from routewarden.plans.references import Parents, select_parent_ids
from routewarden.schemas import (
    AIRLINE,
    AIRPORT_PAIR,
    FOREIGN_KEYS,
    ROUTE_KEY,
    ForeignKey,
)
from routewarden.session import create_local_df
from routewarden.sizes import (
    bounded_partition_count,
    fits_broadcast,
    is_broadcast_enabled,
)
from routewarden.sources.reports import ReportFolder
from routewarden.workspace import is_large, materialize, materialize_if_large

BROKEN_LINK_FEATURES = (
    "incomplete",
    *(f"unknown_{fk.short_name}" for fk in FOREIGN_KEYS),
)
FEATURES = (
    *BROKEN_LINK_FEATURES,
    *(f"wrong_{fk.short_name}_code" for fk in FOREIGN_KEYS),
    "inactive_airline",
    "repeated",
    "later_copy",
    "self_loop",
    "no_return",
)

QUALITY_REPORT = "route_error_quality"
QUALITY_DDL = "route_count bigint, error_count bigint, roc_auc double, brier_score double, model string"

_HOLDOUT_MODULUS = 5


class ModelKind(StrEnum):
    """The type of model to fit.

    ``REGRESSION`` is a logistic regression on all features. ``RULE`` is a baseline with two scores,
    for routes with and without a null or unknown foreign key. ``BEST`` selects the regression if
    it beats the rule on the Akaike information criterion (AIC), and the rule otherwise.
    """

    REGRESSION = "regression"
    RULE = "rule"
    BEST = "best"


@dataclass(frozen=True)
class ErrorModel:
    """Models the log-odds of a route error as ``intercept`` plus the active features' weights.

    The rule model uses the largest active weight instead of the sum.
    """

    intercept: float
    weights: Mapping[str, float]
    kind: ModelKind = ModelKind.REGRESSION

    def score(self) -> Column:
        terms = [
            col(feature).cast("double") * weight
            for feature, weight in self.weights.items()
        ]
        contribution = greatest(*terms) if self.kind == ModelKind.RULE else sum(terms)
        return 1 / (1 + exp(-(self.intercept + contribution)))


def score_routes(
    routes: DataFrame,
    parents: Parents,
    reviews: DataFrame,
    reports: ReportFolder,
    kind: ModelKind = ModelKind.BEST,
) -> DataFrame:
    """Fit a model and return each route's ``data_split``, ``verdict`` and ``error_score``.

    Also saves the ``route_error_quality`` report with the model kind and its test set metrics.
    """
    split = (
        when(isnull("verdict"), "unreviewed")
        .when(col("route_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labelled = build_features(routes, parents).join(
        get_latest_verdicts(reviews), "route_id", "left"
    )
    examples = materialize(labelled.withColumn("data_split", split))
    model = fit(examples.filter("data_split = 'train'"), kind)
    score = model.score().alias("error_score")
    scored = examples.select("route_id", "data_split", "verdict", score)
    metrics = evaluate_scores(scored.filter("data_split = 'test'"))
    reports.save_small(
        QUALITY_REPORT, metrics.withColumn("model", lit(model.kind.value))
    )
    return scored


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review ``verdict`` for each route."""
    decided = reviews.filter("is_error IS NOT NULL")
    latest = last_per_key(decided, ["route_id"], ["reviewed_at", "review_id"])
    return latest.select("route_id", col("is_error").alias("verdict"))


def compute_check_precision(
    routes: DataFrame, parents: Parents, reviews: DataFrame
) -> DataFrame:
    """Evaluate each of the six checks against the manual reviews.

    ``precision`` is the fraction of a check's reviewed findings that were confirmed as errors, and
    ``recall`` is the fraction of all confirmed errors that it flagged.
    """
    flags = with_anomaly_flags(routes, parents)
    flagged = col("flagged")
    is_error = col("verdict")
    true_positives = count_if(flagged & is_error)
    return (
        flags.join(get_latest_verdicts(reviews), "route_id")
        .unpivot("verdict", flags.columns[1:], "check_flag", "flagged")
        .groupBy("check_flag")
        .agg(
            count_if(flagged).alias("reviewed_count"),
            true_positives.alias("confirmed_count"),
            try_divide(true_positives, count_if(flagged)).alias("precision"),
            try_divide(true_positives, count_if(is_error)).alias("recall"),
        )
    )


def build_features(routes: DataFrame, parents: Parents) -> DataFrame:
    """Return each ``route_id`` with one boolean column per entry in ``FEATURES``.

    To limit shuffle size, each check selects only the columns it needs and emits only routes with
    at least one active feature, encoded as a bitmask.
    """
    fk_findings = [_foreign_key_findings(routes, parents, fk) for fk in FOREIGN_KEYS]
    all_findings = union_all([*fk_findings, _connection_findings(routes)])
    if num_partitions := bounded_partition_count(routes):
        all_findings = all_findings.repartition(num_partitions, "route_id")
    route_masks = all_findings.groupBy("route_id").agg(bit_or("bits").alias("found"))
    source, destination = map(col, AIRPORT_PAIR)
    row_level_mask = _encode_feature_bitmask(
        {"incomplete": any_null(ROUTE_KEY), "self_loop": source == destination}
    )
    joined = routes.select("route_id", row_level_mask).join(
        route_masks, "route_id", "left"
    )
    bitmask = col("bits").bitwiseOR(coalesce("found", lit(0)))
    features = (
        (bitmask.bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate(FEATURES)
    )
    return joined.select("route_id", *features)


def fit(examples: DataFrame, kind: ModelKind = ModelKind.BEST) -> ErrorModel:
    """Fit an error model on routes with the ``FEATURES`` columns and a ``verdict`` label.

    Raises ``ValueError`` if ``REGRESSION`` is requested and either class is missing.
    """
    # At most two rows per feature combination. Sorting them makes the fit deterministic.
    counts_df = examples.groupBy(*FEATURES, "verdict").count()
    counts = sorted(counts_df.collect())
    baseline, baseline_loss = _fit_broken_link_rule(counts)
    has_missing_class = len({row.verdict for row in counts}) < 2
    if has_missing_class and kind == ModelKind.REGRESSION:
        raise ValueError("a regression needs both right and wrong routes to learn from")
    if has_missing_class or ModelKind(kind) == ModelKind.RULE:
        return baseline

    total = sum(row["count"] for row in counts)
    train_df = create_local_df(
        examples.sparkSession, counts, counts_df.schema.toDDL()
    ).coalesce(1)
    labelled = train_df.withColumn("label", col("verdict").cast("double"))
    regression = LogisticRegression(
        weightCol="count", regParam=1 / total, standardization=False
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            labelled
        )
    )
    penalised_loss = model.summary.objectiveHistory[-1] * total + len(FEATURES)
    if kind == ModelKind.BEST and penalised_loss > baseline_loss:
        return baseline
    weights = model.coefficients.toArray().tolist()
    return ErrorModel(model.intercept, dict(zip(FEATURES, weights, strict=True)))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the route count, error count, ROC AUC and Brier score.

    The unpartitioned window has one row per distinct score, so at most one per feature combination.
    """
    score = col("error_score")
    positives = col("wrong")
    negatives = col("right")
    negatives_below = F.sum(negatives).over(Window.orderBy(score)) - negatives / 2
    route_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return (
        scored.groupBy(score)
        .agg(
            count_if("verdict").alias("wrong"), count_if(~col("verdict")).alias("right")
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            route_count.alias("route_count"),
            F.sum(positives).alias("error_count"),
            try_divide(F.sum("wins"), pair_count).alias("roc_auc"),
            try_divide(squared_error, route_count).alias("brier_score"),
        )
        .fillna(0, ["route_count", "error_count"])
    )


def _foreign_key_findings(
    routes: DataFrame, parents: Parents, fk: ForeignKey
) -> DataFrame:
    """Return feature bitmasks for the routes whose ID or code for ``fk`` fails a check.

    If the parent table is too large to broadcast, each distinct (ID, code) pair is checked once.
    If the flagged pairs are small enough to broadcast, this still avoids shuffling the routes.
    """
    parent_columns = [
        lit(True).alias("is_known"),
        *(normalize_code(c).alias(c) for c in ("iata", "icao")),
    ]
    code_mismatch = is_code_mismatch(normalize_code(fk.code_column), "iata", "icao")
    features = {
        f"unknown_{fk.short_name}": isnull("is_known"),
        f"wrong_{fk.short_name}_code": col("is_known") & code_mismatch,
    }
    if fk == AIRLINE:
        parent_columns.append(col("active").isin(*INACTIVE_FLAGS).alias("is_inactive"))
        features["inactive_airline"] = col("is_inactive")
    parent_lookup = Lookup(
        select_parent_ids(parents.of(fk.parent), fk, *parent_columns), [fk.id_column]
    )
    fk_columns = [fk.id_column, fk.code_column]
    route_refs = routes.filter(isnotnull(fk.id_column)).select("route_id", *fk_columns)
    if is_large(parent_lookup.table) and is_broadcast_enabled(routes.sparkSession):
        distinct_refs = (
            route_refs.select(fk_columns)
            .distinct()
            .join(parent_lookup.table, fk.id_column, "left")
        )
        flagged_refs = materialize(_findings(distinct_refs, features, fk_columns))
        if fits_broadcast(flagged_refs):
            lookup = Lookup(flagged_refs, fk_columns, "inner", nulls_match=True)
            return join_lookups(route_refs, lookup, spread_by=["route_id"]).select(
                "route_id", "bits"
            )
    return _findings(
        join_lookups(route_refs, parent_lookup, spread_by=["route_id"]), features
    )


def _connection_findings(routes: DataFrame) -> DataFrame:
    # Most connections have exactly one route in each direction, so only join against the rest.
    irregular = count_routes_by_direction(routes).filter(
        "up.count <> 1 OR down.count <> 1"
    )
    joined = join_lookups(
        with_connection_key(routes).select("route_id", "upward", *CONNECTION_KEY),
        Lookup(
            materialize_if_large(irregular), CONNECTION_KEY, "inner", nulls_match=True
        ),
        spread_by=["route_id"],
    )
    direction_stats = when(col("upward"), col("up")).otherwise(col("down"))
    features = {
        "repeated": direction_stats["count"] > 1,
        "later_copy": direction_stats["first"] < col("route_id"),
        "no_return": is_one_way(),
    }
    return _findings(joined, features)


def _findings(
    df: DataFrame,
    features: Mapping[str, Column],
    key_columns: Sequence[str] = ("route_id",),
) -> DataFrame:
    return df.filter(any_of(features.values())).select(
        *key_columns, _encode_feature_bitmask(features)
    )


def _encode_feature_bitmask(features: Mapping[str, Column]) -> Column:
    """Encode boolean features as a bitmask, with bit positions given by ``FEATURES``."""
    bits = (
        when(condition, 1 << FEATURES.index(name)).otherwise(0)
        for name, condition in features.items()
    )
    return sum(bits).alias("bits")


def _fit_broken_link_rule(counts: list) -> tuple[ErrorModel, float]:
    """Fit the baseline rule and return it with its log loss on ``counts``.

    The rule uses smoothed error rates for routes with and without a null or unknown foreign key.
    """
    contingency = {
        (is_broken, verdict): 0
        for is_broken in (False, True)
        for verdict in (False, True)
    }
    for row in counts:
        contingency[
            any(row[feature] for feature in BROKEN_LINK_FEATURES), row.verdict
        ] += row["count"]
    valid_logit, broken_logit = (
        math.log((contingency[b, True] + 1) / (contingency[b, False] + 1))
        for b in (False, True)
    )
    # Keep the weight positive so a broken foreign key never lowers the score, even on small samples.
    weight = max(broken_logit - valid_logit, 0.01)
    loss = sum(
        count
        * math.log1p(
            math.exp((-1 if verdict else 1) * (valid_logit + weight * is_broken))
        )
        for (is_broken, verdict), count in contingency.items()
    )
    return (
        ErrorModel(
            valid_logit, dict.fromkeys(BROKEN_LINK_FEATURES, weight), ModelKind.RULE
        ),
        loss,
    )
