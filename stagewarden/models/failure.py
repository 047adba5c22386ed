"""Deployment failure prediction.

The model is a logistic regression on the size and timing of a deployment and on the historical
failure rates of its triplet, performer, target stage and item types. These statistics are joined
from a table, so the in-memory model size does not grow with the number of triplets.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.functions.measures import null_to_zero
from stagewarden.functions.times import as_utc
from stagewarden.models.features import DEPLOYMENT_KEY, build_deployment_features
from stagewarden.plans.audit import audit_all_scans
from stagewarden.storage.folders import Folder
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import StoredTable
from stagewarden.vocabulary import FAILED, SUCCEEDED

logger = logging.getLogger(__name__)

# Approximate fraction of deployments, oldest first, used for training when no cutoff is given.
TRAIN_FRACTION = 0.7

# Smoothing weight: each category gets this many pseudo-observations at the overall failure rate.
PRIOR_DEPLOYMENTS = 30

REPORT_NAME = "failure_model_report"

_NUMERIC_FEATURES = ("log1p(steps)", "steps IS NULL", "off_hours", "on_weekend")
_SINGLE_VALUE_FEATURES = {
    "triplet": "triplet_name",
    "performer": "performer_id",
    "stage": "target_stage",
}
_CATEGORICAL_FEATURES = {
    **{name: f"array({column})" for name, column in _SINGLE_VALUE_FEATURES.items()},
    "item_type": "array_distinct(item_types)",
}


def _explode_categorical_features(deployments: DataFrame) -> DataFrame:
    """Return one row per deployment, feature name (``trait``) and ``value``."""
    map_args = ", ".join(
        f"'{name}', {values}" for name, values in _CATEGORICAL_FEATURES.items()
    )
    feature_arrays = deployments.selectExpr(
        "*", f"explode(map({map_args})) AS (trait, value)"
    )
    return feature_arrays.withColumn("value", F.explode("value"))


def _with_features(
    deployments: DataFrame, category_stats: DataFrame, in_records: bool
) -> DataFrame:
    """Add ``features``. If ``in_records``, use leave-one-out encoding to avoid target leakage."""
    own_count, own_failure = ("1", "int(failed)") if in_records else ("0", "0")
    log_lift = F.expr(
        f"ln((failures - {own_failure} + {PRIOR_DEPLOYMENTS} * overall_rate)"
        f" / ((seen - {own_count} + {PRIOR_DEPLOYMENTS}) * overall_rate))"
    )
    stats_by_feature = {
        name: category_stats.where(F.col("trait") == name)
        for name in _CATEGORICAL_FEATURES
    }
    encoded = deployments
    for name, column in _SINGLE_VALUE_FEATURES.items():
        joined = skew_join(
            encoded, stats_by_feature[name].withColumnRenamed("value", column), [column]
        )
        encoded = joined.select(*encoded.columns, log_lift.alias(f"{name}_lift"))
    # Many deployments share the same item types, so explode and aggregate each distinct array once.
    type_set_key = ["item_types", "failed"] if in_records else ["item_types"]
    type_sets = deployments.select(*type_set_key).distinct()
    exploded_types = type_sets.selectExpr(
        "*", f"explode({_CATEGORICAL_FEATURES['item_type']}) AS value"
    )
    type_set_lifts = (
        skew_join(exploded_types, stats_by_feature["item_type"], ["value"], "inner")
        .groupBy(*type_set_key)
        .agg(F.sum(log_lift).alias("item_type_lift"))
    )
    lift_cols = [f"{name}_lift" for name in _CATEGORICAL_FEATURES]
    feature_cols = [
        null_to_zero(F.expr(expr).cast("double"))
        for expr in (*_NUMERIC_FEATURES, *lift_cols)
    ]
    return skew_join(encoded, type_set_lifts, type_set_key).select(
        *deployments.columns, array_to_vector(F.array(*feature_cols)).alias("features")
    )


def _count_outcomes(examples: DataFrame) -> DataFrame:
    return examples.agg(
        F.count("*").alias("examples"), F.count_if("failed").alias("failures")
    )


def _labelled(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", F.col("failed").cast("double"))


@dataclass(frozen=True, eq=False)
class FailureModel:
    """Per-category failure statistics and the logistic regression that uses them."""

    records: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def train(cls, examples: DataFrame, folder: Folder) -> FailureModel:
        """Fit on deployment features with a ``failed`` label and save to a new ``folder``.

        One all-zero example per class is added as a prior, so a model can be fitted even when
        the training set is empty or contains only one class.
        """
        total, failures = _count_outcomes(examples).first()
        category_stats = (
            _explode_categorical_features(examples)
            .groupBy("trait", "value")
            .agg(F.count("*").alias("seen"), F.count_if("failed").alias("failures"))
            .withColumn("overall_rate", F.lit((failures + 1) / (total + 2)))
        )
        category_stats.write.parquet((folder / "records").path)
        category_stats = folder.spark.read.parquet((folder / "records").path)
        train_df = _labelled(_with_features(examples, category_stats, in_records=True))
        zero_vector = array_to_vector(
            F.lit([0.0] * (len(_NUMERIC_FEATURES) + len(_CATEGORICAL_FEATURES)))
        )
        prior = folder.spark.range(0, 2, 1, 1).select(
            F.col("id").cast("double"), zero_vector
        )
        estimator = LogisticRegression(
            regParam=1 / (total + 2), standardization=False, tol=1e-4
        )
        regression = estimator.fit(
            materialize(train_df.select("label", "features").union(prior))
        )
        regression.save((folder / "regression").path)
        return cls(category_stats, regression)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> FailureModel:
        """Load the latest model saved to ``output_dir`` by :func:`predict_deployment_failure`."""
        output = Folder(spark, output_dir)
        folder = (
            output
            / spark.read.parquet((output / REPORT_NAME).path).first().model_folder
        )
        regression = LogisticRegressionModel.load((folder / "regression").path)
        return cls(spark.read.parquet((folder / "records").path), regression)

    def score(self, deployments: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to the feature rows of finished or unfinished deployments."""
        features_df = _with_features(deployments, self.records, in_records=False)
        probability = vector_to_array(F.col("probability"))[1].alias(
            "failure_probability"
        )
        return self.regression.transform(features_df).select(
            *deployments.columns, probability
        )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with outcome counts and ROC AUC, which is null unless both classes occur."""
    counts = _count_outcomes(predictions)
    total, failures = counts.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    auc = evaluator.evaluate(_labelled(predictions)) if 0 < failures < total else None
    logger.info("Area under the ROC curve on %d held-out deployments: %s", total, auc)
    return counts.withColumn("area_under_roc", F.lit(auc).cast("double"))


def predict_deployment_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime | None = None,
) -> DataFrame:
    """Train a failure model on earlier finished deployments and score the later ones.

    ``failure_model_report`` records the saved model's location and its holdout metrics.
    """
    output = resolve_output_folder(spark, output_dir)
    audit = audit_all_scans(spark, data_dir)
    finished = audit.deployment_log.where(
        F.col("operation_status").isin(SUCCEEDED, FAILED) & F.isnotnull("created_at")
    )
    features_df = build_deployment_features(
        finished, audit.landing["operation_details"], audit.scans
    )
    examples = materialize(
        features_df.withColumn("failed", F.col("operation_status") == FAILED)
    )
    default_cutoff = examples.agg(
        F.approx_percentile("created_at", TRAIN_FRACTION)
    ).scalar()
    is_train = F.col("created_at") < (
        as_utc(train_before) if train_before else default_cutoff
    )
    holdout = examples.where(~is_train)
    output_cols = ("triplet_name", "operation_id", "failed")

    model_folder = f"failure_models/{uuid.uuid4().hex}"
    model = FailureModel.train(examples.where(is_train), output / model_folder)
    predictions = materialize(
        model.score(holdout).select(*output_cols, "failure_probability")
    )
    report = _evaluate_predictions(predictions).withColumn(
        "model_folder", F.lit(model_folder)
    )
    StoredTable(output / REPORT_NAME).replace(report)
    return predictions
