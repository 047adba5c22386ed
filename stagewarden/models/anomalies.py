"""Detects deployments that deviate from their triplet's baseline behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import NUM_SALT_BUCKETS, skew_join, salt_bucket
from stagewarden.algorithms.ordering import with_running_aggregates
from stagewarden.functions.snippets import alias_expressions
from stagewarden.functions.text import empty_to_null
from stagewarden.models.features import DEPLOYMENT_KEY, build_deployment_features
from stagewarden.plans.audit import audit_all_scans
from stagewarden.storage.scratch import materialize

# Additive smoothing for value counts, so that an unseen value has a small, non-zero probability.
SMOOTHING = 0.5
# Minimum surprisal for a feature to be reported as a reason: four times rarer than a typical value.
SURPRISAL_THRESHOLD_BITS = 2.0
_SLICES_PER_SCORE = 32

# The features of the baseline, each null when unknown: the deployer, the four-hour bucket of the
# day, a weekend flag, and the item count bucketed by powers of four.
CATEGORICAL_FEATURES = {
    "deployer": "performer_id",
    "hour": "string(start_hour DIV 4)",
    "day": "string(on_weekend)",
    "size": "string(floor(log2(steps + 1) / 2))",
}


def compute_surprisal(deployments: DataFrame) -> DataFrame:
    """Compute each deployment's surprisal per feature, in bits above its triplet's baseline.

    A deployment is compared with the *other* deployments of its triplet (leave-one-out), relative
    to the triplet's own variability: a new deployer is anomalous if one bot runs every deployment,
    but not if everybody deploys once. ``deployments`` is read several times.
    """
    observed = (
        deployments.select(*DEPLOYMENT_KEY, *alias_expressions(**CATEGORICAL_FEATURES))
        .unpivot(DEPLOYMENT_KEY, list(CATEGORICAL_FEATURES), "trait", "value")
        .where("value IS NOT NULL")
    )
    feature_keys = ["triplet_name", "trait"]
    value_keys = ["triplet_name", "trait", "value"]
    log_count = F.log2(F.col("seen") - 1 + SMOOTHING)
    counts = observed.groupBy(*value_keys).agg(F.count("*").alias("seen"))
    baseline = counts.groupBy(*feature_keys).agg(
        (F.sum(F.col("seen") * log_count) / F.sum("seen")).alias("usual")
    )
    # Round so that floating-point summation order cannot change the ranking.
    excess_bits = F.round(F.greatest(F.col("usual") - log_count, F.lit(0.0)), 3)
    surprisal = skew_join(counts, baseline, feature_keys).select(
        *value_keys, excess_bits.alias("bits")
    )
    aggregates = [
        F.max(F.when(F.col("trait") == feature, F.col("bits")).otherwise(0.0)).alias(
            f"{feature}_bits"
        )
        for feature in CATEGORICAL_FEATURES
    ]
    return (
        skew_join(observed, surprisal, value_keys)
        .groupBy(*DEPLOYMENT_KEY)
        .agg(*aggregates)
    )


def rank_by_anomaly_score(deployments: DataFrame) -> DataFrame:
    """Return each deployment's ``score``, its ``rank`` in its triplet, and any anomalous features."""
    surprisal_columns = {feature: f"{feature}_bits" for feature in CATEGORICAL_FEATURES}
    reasons = [
        F.when(F.col(column) >= SURPRISAL_THRESHOLD_BITS, feature)
        for feature, column in surprisal_columns.items()
    ]
    score = F.round(sum(map(F.col, surprisal_columns.values())), 3)
    # Many deployments share a score, so a hash salt breaks ties and spreads them across slices.
    sort_key = (
        salt_bucket("operation_id")
        - F.round(score * 1000).cast("long") * NUM_SALT_BUCKETS
    )
    scored = (
        deployments.join(compute_surprisal(deployments), DEPLOYMENT_KEY, "left")
        .fillna(0.0, list(surprisal_columns.values()))
        .select(
            "triplet_name",
            F.lit(1).alias("rank"),
            "operation_id",
            "created_at",
            "target_stage",
            "performer_id",
            "steps",
            *surprisal_columns.values(),
            score.alias("score"),
            empty_to_null(F.concat_ws(", ", *reasons)).alias("reasons"),
            sort_key.alias("place"),
        )
    )
    ranked = with_running_aggregates(
        materialize(scored),
        ["triplet_name"],
        "place",
        {"rank": F.sum},
        then_by=["operation_id"],
        slice_width=NUM_SALT_BUCKETS // _SLICES_PER_SCORE,
    )
    return ranked.drop("place")


def unusual_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deployments for audit by how far they deviate from their triplet's baseline."""
    audit = audit_all_scans(spark, data_dir)
    features = build_deployment_features(
        audit.deployment_log, audit.landing["operation_details"], audit.scans
    )
    return rank_by_anomaly_score(materialize(features))
