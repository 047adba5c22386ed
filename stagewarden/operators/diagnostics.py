"""Diagnostics for false positives and false negatives of rule v4.

The rule only checks whether an item name was deployed recently. These reports examine the
deployments behind that result. Inputs must contain one scan per triplet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.similarity import edit_distance_join
from stagewarden.functions.grading import stage_severity
from stagewarden.functions.measures import is_true
from stagewarden.functions.snippets import (
    alias_expressions,
    get_stage_field,
    stage_struct_sql,
)
from stagewarden.functions.text import empty_to_null, normalize_item_type
from stagewarden.functions.times import DAY, hours_between, plus_days
from stagewarden.vocabulary import DEV, FAILED, SCAN_ITEM_KEY, SUCCEEDED

STAGE_ITEM_KEY = [*SCAN_ITEM_KEY, "stage"]
_REPORT_KEY = ("triplet_name", "stage", "name_key")


def _count_items_per_stage_and_name(downstream_items: DataFrame) -> DataFrame:
    """Count items per scan, stage and name as ``item_rows``."""
    return downstream_items.groupBy(
        *STAGE_ITEM_KEY, "triplet_name", "scan_timestamp"
    ).agg(F.count("*").alias("item_rows"))


def _summarize_successful_deployments(successful_steps: DataFrame) -> DataFrame:
    """Aggregate the steps of successful deployments per scan, name and target stage."""
    return successful_steps.groupBy(
        *SCAN_ITEM_KEY, F.col("target_stage").alias("stage")
    ).agg(
        F.count("*").alias("steps"),
        F.bool_and(F.col("item_deploy_status").eqNullSafe(FAILED)).alias("all_failed"),
        F.bool_or(F.isnull("created_at")).alias("never_ages_out"),
        F.max("created_at").alias("last_started_at"),
        F.max("completed_at").alias("last_completed_at"),
    )


def find_edited_after_deployment(
    downstream_items: DataFrame, successful_steps: DataFrame
) -> DataFrame:
    """Find items that pass rule v4 but were edited in place after their last deployment."""
    deployment_summary = _summarize_successful_deployments(
        successful_steps
    ).withColumnRenamed("last_completed_at", "last_deployed_at")
    return (
        skew_join(downstream_items, deployment_summary, STAGE_ITEM_KEY, "inner")
        .where("item_modified_at > last_deployed_at")
        .select(
            "response_id",
            "entry_pos",
            "triplet_name",
            "stage",
            "item_display_name",
            "item_modified_by",
            "item_modified_at",
            "last_deployed_at",
            hours_between("last_deployed_at", "item_modified_at").alias("hours_after"),
        )
    )


def find_failed_step_promotions(
    downstream_items: DataFrame, successful_steps: DataFrame
) -> DataFrame:
    """Find names that pass rule v4 even though all of their deployment steps failed."""
    return (
        _count_items_per_stage_and_name(downstream_items)
        .join(
            _summarize_successful_deployments(successful_steps).where("all_failed"),
            STAGE_ITEM_KEY,
        )
        .selectExpr(
            *_REPORT_KEY,
            "steps AS failed_steps",
            "last_completed_at AS last_attempt_at",
        )
    )


def find_expiring_verifications(
    downstream_items: DataFrame,
    successful_steps: DataFrame,
    lookback_days: int,
    warning_days: int,
) -> DataFrame:
    """Find names whose last deployment leaves the lookback window within ``warning_days``."""
    return (
        _count_items_per_stage_and_name(downstream_items)
        .join(
            _summarize_successful_deployments(successful_steps).where(
                "NOT never_ages_out"
            ),
            STAGE_ITEM_KEY,
        )
        .withColumn("expires_at", plus_days("last_started_at", lookback_days))
        .where(F.col("expires_at") < plus_days("scan_timestamp", warning_days))
        .select(
            *_REPORT_KEY,
            "expires_at",
            hours_between("scan_timestamp", "expires_at").alias("hours_left"),
            stage_severity("stage").alias("coming_severity"),
        )
    )


def compute_lookback_sensitivity(
    downstream_items: DataFrame,
    successful_steps: DataFrame,
    lookback_windows: Sequence[int],
) -> DataFrame:
    """Count the items rule v4 would flag per triplet, stage and lookback window (in days).

    ``successful_steps`` must cover the longest window.
    """
    age_micros = F.unix_micros("scan_timestamp") - F.unix_micros("last_started_at")
    is_verified = is_true(
        F.col("never_ages_out") | (age_micros <= F.col("lookback_days") * DAY)
    )
    return (
        _count_items_per_stage_and_name(downstream_items)
        .join(
            _summarize_successful_deployments(successful_steps), STAGE_ITEM_KEY, "left"
        )
        .withColumn("lookback_days", F.explode(F.lit(sorted(set(lookback_windows)))))
        .groupBy("triplet_name", "stage", "lookback_days")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum(F.when(is_verified, 0).otherwise(F.col("item_rows"))).alias(
                "unverified_rows"
            ),
        )
    )


def classify_unverified_causes(
    downstream_items: DataFrame,
    steps: DataFrame,
    stages: DataFrame,
    last_deployments: DataFrame,
) -> DataFrame:
    """Assign the most specific applicable ``cause`` to each name that violates rule v4 in a stage."""
    succeeded_sql = f"operation_status = '{SUCCEEDED}'"
    outcome_aggregations = alias_expressions(
        attempted=stage_struct_sql("bool_or(target_stage = '{stage}')"),
        reached=stage_struct_sql(
            "bool_or(target_stage = '{stage}' AND " + succeeded_sql + ")"
        ),
        promoted=f"bool_or({succeeded_sql})",
    )
    attempts = (
        steps.where("name_key != ''").groupBy(*SCAN_ITEM_KEY).agg(*outcome_aggregations)
    )
    has_stage = stage_struct_sql("bool_or(stage_name = '{stage}')")
    defined_stages = stages.groupBy("scan_id").agg(
        *alias_expressions(defined=has_stage)
    )
    cause = (
        F.when(F.col("name_key") == "", "no_name")
        .when(~is_true(get_stage_field("defined")), "stage_not_defined")
        .when(get_stage_field("attempted"), "not_succeeded")
        .when(get_stage_field("deployed_at").isNotNull(), "deployed_earlier")
        .when(F.col("promoted"), "other_stage_only")
        .otherwise("no_record")
    )
    unverified_names = (
        _count_items_per_stage_and_name(downstream_items)
        .join(attempts, list(SCAN_ITEM_KEY), "left")
        .where(~is_true(get_stage_field("reached")))
        .join(last_deployments, list(SCAN_ITEM_KEY), "left")
    )
    return skew_join(unverified_names, defined_stages, ["scan_id"]).select(
        *_REPORT_KEY, "item_rows", cause.alias("cause")
    )


def similar_name_matches(
    downstream_items: DataFrame, deployed_names: DataFrame, max_distance: int
) -> DataFrame:
    """Fuzzy-match each unverified name to the names deployed to its stage, by edit distance.

    ``deployed_names`` has one row per scan, name and target ``stage``, and is read twice.
    """
    unverified_names = _count_items_per_stage_and_name(
        downstream_items.where("name_key != ''")
    ).join(deployed_names, STAGE_ITEM_KEY, "left_anti")
    matches = edit_distance_join(
        unverified_names.withColumnRenamed("name_key", "text"),
        deployed_names.withColumnRenamed("name_key", "text"),
        ["triplet_name", "stage"],
        max_distance,
    )
    return matches.withColumnsRenamed(
        {"left_text": "name_key", "right_text": "deployed_key"}
    )


def find_name_collisions(
    git_status: DataFrame, downstream_items: DataFrame
) -> DataFrame:
    """Find names used by multiple items in one workspace. Such items also share their history."""
    items = (
        union_by_name([git_status.withColumn("stage", F.lit(DEV)), downstream_items])
        .where("name_key != ''")
        .withColumn("item_type", empty_to_null(normalize_item_type("item_type")))
    )
    return (
        items.groupBy(*_REPORT_KEY)
        .agg(
            F.count_distinct("item_id").alias("item_ids"),
            F.count_distinct("item_type").alias("item_types"),
            F.count_distinct("item_display_name").alias("spellings"),
        )
        .where("item_ids > 1")
    )
