"""Release control checks and delivery metrics computed from the persistent logs.

Inputs are read more than once, so callers should pass stored or materialized logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.algorithms.ordering import AsOfEvents, as_of_join
from stagewarden.functions.measures import is_true, percent
from stagewarden.functions.times import hours_between, utc_week_start
from stagewarden.operators.directories import MEMBERS, build_user_directory
from stagewarden.operators.responses import is_successful_response
from stagewarden.vocabulary import (
    DOWNSTREAM_STAGES,
    FAILED,
    PROD,
    SCAN_ITEM_KEY,
    SUCCEEDED,
    TEST,
    TRIPLET_ITEM_KEY,
)

PROMOTION_KEY = ("triplet_name", "operation_id", "name_key")


def filter_promotions_to_stages(history: DataFrame, *stages: str) -> DataFrame:
    """Return promotions whose target stage is one of ``stages``."""
    return history.where(F.col("target_stage").isin(*stages))


def _get_promotion_events(
    history: DataFrame, stage: str, strict: bool = False
) -> AsOfEvents:
    promotions = filter_promotions_to_stages(history, stage).select(
        *TRIPLET_ITEM_KEY, "completed_at"
    )
    return AsOfEvents(promotions, "completed_at", strict)


def dirty_at_promotion(
    history: DataFrame, scans: DataFrame, git_status: DataFrame
) -> DataFrame:
    """Flag whether each item promoted to Test or Prod was uncommitted in the preceding scan."""
    promotions = as_of_join(
        filter_promotions_to_stages(history, *DOWNSTREAM_STAGES),
        ["triplet_name"],
        "completed_at",
        witness=AsOfEvents(scans.select("triplet_name", "as_of", "scan_id"), "as_of"),
    ).select(*history.columns, "witness.*")
    uncommitted_items = (
        git_status.where("is_uncommitted")
        .select(*SCAN_ITEM_KEY, "is_uncommitted")
        .distinct()
    )
    return skew_join(promotions, uncommitted_items, SCAN_ITEM_KEY).select(
        *PROMOTION_KEY,
        "target_stage",
        "completed_at",
        "scan_id",
        hours_between("as_of", "completed_at").alias("evidence_age_hours"),
        F.when(F.isnotnull("scan_id"), is_true("is_uncommitted")).alias("was_dirty"),
    )


def prod_without_test(history: DataFrame) -> DataFrame:
    """Find Prod promotions with no Test promotion of the item since its previous Prod promotion."""
    promotions = as_of_join(
        filter_promotions_to_stages(history, PROD),
        TRIPLET_ITEM_KEY,
        "completed_at",
        test=_get_promotion_events(history, TEST),
        prod=_get_promotion_events(history, PROD, strict=True),
    )
    last_test_at = F.col("test.completed_at")
    previous_prod_at = F.col("prod.completed_at")
    reason = F.when(last_test_at.isNull(), "never_tested").when(
        last_test_at <= previous_prod_at, "not_retested"
    )
    return promotions.select(
        *PROMOTION_KEY,
        "completed_at",
        "triggered_by",
        last_test_at.alias("last_test_at"),
        previous_prod_at.alias("previous_prod_at"),
        reason.alias("reason"),
    ).where("reason IS NOT NULL")


def self_promoted_changes(history: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Find Prod promotions triggered by an author of the item's latest preceding commit."""
    promotions = as_of_join(
        filter_promotions_to_stages(history, PROD).where("triggered_by IS NOT NULL"),
        TRIPLET_ITEM_KEY,
        "completed_at",
        latest=AsOfEvents(
            commit_log.select(*TRIPLET_ITEM_KEY, "committed_at"), "committed_at"
        ),
    ).select(
        *history.columns, "latest.committed_at", F.lower("triggered_by").alias("person")
    )
    commit_authors = commit_log.groupBy(
        "committed_at", *TRIPLET_ITEM_KEY, F.lower("committed_by").alias("person")
    ).agg(F.min("commit_id").alias("commit_id"))
    self_promoted = skew_join(
        promotions,
        commit_authors,
        [*TRIPLET_ITEM_KEY, "committed_at", "person"],
        "inner",
    )
    return self_promoted.select(
        *PROMOTION_KEY, "triggered_by", "completed_at", "commit_id", "committed_at"
    )


def commit_to_prod_lead_time(commit_log: DataFrame, history: DataFrame) -> DataFrame:
    """Compute lead time from each timestamped commit to its item's next Test and Prod promotions."""
    commits = as_of_join(
        commit_log.where("committed_at IS NOT NULL"),
        TRIPLET_ITEM_KEY,
        "committed_at",
        forward=True,
        test=_get_promotion_events(history, TEST),
        prod=_get_promotion_events(history, PROD),
    )
    return commits.select(
        "triplet_name",
        "commit_id",
        "name_key",
        "committed_at",
        F.col("test.completed_at").alias("reached_test_at"),
        F.col("prod.completed_at").alias("reached_prod_at"),
        hours_between("committed_at", "test.completed_at").alias("hours_to_test"),
        hours_between("committed_at", "prod.completed_at").alias("hours_to_prod"),
    )


def deployment_reliability(deployment_log: DataFrame) -> DataFrame:
    """Compute deployment count, failure rate and recovery time per triplet, target stage and week."""
    target_key = ["triplet_name", "target_stage"]
    deployments = deployment_log.where("created_at IS NOT NULL")
    succeeded, failed = (
        F.col("operation_status") == status for status in (SUCCEEDED, FAILED)
    )
    successes = deployments.where(succeeded).select(*target_key, "created_at")
    operations = as_of_join(
        deployments,
        target_key,
        "created_at",
        forward=True,
        fix=AsOfEvents(successes, "created_at", strict=True),
    )
    recovery_hours = F.when(failed, hours_between("created_at", "fix.created_at"))
    return operations.groupBy(
        *target_key, utc_week_start("created_at").alias("week_start")
    ).agg(
        F.count("*").alias("operations"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        percent(F.count_if(failed), F.count_if(succeeded | failed)).alias(
            "failure_rate_pct"
        ),
        F.count(recovery_hours).alias("recovered"),
        F.avg(recovery_hours).alias("mean_recovery_hours"),
    )


def find_unlisted_deployers(
    operations: DataFrame, stages: DataFrame, role_pages: DataFrame
) -> DataFrame:
    """Find users who deployed to Test or Prod without being a member of that workspace.

    Workspaces with an incomplete member list are skipped, since membership cannot be ruled out.
    """
    targets = stages.where(F.col("stage_name").isin(*DOWNSTREAM_STAGES)).selectExpr(
        "scan_id", "stage_id AS target_stage_id", "stage_name AS stage"
    )
    complete_member_lists = (
        role_pages.groupBy("scan_id", "stage")
        .agg(F.bool_and(is_successful_response()).alias("whole"))
        .where("whole")
    )
    verifiable_targets = skew_join(
        targets, complete_member_lists, ["scan_id", "stage"], "left_semi"
    )
    attributed_operations = operations.dropna(subset=["operation_id", "performer_id"])
    deployers = (
        skew_join(
            attributed_operations,
            verifiable_targets,
            ["scan_id", "target_stage_id"],
            "inner",
        )
        .groupBy(
            "scan_id", "triplet_name", "stage", F.col("performer_id").alias("user_id")
        )
        .agg(
            F.count_distinct("operation_id").alias("operations"),
            F.max("created_at").alias("last_started_at"),
        )
    )
    member_key = ["scan_id", "stage", "user_id"]
    members = MEMBERS.entries(role_pages, distinct=False).select(*member_key).distinct()
    return (
        deployers.join(members, member_key, "left_anti")
        .join(build_user_directory(role_pages), ["scan_id", "user_id"], "left")
        .selectExpr(
            "triplet_name",
            "stage AS target_stage",
            "user_id AS performer_id",
            "user_name",
            "operations",
            "last_started_at",
        )
    )
