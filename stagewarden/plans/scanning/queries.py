"""Queries for each audit step, from landed responses to findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewarden.algorithms.joins import KEY_HASH
from stagewarden.operators import (
    commits,
    deployments,
    directories,
    profiling,
    response_fields,
    rules,
)
from stagewarden.operators.items import GIT_WORKING_COLUMNS
from stagewarden.plans.audit import (
    DEFAULT_POLICY,
    Policy,
    audit_all_scans,
    audit_current_scans,
    audit_usable_scans,
)
from stagewarden.sources import raw
from stagewarden.sources.landing import Landing, read_table
from stagewarden.storage.scratch import materialize


def load_git_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Dev items of every scan, classified by Git status."""
    return audit_all_scans(spark, data_dir).git_status.drop(*GIT_WORKING_COLUMNS)


def load_downstream_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Test and Prod items of every scan from all pages of the item lists."""
    return audit_all_scans(spark, data_dir).downstream_items


def load_deployment_steps(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load the items deployed in each scan's lookback window, with user and stage names resolved."""
    return audit_all_scans(spark, data_dir, policy).steps.drop("scan_timestamp")


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user id to a readable name, per scan."""
    return directories.build_user_directory(Landing.at(spark, data_dir)["role_pages"])


def stage_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each deployment stage id to its name and position, per scan."""
    return directories.build_stage_directory(Landing.at(spark, data_dir)["stage_lists"])


def commit_item_changes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every path changed in each scan's lookback window, attributed to an item."""
    return audit_all_scans(spark, data_dir, policy).item_changes.drop("scan_timestamp")


def last_commit_per_item(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest commit that changed each item, per scan."""
    return audit_all_scans(spark, data_dir, policy).last_commits.drop(KEY_HASH)


def recent_commits(
    spark: SparkSession,
    data_dir: str,
    limit: int = commits.RECENT_COMMITS_LIMIT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the latest commits in each scan's lookback window, ranked by recency."""
    audit = audit_all_scans(spark, data_dir, policy)
    return commits.recent_commits(audit.commits_in_window, limit)


def last_promotion(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest successful promotion of each item to any stage, per scan."""
    return audit_all_scans(spark, data_dir, policy).last_promotions.drop(
        KEY_HASH, "reached"
    )


def last_promotion_by_stage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest successful promotion of each item to each stage, per scan."""
    audit = audit_all_scans(spark, data_dir, policy)
    return deployments.last_promotion_by_stage(audit.successful_steps)


def deployment_stats(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count each scan's deployments, and how many of their rows are missing an item name."""
    audit = audit_all_scans(spark, data_dir, policy)
    return deployments.compute_deployment_stats(audit.steps, audit.scans)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct timestamp string in the deployment and commit logs to UTC, if parseable."""
    landing = Landing.at(spark, data_dir)
    return profiling.normalize_timestamps(
        landing["operation_pages"], landing["commit_pages"]
    )


def response_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields of each kind of raw response to detect schema drift."""
    responses = read_table(spark, data_dir, "raw_responses").dropDuplicates(
        ["response_id"]
    )
    parsed = raw.parse_responses(responses).select("kind", "body", "verdict")
    accepted = materialize(parsed).where(f"verdict = '{raw.ACCEPTED}'")
    return response_fields.profile_response_fields(accepted)


def dev_item_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check the Dev items of every scan against rules v1 to v3."""
    return audit_all_scans(spark, data_dir, policy).scan_by_scan(
        lambda audit: rules.dev_item_flags(
            audit.git_status, audit.last_promotions, audit.last_commits
        )
    )


def unverified_downstream(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find each scan's Test and Prod items with no recent deployment to their stage (rule v4)."""
    return audit_all_scans(spark, data_dir, policy).unverified


def detect_violations(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the findings of every usable scan: each item with its rule flags and severity."""
    return audit_usable_scans(spark, data_dir, policy).findings


def list_violations(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the violating items in each triplet's current scan, with a note explaining rule v4."""
    audit = audit_current_scans(spark, data_dir, policy)
    return rules.list_violations(audit.findings)
