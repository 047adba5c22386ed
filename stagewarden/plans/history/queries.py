"""Cross-scan queries: trends, release controls and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewarden.functions.grading import drift_hours
from stagewarden.operators import controls, lineage, profiling, rules, trends
from stagewarden.operators.commits import compute_message_compliance
from stagewarden.operators.scans import compute_scan_verdicts, filter_usable_scans
from stagewarden.plans.audit import (
    DEFAULT_POLICY,
    Audit,
    Policy,
    audit_all_scans,
    audit_usable_scans,
)
from stagewarden.sources.landing import Landing
from stagewarden.storage.scratch import materialize, materialize_all
from stagewarden.vocabulary import DOWNSTREAM_STAGES, PROD, TRIPLET_ITEM_KEY


def _select_promotions(
    audit: Audit, stages: tuple[str, ...], *columns: str
) -> DataFrame:
    """Select promotions to ``stages`` with only the additional columns that a query needs."""
    promotions = controls.filter_promotions_to_stages(audit.promotion_log, *stages)
    return promotions.select(
        *TRIPLET_ITEM_KEY, "target_stage", "completed_at", *columns
    )


def _select_commits(audit: Audit, *columns: str) -> DataFrame:
    value_columns = ("committed_at", *columns)
    return audit.commit_log_of(value_columns).select(
        *TRIPLET_ITEM_KEY, "commit_id", *value_columns
    )


def promotion_history(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every successful item promotion across all scans, beyond a single scan's window."""
    return audit_all_scans(spark, data_dir, policy).promotion_log.drop(
        "last_seen_at", "scan_id"
    )


def downstream_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when Test and Prod items were added, changed name or type, and were removed."""
    audit = audit_usable_scans(spark, data_dir).with_copies
    scan_sequence = trends.build_scan_sequence(audit.scans)
    return trends.downstream_item_versions(audit.downstream_items, scan_sequence)


def finding_transitions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect findings that were opened, resolved, escalated or de-escalated between consecutive scans."""
    audit = audit_usable_scans(spark, data_dir, policy)
    scan_sequence = materialize(trends.build_scan_sequence(audit.scans))
    return trends.finding_transitions(audit.findings, scan_sequence)


def violation_episodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute how long each item stayed in violation, and whether the violation recurred."""
    audit = audit_usable_scans(spark, data_dir, policy)
    return trends.violation_episodes(
        audit.findings, trends.build_scan_sequence(audit.scans)
    )


def dirty_at_promotion(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check whether each item was uncommitted at promotion time, rather than only at scan time."""
    usable_audit = audit_usable_scans(spark, data_dir, policy)
    full_audit = Audit.of_all_scans(usable_audit.landing, policy)
    promotions = _select_promotions(full_audit, DOWNSTREAM_STAGES, "operation_id")
    return controls.dirty_at_promotion(
        materialize(promotions), usable_audit.scans, usable_audit.git_status
    )


def prod_without_test(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find Prod promotions not preceded by a fresh Test promotion of the same item."""
    audit = audit_all_scans(spark, data_dir, policy)
    promotions = _select_promotions(
        audit, DOWNSTREAM_STAGES, "operation_id", "triggered_by"
    )
    return controls.prod_without_test(materialize(promotions))


def self_promoted_changes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find Prod promotions made by the author of the item's latest commit (separation of duties)."""
    audit = audit_all_scans(spark, data_dir, policy)
    promotions, commits = materialize_all(
        _select_promotions(audit, (PROD,), "operation_id", "triggered_by"),
        _select_commits(audit, "committed_by"),
    )
    return controls.self_promoted_changes(promotions, commits)


def commit_to_prod_lead_time(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the lead time from each committed change to its Test and Prod promotions."""
    audit = audit_all_scans(spark, data_dir, policy)
    commits, promotions = materialize_all(
        _select_commits(audit), _select_promotions(audit, DOWNSTREAM_STAGES)
    )
    return controls.commit_to_prod_lead_time(commits, promotions)


def deployment_reliability(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute weekly deployment frequency, failure rate and recovery time per triplet and stage."""
    deployment_log = audit_all_scans(spark, data_dir, policy).deployment_log
    outcomes = deployment_log.select(
        "triplet_name", "target_stage", "operation_status", "created_at"
    )
    return controls.deployment_reliability(materialize(outcomes))


def commit_message_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commit messages that start with a ticket id, per triplet and author."""
    return compute_message_compliance(Landing.at(spark, data_dir)["commit_pages"])


def item_rename_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the historical names of each item, following renames transitively."""
    audit = audit_all_scans(spark, data_dir).with_copies
    return lineage.item_rename_groups(audit.git_status, audit.downstream_items)


def release_bundles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group items deployed to Prod together, directly or transitively, to show rollback scope."""
    return lineage.release_bundles(promotion_history(spark, data_dir, policy))


def promotion_chains(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trace the lineage of each Prod promotion back to its origin, stage by stage."""
    promotions = promotion_history(spark, data_dir, policy).drop("triggered_by")
    return lineage.promotion_chains(materialize(promotions))


def approx_active_items(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct items and authors with commit activity, per day and over seven days."""
    audit = audit_all_scans(spark, data_dir, policy).with_copies
    return profiling.estimate_active_items(audit.item_changes)


def approx_drift_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate quantiles of the hours between last commit and last edit, by item type."""
    audit = audit_usable_scans(spark, data_dir, policy)
    items = rules.attach_last_commit(audit.git_status, audit.last_commits)
    return profiling.estimate_drift_quantiles(
        items.withColumn("drift_hours", drift_hours())
    )
