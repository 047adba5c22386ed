"""Diagnostics that explain, qualify or supplement the findings of each triplet's current scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stagewarden.operators import (
    completeness,
    controls,
    diagnostics,
    reconciliation,
    scans,
)
from stagewarden.operators.history import get_last_deployments
from stagewarden.operators.trends import number_scans
from stagewarden.plans.audit import DEFAULT_POLICY, Policy, audit_current_scans
from stagewarden.sources.compliance import read_compliance_tables
from stagewarden.sources.landing import Landing
from stagewarden.storage.scratch import materialize
from stagewarden.vocabulary import DOWNSTREAM_STAGES, LOOKBACK_DAYS, SCAN_ITEM_KEY


def scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify triplets whose audit has silently gone stale, for example due to an expired token."""
    landing = Landing.at(spark, data_dir)
    return scans.scan_coverage(materialize(scans.compute_scan_verdicts(landing)))


def find_incomplete_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists with silently dropped pages or entries, which cause false or missed findings.

    Pages are not numbered, so a missing page leaves no sequence gap. It is inferred from ids that
    appear in both an earlier and a later scan, and ids whose details the same scan fetched. A list
    is flagged if it lacks more of these ids than its entries without an id can account for.
    """
    landing = Landing.at(spark, data_dir)
    verdicts = scans.compute_scan_verdicts(landing).select(
        *scans.SCAN_COLUMNS, "verdict"
    )
    numbered_scans = materialize(number_scans(verdicts))
    id_occurrences = completeness.count_id_occurrences(landing, numbered_scans)
    return completeness.check_list_completeness(id_occurrences, numbered_scans)


def dev_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Dev workspaces that did not sync after a merge, and how long they have been behind Git.

    Only usable scans count. A scan missing either hash ends a streak of lagging scans.
    """
    landing = Landing.at(spark, data_dir)
    usable_scans = scans.filter_usable_scans(scans.compute_scan_verdicts(landing))
    head_states = materialize(
        completeness.get_head_states(landing["git_status_pages"], usable_scans)
    )
    return completeness.compute_sync_lag(head_states)


def edited_after_deployment(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find Test and Prod items edited in place after their last deployment, which rule v4 misses."""
    audit = audit_current_scans(spark, data_dir, policy)
    return diagnostics.find_edited_after_deployment(
        audit.downstream_items, audit.successful_steps
    )


def unverified_causes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each rule v4 finding as a real bypass, a misconfiguration or an old deployment."""
    audit = audit_current_scans(spark, data_dir, policy)
    audit = audit.with_stored_steps(materialize(audit.steps))
    last_deployments = get_last_deployments(
        audit.arrivals_of(audit.with_copies.unverified), audit.scans
    )
    return diagnostics.classify_unverified_causes(
        audit.downstream_items, audit.steps, audit.stages, last_deployments
    )


def lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = (7, 14, 21, LOOKBACK_DAYS),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the Test and Prod items that rule v4 would flag under each lookback window."""
    audit = audit_current_scans(
        spark, data_dir, Policy(max(windows), policy.stage_aliases)
    )
    return diagnostics.compute_lookback_sensitivity(
        audit.downstream_items, audit.successful_steps, windows
    )


def expiring_verifications(
    spark: SparkSession,
    data_dir: str,
    warning_days: int = 7,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find items that rule v4 will soon flag only because their last deployment ages out."""
    audit = audit_current_scans(spark, data_dir, policy).with_copies
    return diagnostics.find_expiring_verifications(
        audit.downstream_items,
        audit.successful_steps,
        policy.lookback_days,
        warning_days,
    )


def failed_step_promotions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find items that pass rule v4 even though all of their deployment steps failed."""
    audit = audit_current_scans(spark, data_dir, policy)
    return diagnostics.find_failed_step_promotions(
        audit.downstream_items, audit.successful_steps
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct items that share a name key, which incorrectly merges their history."""
    audit = audit_current_scans(spark, data_dir).with_copies
    return diagnostics.find_name_collisions(audit.git_status, audit.downstream_items)


def similar_name_matches(
    spark: SparkSession,
    data_dir: str,
    max_distance: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fuzzy-match unverified items to deployed items to find possible renames or typos."""
    audit = audit_current_scans(spark, data_dir, policy).with_copies
    deployed_items = controls.filter_promotions_to_stages(
        audit.successful_steps, *DOWNSTREAM_STAGES
    ).selectExpr(*SCAN_ITEM_KEY, "triplet_name", "target_stage AS stage")
    return diagnostics.similar_name_matches(
        audit.downstream_items, materialize(deployed_items.distinct()), max_distance
    )


def unlisted_deployers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find users who deployed to a workspace in which they have no role."""
    audit = audit_current_scans(spark, data_dir, policy).with_copies
    return controls.find_unlisted_deployers(
        audit.operations, audit.stages, audit.responses["role_pages"]
    )


def reconcile_scan_with_dashboard(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find Test and Prod objects with mismatches between the scans and the dashboard files."""
    audit = audit_current_scans(spark, data_dir, policy).with_copies
    return reconciliation.reconcile_scan_with_dashboard(
        audit.scans,
        audit.downstream_items,
        audit.successful_steps,
        *read_compliance_tables(spark, data_dir),
    )
