"""Column expressions for Git sync states, Dev item audit rules, and severity scoring.

The rules expect the standard column names of the findings schema.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewarden.functions.measures import is_true
from stagewarden.functions.times import hours_between
from stagewarden.vocabulary import (
    COMMITTED,
    CONFLICT,
    CRITICAL,
    HIGH,
    LOW,
    MEDIUM,
    NONE,
    NOT_IN_WORKSPACE,
    PROD,
    SEVERITIES,
    UNCOMMITTED,
)

# Conflict type values the Git service returns when there is no conflict.
NO_CONFLICT = ("", "None")

# Points each violated rule adds to an item's score, and the minimum score for each severity.
RULE_POINTS = {
    "v1_uncommitted_in_dev": 1,
    "v2_promoted_while_dirty": 2,
    "v3_modified_after_commit": 1,
    "v4_direct_edit_test": 2,
}
SEVERITY_FROM_POINTS = {HIGH: 4, MEDIUM: 2, LOW: 1}


@cache
def classify_sync_state(
    workspace_change: str, remote_change: str, conflict_type: str
) -> Column:
    """Classify an item's Git sync state by which side changed and any reported conflict."""
    has_workspace_change = F.col(workspace_change) != ""
    has_remote_change = F.col(remote_change) != ""
    has_reported_conflict = ~F.col(conflict_type).isin(*NO_CONFLICT)
    return (
        F.when(
            has_reported_conflict | (has_workspace_change & has_remote_change), CONFLICT
        )
        .when(has_workspace_change, UNCOMMITTED)
        .when(has_remote_change, NOT_IN_WORKSPACE)
        .otherwise(COMMITTED)
    )


@cache
def flag_uncommitted() -> Column:
    """Rule v1: flag Dev items with changes that are not committed to Git."""
    return is_true("is_uncommitted")


@cache
def flag_promoted_while_dirty() -> Column:
    """Rule v2: flag currently uncommitted items that were promoted within the lookback window."""
    return flag_uncommitted() & F.col("last_promoted_at").isNotNull()


@cache
def flag_modified_after_commit() -> Column:
    """Rule v3: flag items modified after their last commit."""
    return is_true(F.col("last_modified_at") > F.col("last_commit_at"))


@cache
def drift_hours() -> Column:
    """Return the hours from last commit to last modification; null unless rule v3 is violated."""
    return F.when(
        flag_modified_after_commit(),
        hours_between("last_commit_at", "last_modified_at"),
    )


@cache
def flag_pending_promotion() -> Column:
    """Flag committed items whose last commit is not deployed yet. This is not a violation."""
    is_deployed = is_true(F.col("last_promoted_at") >= F.col("last_commit_at"))
    is_committed = F.col("git_sync_state").eqNullSafe(COMMITTED)
    return is_committed & F.col("last_commit_at").isNotNull() & ~is_deployed


@cache
def score_severity() -> Column:
    """Return CRITICAL for an unverified Prod item, otherwise the severity for its rule points."""
    points = sum(
        F.col(rule).cast("int") * weight for rule, weight in RULE_POINTS.items()
    )
    severity = F.when(F.col("v4_direct_edit_prod"), CRITICAL)
    for label, threshold in SEVERITY_FROM_POINTS.items():
        severity = severity.when(points >= threshold, label)
    return severity.otherwise(NONE)


@cache
def flag_violation() -> Column:
    """Flag items that violate any rule."""
    return F.greatest("v4_direct_edit_prod", *RULE_POINTS)


def stage_severity(stage_col: str) -> Column:
    """Return the severity of an unverified item: CRITICAL in Prod, otherwise MEDIUM."""
    return F.when(F.col(stage_col) == PROD, CRITICAL).otherwise(MEDIUM)


def unverified_note(stage: Column | str, lookback_days: int) -> Column:
    """Build the explanatory note for a rule v4 finding; null if the stage is null."""
    prefix = (
        f"No deployment record in last {lookback_days} days — unverified origin in "
    )
    return F.concat(F.lit(prefix), stage)


def severity_order(severity_col: str) -> Column:
    """Map a severity to its rank, from 1 for CRITICAL to 5 for NONE."""
    return F.array_position(F.lit(list(SEVERITIES)), F.col(severity_col)).cast("int")


def severity_name(rank: Column | str) -> Column:
    """Map a rank back to its severity; the inverse of :func:`severity_order`."""
    return F.try_element_at(F.lit(list(SEVERITIES)), rank)
