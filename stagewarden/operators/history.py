"""Persistent logs of the deployments, promotions and commits reported by overlapping scans.

Each scan covers about a month, so the same event is observed many times. Logs are deduplicated to
one row per event, keeping the values of its latest observation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.functions.grading import severity_name, severity_order
from stagewarden.functions.snippets import alias_expressions, stage_struct_sql
from stagewarden.functions.text import name_key
from stagewarden.vocabulary import (
    PROD,
    SCAN_ITEM_KEY,
    SUCCEEDED,
    TEST,
    TRIPLET_ITEM_KEY,
    UNKNOWN,
)

DEPLOYMENT_KEY = ("operation_id", "triplet_name")
COMMIT_KEY = ("commit_id", "triplet_name", "name_key")
PROMOTION_KEY = (*DEPLOYMENT_KEY, "name_key")

# Where a log row was last observed. Used with ``last_seen_at`` to determine which row is newer.
OBSERVATION_COLUMNS = ("scan_id", "response_id", "entry_pos")

COMMIT_VALUE_COLUMNS = ("committed_by", "committed_at", "commit_msg")

# Promotion attributes. Ties within a scan are broken by the greatest values, in this column order.
PROMOTION_VALUE_COLUMNS = (
    "completed_at",
    "target_stage",
    "source_stage",
    "triggered_by",
)

_DEPLOYMENT_ITEM_KEY = (*DEPLOYMENT_KEY, "item_display_name")
_IS_PROMOTION = (
    f"operation_status = '{SUCCEEDED}' AND completed_at IS NOT NULL "
    f"AND target_stage != '{UNKNOWN}' AND operation_id IS NOT NULL"
)

_OBSERVATION_EXPRS = (
    "scan_timestamp AS first_seen_at",
    "scan_timestamp AS last_seen_at",
    *OBSERVATION_COLUMNS,
)


def _get_latest_per_key(
    observations: DataFrame, key: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, with the earliest ``first_seen_at`` if that column exists."""
    order_columns = ("last_seen_at", *tiebreakers)
    first_seen_columns = [
        name for name in observations.columns if name == "first_seen_at"
    ]
    value_columns = [
        name
        for name in observations.columns
        if name not in (*key, *order_columns, *first_seen_columns)
    ]
    latest = F.max(F.struct(*order_columns, *value_columns)).alias("newest")
    return (
        observations.groupBy(*key)
        .agg(latest, *(F.min(name).alias(name) for name in first_seen_columns))
        .selectExpr(*key, *first_seen_columns, "newest.*")
        .selectExpr(*observations.columns)
    )


def merge_logs(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert by key, keeping the row from the newer scan, or the incoming row for the same scan."""
    combined = union_by_name(
        [
            existing.selectExpr("*", "0 AS arrival"),
            incoming.selectExpr("*", "1 AS arrival"),
        ]
    )
    return _get_latest_per_key(combined, key, ("scan_id", "arrival")).drop("arrival")


def deployment_log(operations_with_stages: DataFrame) -> DataFrame:
    """Build the log of all listed deployments, using stage names from each one's latest scan."""
    observations = operations_with_stages.where("operation_id IS NOT NULL").selectExpr(
        "triplet_name",
        "operation_id",
        "operation_status",
        "source_stage",
        "target_stage",
        "performer_id",
        "created_at",
        "completed_at",
        *_OBSERVATION_EXPRS,
    )
    return _get_latest_per_key(observations, DEPLOYMENT_KEY, OBSERVATION_COLUMNS)


def build_commit_log(
    item_changes: DataFrame, value_columns: Sequence[str] = COMMIT_VALUE_COLUMNS
) -> DataFrame:
    """Build a log with one row per commit and named item that it changed."""
    observations = item_changes.where("name_key != ''").selectExpr(
        "triplet_name", "commit_id", "name_key", *value_columns, *_OBSERVATION_EXPRS
    )
    return _get_latest_per_key(observations, COMMIT_KEY, OBSERVATION_COLUMNS)


def get_promotion_observations(operations_with_steps: DataFrame) -> DataFrame:
    """Select the input for :func:`promotion_log`, deduplicating within skew buckets if present."""
    bucket_columns = skew_bucket_columns(operations_with_steps)
    value_columns = ("scan_timestamp", "scan_id", *PROMOTION_VALUE_COLUMNS)
    group_columns = (*_DEPLOYMENT_ITEM_KEY, "operation_status", *bucket_columns)
    observations = operations_with_steps.where(_IS_PROMOTION).select(
        *group_columns, *value_columns
    )
    if not bucket_columns:
        return observations
    latest = observations.groupBy(*group_columns).agg(
        F.max(F.struct(*value_columns)).alias("newest")
    )
    return latest.select(*group_columns, "newest.*")


def _explode_promoted_items(
    operations_with_steps: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Explode observations of successful deployments to a known stage into one row per named item.

    Most scans report the same item list for a deployment, so these duplicates are removed before
    the arrays are exploded. The single shuffle by deployment is reused to deduplicate its items.
    A deployment without an id has no details and therefore no items.
    """
    observations = operations_with_steps.where(_IS_PROMOTION).selectExpr(
        *_DEPLOYMENT_ITEM_KEY,
        "scan_timestamp AS last_seen_at",
        "scan_id",
        *value_columns,
    )
    return (
        _get_latest_per_key(
            observations.repartition(*DEPLOYMENT_KEY), _DEPLOYMENT_ITEM_KEY, ["scan_id"]
        )
        .withColumn("name", F.explode("item_display_name"))
        .withColumn("name_key", name_key("name"))
        .where("name_key != ''")
        .drop("item_display_name", "name")
    )


def promotion_log(operations_with_steps: DataFrame) -> DataFrame:
    """Build a log with one row per named item in each successful deployment to a known stage."""
    return _get_latest_per_key(
        _explode_promoted_items(operations_with_steps, PROMOTION_VALUE_COLUMNS),
        PROMOTION_KEY,
        ["scan_id"],
    ).select(
        "triplet_name",
        "operation_id",
        "name_key",
        "source_stage",
        "target_stage",
        "completed_at",
        "triggered_by",
        "last_seen_at",
        "scan_id",
    )


def arrivals_of(
    operations_with_steps: DataFrame,
    items: DataFrame,
    archived_log: DataFrame | None = None,
) -> DataFrame:
    """Build a promotion log for ``items`` with only completion time and target stage as values.

    ``archived_log`` is the promotion log of scans that are no longer in ``operations_with_steps``.
    """
    observations = _explode_promoted_items(
        operations_with_steps, PROMOTION_VALUE_COLUMNS[:2]
    )
    if archived_log is not None:
        observations = observations.union(archived_log.select(*observations.columns))
    return _get_latest_per_key(
        skew_join(observations, items, TRIPLET_ITEM_KEY, "left_semi"),
        PROMOTION_KEY,
        ["scan_id"],
    )


def prune_promotion_log(promotion_history: DataFrame, scans: DataFrame) -> DataFrame:
    """Keep the promotions that :func:`get_last_deployments` needs for ``scans`` or later scans.

    Per item and downstream stage, keep the latest promotion as of the triplet's scan and add the
    scan id. All later promotions are also kept, since each may be the latest for a future scan.
    """
    downstream_history = promotion_history.where(F.col("target_stage").isin(TEST, PROD))
    promotions = downstream_history.select(
        *TRIPLET_ITEM_KEY, "target_stage", "completed_at"
    )
    return (
        skew_join(promotions, scans, ["triplet_name"])
        .withColumn("later", F.expr("if(completed_at <= as_of, NULL, completed_at)"))
        .groupBy(*TRIPLET_ITEM_KEY, "target_stage", "scan_id", "later")
        .agg(F.max("completed_at").alias("completed_at"))
        .select(*promotions.columns, "scan_id")
    )


def get_last_deployments(
    promotion_history: DataFrame,
    scans: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each item's latest Test and Prod deployment times as of the scan, in ``deployed_at``.

    ``scans`` must contain at most one scan per triplet. Its ``passthrough_columns`` are retained.
    """
    promotions = promotion_history.select(
        *TRIPLET_ITEM_KEY, "target_stage", "completed_at"
    )
    latest_by_stage = stage_struct_sql(
        "max(completed_at) FILTER (WHERE target_stage = '{stage}')"
    )
    return (
        skew_join(promotions, scans, ["triplet_name"], "inner")
        .where("completed_at <= as_of")
        .groupBy(*SCAN_ITEM_KEY, *passthrough_columns)
        .agg(*alias_expressions(deployed_at=latest_by_stage))
    )


def with_last_deployments(findings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Add the item's last deployment time for each stage flagged by rule v4, regardless of age."""
    joined = skew_join(findings, deployments, SCAN_ITEM_KEY)
    deployed_at = F.col("deployed_at")
    return joined.withColumns(
        {
            "v4_last_deployed_test": F.when(
                F.col("v4_direct_edit_test"), deployed_at[TEST]
            ),
            "v4_last_deployed_prod": F.when(
                F.col("v4_direct_edit_prod"), deployed_at[PROD]
            ),
        }
    ).drop("deployed_at")


def compare_findings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new worst severity and row count for each scan and name in either input."""
    sides = {"old": old, "new": new}
    severity_ranks = union_by_name(
        findings.select(
            *SCAN_ITEM_KEY, "triplet_name", severity_order("severity").alias(side)
        )
        for side, findings in sides.items()
    )
    return severity_ranks.groupBy("scan_id", "name_key", "triplet_name").agg(
        *(severity_name(F.min(side)).alias(f"{side}_severity") for side in sides),
        *(F.count(side).alias(f"{side}_rows") for side in sides),
    )
