"""Apply the four audit rules to the items, deployments and commits of each scan.

v1  a Dev item is uncommitted
v2  a Dev item is uncommitted and has been promoted
v3  a Dev item was edited after its last commit
v4  a Test or Prod item has no successful deployment to that stage in the lookback window
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import (
    KEY_HASH,
    group_by_hash,
    skew_join,
    salt_bucket,
    union_by_name,
    with_key_hash,
)
from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.functions import grading
from stagewarden.functions.snippets import alias_expressions, stage_struct_sql
from stagewarden.vocabulary import (
    DOWNSTREAM_STAGES,
    LOOKBACK_DAYS,
    PROD,
    SCAN_ITEM_KEY,
    TEST,
    UNKNOWN,
)

# Join key for results with one row per scan and item name.
NAME_GROUP_KEY = [KEY_HASH, *SCAN_ITEM_KEY]
# Maximum number of salt buckets for the Dev rows of one name: one per bit of a long bitmask.
_DEV_SALT_BUCKETS = 64

COMMIT_COLUMNS = ("last_commit_at", "last_commit_by", "last_commit_msg")
PROMOTION_COLUMNS = (
    "last_promoted_at",
    "promoted_to_stage",
    "promoted_from_stage",
    "promoted_by",
    "operation_id",
)
DEV_COLUMNS = (
    "scan_id",
    "triplet_name",
    "name_key",
    "item_id",
    "item_display_name",
    "item_type",
    "git_sync_state",
    "last_modified_by",
    "last_modified_at",
    *COMMIT_COLUMNS,
    "drift_hours",
    *PROMOTION_COLUMNS,
    "v1_uncommitted_in_dev",
    "v2_promoted_while_dirty",
    "v3_modified_after_commit",
    "pending_promotion",
)
FINDING_COLUMNS = (
    *DEV_COLUMNS,
    "v4_direct_edit_test",
    "v4_direct_edit_prod",
    "v4_test_modified_at",
    "v4_test_modified_by",
    "v4_prod_modified_at",
    "v4_prod_modified_by",
    "is_violation",
    "severity",
    "scan_timestamp",
    "v4_note",
)


def attach_last_promotion(items: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add each item's latest promotion, if it has one."""
    latest = promotions.select(
        *SCAN_ITEM_KEY, *PROMOTION_COLUMNS, *skew_bucket_columns(items, promotions)
    )
    return skew_join(items, latest, SCAN_ITEM_KEY)


def attach_last_commit(items: DataFrame, commits: DataFrame) -> DataFrame:
    """Add each item's latest commit, if it has one."""
    latest = commits.select(
        *SCAN_ITEM_KEY, *COMMIT_COLUMNS, *skew_bucket_columns(items, commits)
    )
    return skew_join(items, latest, SCAN_ITEM_KEY)


def _apply_dev_rules(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "v1_uncommitted_in_dev": grading.flag_uncommitted(),
            "v2_promoted_while_dirty": grading.flag_promoted_while_dirty(),
            "v3_modified_after_commit": grading.flag_modified_after_commit(),
            "pending_promotion": grading.flag_pending_promotion(),
            "drift_hours": grading.drift_hours(),
        }
    )


def dev_item_flags(
    git_status: DataFrame, promotions: DataFrame, commits: DataFrame
) -> DataFrame:
    """Join each Dev item to its latest commit and promotion, and apply rules v1 to v3."""
    items = attach_last_commit(attach_last_promotion(git_status, promotions), commits)
    return _apply_dev_rules(items).selectExpr(*DEV_COLUMNS)


def unverified_downstream(
    downstream: DataFrame,
    successful_deployments: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the Test and Prod items that violate rule v4, with a severity and explanation."""
    deployed = successful_deployments.select(
        *SCAN_ITEM_KEY, F.col("target_stage").alias("stage")
    ).distinct()
    return skew_join(
        downstream, deployed, [*SCAN_ITEM_KEY, "stage"], "left_anti"
    ).select(
        "response_id",
        "entry_pos",
        "scan_id",
        "triplet_name",
        "stage",
        "item_display_name",
        "name_key",
        "item_type",
        "item_modified_at",
        "item_modified_by",
        grading.stage_severity("stage").alias("v4_severity"),
        grading.unverified_note("stage", lookback_days).alias("v4_note"),
    )


def _aggregate_items_by_name(items: DataFrame) -> DataFrame:
    """Collect the Dev row salts and each stage's first and last item, per scan and name."""
    first_item_sql = "min(struct(response_id, entry_pos, item_display_name, item_type))"
    last_item_sql = (
        "max(struct(response_id, entry_pos, item_modified_at, item_modified_by))"
    )
    stage_filter = " FILTER (WHERE stage = '{stage}')"
    aggregates = alias_expressions(
        triplet_name="any_value(triplet_name)",
        scan_timestamp="any_value(scan_timestamp)",
        in_dev="min(salt) IS NOT NULL",
        salts="filter(sequence(min(salt), max(salt)), s -> getbit(bit_or(1L << salt), s) = 1)",
        first=stage_struct_sql(first_item_sql + stage_filter),
        last=stage_struct_sql(last_item_sql + stage_filter),
    )
    return group_by_hash(items, SCAN_ITEM_KEY).agg(*aggregates)


def _apply_downstream_rule(names: DataFrame) -> DataFrame:
    """Apply rule v4 to each name, and drop names that are neither in Dev nor unverified."""
    v4_exprs = []
    for stage in DOWNSTREAM_STAGES:
        unverified_sql = f"if(reached.{stage}, NULL, last.{stage})"
        v4_exprs += [
            f"{unverified_sql} IS NOT NULL AS v4_direct_edit_{stage.lower()}",
            f"{unverified_sql}.item_modified_at AS v4_{stage.lower()}_modified_at",
            f"{unverified_sql}.item_modified_by AS v4_{stage.lower()}_modified_by",
        ]
    flagged = names.selectExpr("*", *v4_exprs)
    return flagged.where("in_dev OR v4_direct_edit_test OR v4_direct_edit_prod")


def _deduplicate_dev_rows(dev_rows: DataFrame) -> DataFrame:
    """Drop duplicate entries, reusing the shuffle and sort required by the final join."""
    entry_key = F.struct("response_id", "entry_pos")
    partition_keys = [*NAME_GROUP_KEY, *skew_bucket_columns(dev_rows), "salt"]
    entry_window = Window.partitionBy(*partition_keys).orderBy(
        "response_id", "entry_pos"
    )
    is_duplicate = F.lag(entry_key).over(entry_window).eqNullSafe(entry_key)
    return (
        dev_rows.withColumn("is_copy", is_duplicate)
        .where("NOT is_copy")
        .drop("is_copy")
    )


def _merge_downstream_findings(names: DataFrame, dev_items: DataFrame) -> DataFrame:
    """Left join per-name results to Dev rows, keeping a placeholder row for names not in Dev.

    Spark cannot split a hot key on the nullable side of an outer join, so this join is salted.
    Each name is replicated only for the salts its Dev rows use, usually just one.
    """
    history_columns = (*COMMIT_COLUMNS, *PROMOTION_COLUMNS)
    first_unverified_sql = f"if(v4_direct_edit_test, first.{TEST}, first.{PROD})"
    salted = names.selectExpr(
        *(name for name in names.columns if name not in history_columns),
        *(f"if(in_dev, {name}, NULL) AS {name}" for name in history_columns),
        f"if(in_dev, NULL, {first_unverified_sql}) AS stand_in",
        "explode_outer(salts) AS salt",
    )
    dev_rows = with_key_hash(
        dev_items.drop("triplet_name", "scan_timestamp"), SCAN_ITEM_KEY
    )
    join_keys = [*NAME_GROUP_KEY, *skew_bucket_columns(dev_items), "salt"]
    return salted.join(_deduplicate_dev_rows(dev_rows), join_keys, "left").withColumns(
        {
            "item_display_name": F.coalesce(
                "item_display_name", "stand_in.item_display_name"
            ),
            "item_type": F.coalesce("item_type", "stand_in.item_type"),
            "git_sync_state": F.coalesce("git_sync_state", F.lit(UNKNOWN)),
        }
    )


def detect_violations(
    git_status: DataFrame,
    downstream: DataFrame,
    promotions: DataFrame,
    commits: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    copartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return a finding for every Dev row, violating or not, and every unverified name not in Dev.

    All inputs are first aggregated to one row per scan and name. Those rows are co-partitioned
    and cannot be skewed; only the final join expands back to individual Dev rows. Duplicate
    entries from redelivered pages are counted once. If ``promotions`` and ``commits`` are
    partitioned by skew bucket, ``copartition`` must partition the items the same way.
    """
    dev_items = git_status.withColumn(
        "salt", salt_bucket("response_id", salts=_DEV_SALT_BUCKETS)
    )
    dev_names = dev_items.select(
        *SCAN_ITEM_KEY, "triplet_name", "scan_timestamp", "salt"
    )
    bucket_columns = skew_bucket_columns(promotions, commits)
    names = (
        _aggregate_items_by_name(copartition(union_by_name([dev_names, downstream])))
        .join(promotions, [*NAME_GROUP_KEY, *bucket_columns], "left")
        .transform(_apply_downstream_rule)
        .join(commits, [*NAME_GROUP_KEY, *bucket_columns], "left")
    )
    worst_stage_sql = (
        f"if(v4_direct_edit_prod, '{PROD}', if(v4_direct_edit_test, '{TEST}', NULL))"
    )
    grading_columns = {
        "is_violation": grading.flag_violation(),
        "severity": grading.score_severity(),
        "v4_note": grading.unverified_note(F.expr(worst_stage_sql), lookback_days),
    }
    items = _apply_dev_rules(_merge_downstream_findings(names, copartition(dev_items)))
    return items.withColumns(grading_columns).selectExpr(
        *FINDING_COLUMNS, *bucket_columns
    )


def list_violations(findings: DataFrame) -> DataFrame:
    """Return the violations, with only the columns an operator needs to act on them."""
    return findings.where("is_violation").select(
        "triplet_name",
        "item_display_name",
        "item_type",
        "severity",
        "v1_uncommitted_in_dev",
        "v2_promoted_while_dirty",
        "v4_direct_edit_test",
        "v4_direct_edit_prod",
        "pending_promotion",
        "v4_note",
    )
