"""Reconcile scans with the dashboard files, or derive the dashboard tables from scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import group_by_hash, skew_join, union_by_name
from stagewarden.functions.measures import is_true
from stagewarden.functions.snippets import get_stage_field
from stagewarden.functions.text import name_key
from stagewarden.operators.compliance_model import with_object_key
from stagewarden.operators.rules import NAME_GROUP_KEY
from stagewarden.sources.schemas import INVENTORY_SCHEMA, VIOLATIONS_SCHEMA
from stagewarden.vocabulary import (
    COMMITTED,
    DEV,
    DOWNSTREAM_STAGES,
    IN_SYNC,
    NOT_IN_WORKSPACE,
    ORPHANED_OBJECT,
    OUT_OF_SYNC,
    PROD,
    SCAN_ITEM_KEY,
    TEST,
    TRIPLET_ITEM_KEY,
    UNCOMMITTED,
    UNCOMMITTED_PROMOTION,
    UNSYNCED,
)

# Git status change types that determine whether an item exists in the workspace or the remote.
ADDED, DELETED = "Added", "Deleted"


def reconcile_orphans(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Compare the reported orphans in Test and Prod with those derived from the inventory."""
    key = ["triplet_name", "workspace", "object_key"]
    exists_upstream = is_true(F.col("exists_in_dev") | F.col("exists_in_git"))
    orphan_reports = violations.where(F.col("violation_type") == ORPHANED_OBJECT)
    combined = union_by_name(
        [
            with_object_key(inventory).select(*key, exists_upstream.alias("rooted")),
            with_object_key(orphan_reports).select(*key, "violation_type"),
        ]
    )
    objects = (
        combined.where(F.col("workspace").isin(*DOWNSTREAM_STAGES))
        .where("triplet_name IS NOT NULL AND object_key IS NOT NULL")
        .groupBy(*key)
        .agg(
            F.count("rooted").alias("inventory_rows"),
            F.count("violation_type").alias("reports"),
            (~F.bool_or("rooted")).alias("orphan"),
        )
    )
    outcome = (
        F.when(F.col("reports") == 0, "unreported")
        .when(F.col("inventory_rows") == 0, "not_in_inventory")
        .when(F.col("orphan"), "confirmed")
        .otherwise("contradicted")
    )
    return (
        objects.where("orphan OR reports > 0")
        .withColumn("outcome", outcome)
        .drop("orphan")
    )


def reconcile_scan_with_dashboard(
    scans: DataFrame,
    downstream_items: DataFrame,
    successful_steps: DataFrame,
    inventory: DataFrame,
    violations: DataFrame,
) -> DataFrame:
    """Return Test and Prod objects listed or flagged by the scan or the dashboard, but not both.

    ``scans`` must contain one scan per triplet. Triplets without a scan are not compared.
    """
    key = ["triplet_name", "stage", "name_key"]
    sources = {
        "in_scan": (downstream_items, "stage", F.col("name_key")),
        "deployed": (successful_steps, "target_stage", F.col("name_key")),
        "in_inventory": (inventory, "workspace", name_key("object_name")),
        "dashboard_flagged": (violations, "workspace", name_key("object_name")),
    }
    combined = union_by_name(
        df.select("triplet_name", stage_column, name_column, F.lit(True)).toDF(
            *key, flag
        )
        for flag, (df, stage_column, name_column) in sources.items()
    )
    mismatches = (
        combined.where(
            F.col("stage").isin(*DOWNSTREAM_STAGES) & (F.col("name_key") != "")
        )
        .groupBy(*key)
        .agg(*(is_true(F.bool_or(flag)).alias(flag) for flag in sources))
        .withColumn("scan_flagged", F.col("in_scan") & ~F.col("deployed"))
        .where("in_scan != in_inventory OR scan_flagged != dashboard_flagged")
    )
    return skew_join(mismatches, scans, ["triplet_name"], "left_semi").select(
        *key, "in_scan", "in_inventory", "scan_flagged", "dashboard_flagged"
    )


def _exists_on_side(
    change_column: str, other_change_column: str, other_side_only_state: str
) -> Column:
    """Return true unless this side (Dev or Git) deleted the item or only the other side added it."""
    added_on_other_side = (F.col("git_sync_state") == other_side_only_state) & (
        F.col(other_change_column) == ADDED
    )
    return ~is_true((F.col(change_column) == DELETED) | added_on_other_side)


def assess_objects(
    git_status: DataFrame,
    downstream_items: DataFrame,
    promotions: DataFrame,
    upstream_names: DataFrame,
) -> DataFrame:
    """Return one inventory row per named item and workspace, with its ``violation_type``, if any.

    * UNSYNCED: a Dev item that differs from Git.
    * ORPHANED_OBJECT: a Test or Prod item found in neither Dev nor Git.
    * UNCOMMITTED_PROMOTION: a Test or Prod item that was deployed there and is uncommitted in Dev.

    A Git status that includes an unchanged item is treated as complete, so names missing from it
    are in neither Dev nor Git. Otherwise the status lists only changes, and a missing name is
    assumed to exist in both if ``upstream_names`` contains it for the triplet.
    """
    dev_items = git_status.withColumns(
        {
            "stage": F.lit(DEV),
            "item_modified_at": F.col("last_modified_at"),
            "in_dev": _exists_on_side(
                "workspace_change", "remote_change", NOT_IN_WORKSPACE
            ),
            "in_git": _exists_on_side("remote_change", "workspace_change", UNCOMMITTED),
            "differs": F.col("git_sync_state") != COMMITTED,
        }
    )
    named_items = union_by_name([dev_items, downstream_items]).where("name_key != ''")
    stage = F.col("stage")
    flags_by_name = (
        group_by_hash(named_items, SCAN_ITEM_KEY)
        .agg(
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("in_dev", "in_git", "is_uncommitted")
            ),
            F.bool_or("differs").alias("name_differs"),
            F.bool_or(stage == TEST).alias("exists_in_test"),
            F.bool_or(stage == PROD).alias("exists_in_prod"),
        )
        .join(promotions, NAME_GROUP_KEY, "left")
    )
    status_completeness = git_status.groupBy("scan_id").agg(
        F.bool_or(F.col("git_sync_state") == COMMITTED).alias("complete")
    )
    upstream_flags = upstream_names.select(
        *TRIPLET_ITEM_KEY, F.lit(True).alias("rooted")
    ).distinct()
    items = named_items.groupBy(
        *SCAN_ITEM_KEY,
        "triplet_name",
        "stage",
        "item_id",
        "item_display_name",
        "item_type",
    ).agg(
        F.max("item_modified_at").alias("last_modified"),
        F.max("scan_timestamp").alias("detected_at"),
        F.bool_or("differs").alias("differs"),
    )
    items = skew_join(
        skew_join(items, status_completeness, ["scan_id"]),
        upstream_flags,
        TRIPLET_ITEM_KEY,
    )
    assumed_unchanged = is_true("rooted") & ~is_true("complete")
    in_dev = F.coalesce("in_dev", assumed_unchanged)
    in_git = F.coalesce("in_git", assumed_unchanged)
    violation_type = (
        F.when(stage == DEV, F.when(F.col("differs"), UNSYNCED))
        .when(~in_dev & ~in_git, ORPHANED_OBJECT)
        .when(
            get_stage_field("reached") & F.col("is_uncommitted"), UNCOMMITTED_PROMOTION
        )
    )
    sync_state = F.when(F.coalesce("differs", "name_differs"), OUT_OF_SYNC).otherwise(
        IN_SYNC
    )
    assessed_objects = skew_join(items, flags_by_name, SCAN_ITEM_KEY).withColumns(
        {
            "workspace": stage,
            "object_type": F.col("item_type"),
            "object_name": F.col("item_display_name"),
            "sync_state": sync_state,
            "exists_in_dev": in_dev,
            "exists_in_git": in_git,
            "violation_type": violation_type,
        }
    )
    return assessed_objects.select(
        *INVENTORY_SCHEMA.names, "violation_type", "detected_at"
    )


def split_compliance_tables(assessed_objects: DataFrame) -> dict[str, DataFrame]:
    """Split assessed objects into the dashboard's inventory and violations tables."""
    return {
        "inventory": assessed_objects.select(*INVENTORY_SCHEMA.names),
        "violations": assessed_objects.where("violation_type IS NOT NULL").select(
            *VIOLATIONS_SCHEMA.names
        ),
    }
