"""Flatten workspace items from the Git status for Dev and the item lists for Test and Prod."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.functions.grading import classify_sync_state
from stagewarden.functions.text import name_key, normalize_item_type
from stagewarden.functions.times import parse_time_text
from stagewarden.operators.responses import EntryList
from stagewarden.vocabulary import DOWNSTREAM_STAGES, UNCOMMITTED

GIT_CHANGES = EntryList(
    "changes",
    {
        "item_display_name": "item_metadata.display_name",
        "item_id": "item_metadata.item_identifier.object_id",
        "item_type": "item_metadata.item_type",
        "workspace_change": "workspace_change",
        "remote_change": "remote_change",
        "conflict_type": "conflict_type",
        "modified_text": "modified_date_time",
        "last_modified_by": "modified_by",
    },
)

# Git status columns that are used by other operators but excluded from reports.
GIT_WORKING_COLUMNS = ("response_id", "entry_pos", "workspace_change", "remote_change")

WORKSPACE_ITEMS = EntryList(
    "entries",
    {
        "item_display_name": "display_name",
        "item_id": "id",
        "item_type": "type",
        "modified_text": "modified_date_time",
        "item_modified_by": "modified_by",
    },
)


def flatten_git_status(
    git_status_pages: DataFrame, scans: DataFrame | None, distinct: bool = True
) -> DataFrame:
    """Return one row per Dev item in a scan's Git status, with its Git sync state."""
    sync_state = classify_sync_state(
        "workspace_change", "remote_change", "conflict_type"
    )
    derived_columns = {
        "name_key": name_key("item_display_name"),
        "item_type": normalize_item_type("item_type"),
        "git_sync_state": sync_state,
        "is_uncommitted": sync_state == UNCOMMITTED,
        "last_modified_at": parse_time_text("modified_text"),
    }
    entries = GIT_CHANGES.entries(git_status_pages, scans, distinct)
    return entries.withColumns(derived_columns).selectExpr(
        "scan_id",
        "triplet_name",
        "item_id",
        "item_display_name",
        "name_key",
        "item_type",
        "git_sync_state",
        "is_uncommitted",
        "last_modified_by",
        "last_modified_at",
        "workspace_head AS workspace_version",
        "remote_commit_hash AS remote_version",
        "workspace_id",
        "scan_timestamp",
        *GIT_WORKING_COLUMNS,
        *skew_bucket_columns(git_status_pages),
    )


def flatten_workspace_items(
    item_pages: DataFrame, scans: DataFrame | None, distinct: bool = True
) -> DataFrame:
    """Return one row per item across all pages of a scan's Test and Prod item lists."""
    downstream_pages = item_pages.where(F.col("stage").isin(*DOWNSTREAM_STAGES))
    derived_columns = {
        "name_key": name_key("item_display_name"),
        "item_modified_at": parse_time_text("modified_text"),
    }
    entries = WORKSPACE_ITEMS.entries(downstream_pages, scans, distinct)
    return entries.withColumns(derived_columns).selectExpr(
        "response_id",
        "entry_pos",
        "scan_id",
        "triplet_name",
        "workspace_id",
        "stage",
        "item_id",
        "item_display_name",
        "name_key",
        "item_type",
        "item_modified_at",
        "item_modified_by",
        "scan_timestamp",
    )
