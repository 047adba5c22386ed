"""Checks for issues that pass validation: incomplete lists and workspaces that lag behind Git."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.ordering import POSITIONS_PER_SLICE, with_running_aggregates
from stagewarden.functions.snippets import alias_expressions
from stagewarden.functions.times import hours_between
from stagewarden.operators.responses import EntryList
from stagewarden.operators.scans import scan_sort_key
from stagewarden.sources.landing import Landing
from stagewarden.storage.scratch import materialize
from stagewarden.vocabulary import DOWNSTREAM_STAGES

OPERATIONS, COMMITS = "operations", "commits"
PAGINATED_LISTS = (
    OPERATIONS,
    COMMITS,
    *(f"{stage.lower()}_items" for stage in DOWNSTREAM_STAGES),
)

# Sync state of a Dev workspace's head relative to its branch head.
HEAD_UNKNOWN = "unknown"
HEAD_IN_SYNC = "in_sync"
HEAD_BEHIND = "behind"

_IDS = EntryList("entries", {"entry_id": "id"})
_COMMIT_IDS = EntryList("entries", {"entry_id": "commit_id"})
_LIST_KEY = ["triplet_name", "list_name"]


def count_id_occurrences(landing: Landing, numbered_scans: DataFrame) -> DataFrame:
    """Count ``entries`` per numbered scan, list and ``entry_id``, including null IDs.

    An ID whose details were fetched but which the scan does not list has a count of 0.
    """
    item_pages = landing["item_pages"].where(F.col("stage").isin(*DOWNSTREAM_STAGES))
    listed = {
        f"'{OPERATIONS}'": _IDS.entries(landing["operation_pages"]),
        f"'{COMMITS}'": _COMMIT_IDS.entries(landing["commit_pages"]),
        "lower(stage) || '_items'": _IDS.entries(item_pages),
    }
    details = landing["operation_details"]
    changes = landing["commit_changes"]
    requested = {
        f"'{OPERATIONS}'": details.withColumnRenamed("operation_id", "entry_id"),
        f"'{COMMITS}'": changes.withColumnRenamed("commit_id", "entry_id"),
    }
    occurrences = union_by_name(
        df.selectExpr(
            "scan_id",
            f"{name_expr} AS list_name",
            "entry_id",
            f"{entry_count} AS entries",
        )
        for entry_count, sources in ((1, listed), (0, requested))
        for name_expr, df in sources.items()
    )
    grouped = occurrences.groupBy("scan_id", "list_name", "entry_id")
    id_counts = grouped.agg(F.sum("entries").alias("entries"))
    scan_lookup = numbered_scans.select("scan_id", "triplet_name", "scan_number")
    return skew_join(id_counts, scan_lookup, ["scan_id"], "inner")


def check_list_completeness(
    id_counts: DataFrame, numbered_scans: DataFrame
) -> DataFrame:
    """Count listed and missing IDs per numbered scan and list.

    An ID is expected in every scan from its first occurrence to its last. Expected IDs are counted
    with a running sum of first and last occurrences, avoiding a join to the scans in between.
    ``id_counts`` is read once. Each ID's window has at most one row per scan of its triplet.
    """
    id_window = Window.partitionBy("entry_id", *_LIST_KEY)
    listed_scan = F.expr("if(entry_id IS NOT NULL AND entries > 0, scan_number, NULL)")
    scan_bounds = {
        "first": F.min(listed_scan).over(id_window),
        "last": F.max(listed_scan).over(id_window),
    }
    agg_exprs = alias_expressions(
        listed_ids="count_if(entry_id IS NOT NULL AND entries > 0)",
        null_ids="sum(if(entry_id IS NULL, entries, 0))",
        firsts="count_if(scan_number = first)",
        lasts="count_if(scan_number = last)",
        only_requested="count_if(entries = 0 AND (scan_number BETWEEN first AND last) IS NOT TRUE)",
    )
    list_counts = (
        id_counts.withColumns(scan_bounds)
        .groupBy("scan_id", "list_name")
        .agg(*agg_exprs)
    )
    scan_lists = materialize(
        numbered_scans.withColumn("list_name", F.explode(F.lit(list(PAGINATED_LISTS))))
        .join(list_counts, ["scan_id", "list_name"], "left")
        .fillna(0)
        .withColumn("due_later", F.col("firsts") - F.col("lasts"))
    )
    missing_expr = "due_later + lasts - listed_ids + only_requested"
    running_totals = with_running_aggregates(
        scan_lists,
        _LIST_KEY,
        "scan_number",
        {"due_later": F.sum},
        (),
        POSITIONS_PER_SLICE,
    )
    return running_totals.selectExpr(
        "scan_id",
        "list_name",
        "triplet_name",
        "verdict",
        "listed_ids",
        "null_ids",
        f"{missing_expr} AS missing_ids",
        f"{missing_expr} > null_ids AS looks_incomplete",
    )


def get_head_states(git_status_pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Return scans with ``head_state`` and both commit hashes from their first Git status page."""
    first_page_expr = "min(struct(response_id, workspace_head, remote_commit_hash))"
    heads = git_status_pages.groupBy("scan_id").agg(
        *alias_expressions(page=first_page_expr)
    )
    state_expr = f"""CASE nullif(page.workspace_head, '') = nullif(page.remote_commit_hash, '')
                WHEN true THEN '{HEAD_IN_SYNC}' WHEN false THEN '{HEAD_BEHIND}'
                ELSE '{HEAD_UNKNOWN}' END"""
    return scans.join(heads, "scan_id").selectExpr(
        *scans.columns,
        "page.workspace_head",
        "page.remote_commit_hash",
        f"{state_expr} AS head_state",
    )


def compute_sync_lag(head_states: DataFrame) -> DataFrame:
    """Return each triplet's latest head state and its current streak of scans behind Git."""
    state_record = F.struct(
        "as_of", "scan_id", "workspace_head", "remote_commit_hash", "head_state"
    )
    streak_breaks = (
        head_states.where(F.col("head_state") != HEAD_BEHIND)
        .groupBy("triplet_name")
        .agg(F.max(scan_sort_key()).alias("last_break"))
    )
    in_streak = F.isnull("last_break") | (scan_sort_key() > F.col("last_break"))
    return (
        skew_join(head_states, streak_breaks, ["triplet_name"])
        .groupBy("triplet_name")
        .agg(
            F.max(state_record).alias("current"),
            F.count_if(in_streak).alias("scans_behind"),
            F.min(F.when(in_streak, F.col("as_of"))).alias("behind_since"),
        )
        .select("triplet_name", "current.*", "scans_behind", "behind_since")
        .withColumn("hours_behind", hours_between("behind_since", "as_of"))
        .drop("as_of")
    )
