"""Transformations for commits, their changed items and the latest commit per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import KEY_HASH, group_by_hash
from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.algorithms.ordering import top_per_key
from stagewarden.functions.measures import percent
from stagewarden.functions.snippets import alias_expressions
from stagewarden.functions.text import (
    follows_ticket_convention,
    has_path_segment,
    name_key,
    path_to_item,
)
from stagewarden.functions.times import parse_time_text
from stagewarden.operators.responses import EntryList
from stagewarden.vocabulary import SCAN_ITEM_KEY

# Report limits: commit message length in code points, and number of recent commits per scan.
MAX_MESSAGE_LENGTH = 200
RECENT_COMMITS_LIMIT = 500

COMMITS = EntryList(
    "entries",
    {
        "commit_id": "commit_id",
        "committed_by": "author.email",
        "date_text": "author.date",
        "comment": "comment",
    },
)

CHANGED_PATHS = EntryList("changes", {"path": "item.path"})


def flatten_commits(
    commit_pages: DataFrame, scans: DataFrame, distinct: bool = True
) -> DataFrame:
    """Return one row per commit listed in a scan, parsing its author date as ``committed_at``."""
    commits = COMMITS.entries(commit_pages, scans, distinct)
    return commits.withColumn("committed_at", parse_time_text("date_text"))


def flatten_commit_changes(commits: DataFrame, commit_changes: DataFrame) -> DataFrame:
    """Return one row per commit and changed path, mapped to the item whose folder contains it."""
    message = F.substring(F.coalesce("comment", F.lit("")), 1, MAX_MESSAGE_LENGTH)
    with_paths = CHANGED_PATHS.attach_last_answers(
        commits.withColumn("commit_msg", message), commit_changes, "commit_id", "inner"
    )
    return (
        CHANGED_PATHS.explode(with_paths, "change_pos")
        .where(has_path_segment("path"))
        .withColumn("repo_item_name", path_to_item("path"))
        .withColumn("name_key", name_key("repo_item_name"))
        .selectExpr(
            "response_id",
            "entry_pos",
            "change_pos",
            "scan_id",
            "triplet_name",
            "commit_id",
            "committed_by",
            "committed_at",
            "commit_msg",
            "repo_item_name",
            "name_key",
            "scan_timestamp",
            *skew_bucket_columns(commits),
        )
    )


def last_commit_per_item(changes: DataFrame) -> DataFrame:
    """Return the latest commit record per scan and item, keeping the first listed on a tie."""
    sort_keys = "committed_at, ~response_id, ~entry_pos, ~change_pos"
    commit_fields = "repo_item_name, commit_id, committed_by, commit_msg"
    return (
        group_by_hash(changes, SCAN_ITEM_KEY)
        .agg(*alias_expressions(last=f"max(struct({sort_keys}, {commit_fields}))"))
        .selectExpr(
            KEY_HASH,
            *SCAN_ITEM_KEY,
            "last.repo_item_name",
            "last.commit_id AS last_commit_id",
            "last.committed_by AS last_commit_by",
            "last.committed_at AS last_commit_at",
            "last.commit_msg AS last_commit_msg",
            *skew_bucket_columns(changes),
        )
    )


def recent_commits(commits: DataFrame, limit: int = RECENT_COMMITS_LIMIT) -> DataFrame:
    """Return the latest ``limit`` timestamped commits per scan, ranked in ``commit_rank``."""
    dated_commits = commits.where(F.col("committed_at").isNotNull())
    tiebreakers = ["response_id", "entry_pos"]
    ranked = top_per_key(
        dated_commits,
        ["scan_id"],
        F.desc("committed_at"),
        tiebreakers,
        limit,
        "commit_rank",
    )
    return ranked.select(
        "scan_id",
        "commit_rank",
        "triplet_name",
        "commit_id",
        "committed_by",
        "committed_at",
    )


def compute_message_compliance(commit_pages: DataFrame) -> DataFrame:
    """Count commits, and those whose message starts with a ticket ID, per triplet and author.

    Overlapping scans list the same commit, so commits are deduplicated, keeping the latest fetch.
    """
    commit_record = F.struct(
        "fetched_at",
        "response_id",
        "entry_pos",
        F.lower("committed_by").alias("author"),
        follows_ticket_convention("comment").alias("compliant"),
    )
    return (
        COMMITS.entries(commit_pages, distinct=False)
        .where(F.col("commit_id").isNotNull())
        .select("commit_id", "triplet_name", commit_record.alias("sighting"))
        .groupBy("commit_id", "triplet_name")
        .agg(F.max("sighting").alias("last"))
        .groupBy("triplet_name", F.col("last.author").alias("author"))
        .agg(
            F.count("*").alias("commits"),
            F.count_if("last.compliant").alias("compliant"),
        )
        .withColumn("compliant_pct", percent("compliant", "commits"))
    )
