"""Assign an owner to each violation and build prioritized worklists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.algorithms.ordering import with_sorted_running_aggregates
from stagewarden.functions.grading import severity_name, severity_order
from stagewarden.functions.text import name_key, empty_to_null
from stagewarden.vocabulary import DEV, PROD, SCAN_ITEM_KEY, TEST, UNKNOWN

_TASK_KEY = ("triplet_name", "stage", "name_key")


def _normalize_user(column: str) -> Column:
    """Normalize a user name the same way as an item name, returning null if it is empty."""
    return empty_to_null(name_key(column))


def owned_violations(findings: DataFrame, last_commits: DataFrame) -> DataFrame:
    """Return the violation count and worst severity rank per owner, triplet, stage and name.

    The owner is the user who edited the item in that stage, falling back to its last committer.
    """
    unpivot_stages_sql = f"""stack(3,
      '{DEV}', greatest(v1_uncommitted_in_dev, v2_promoted_while_dirty, v3_modified_after_commit),
        last_modified_by,
      '{TEST}', v4_direct_edit_test, v4_test_modified_by,
      '{PROD}', v4_direct_edit_prod, v4_prod_modified_by) AS (stage, violated, editor)"""
    violations = findings.selectExpr(
        *SCAN_ITEM_KEY, "triplet_name", "severity", unpivot_stages_sql
    )
    committers = last_commits.where("name_key != ''").select(
        *SCAN_ITEM_KEY, "last_commit_by"
    )
    owner = F.coalesce(
        _normalize_user("editor"), _normalize_user("last_commit_by"), F.lit(UNKNOWN)
    )
    return (
        skew_join(violations.where("violated"), committers, SCAN_ITEM_KEY)
        .groupBy(owner.alias("owner"), *_TASK_KEY)
        .agg(
            F.bool_or(_normalize_user("editor").isNotNull()).alias("edited"),
            F.min(severity_order("severity")).alias("worst"),
            F.count("*").alias("findings"),
        )
    )


def build_worklists(violations_by_owner: DataFrame) -> DataFrame:
    """Rank each owner's violations from 1, most severe first. Scales to heavily skewed owners."""
    with_priority = violations_by_owner.withColumn("priority", F.lit(1).cast("long"))
    owner_source = F.when(F.col("edited"), "editor").when(
        F.col("owner") == UNKNOWN, "none"
    )
    return with_sorted_running_aggregates(
        with_priority, ["owner"], ["worst", *_TASK_KEY], {"priority": F.sum}
    ).select(
        "owner",
        *_TASK_KEY,
        owner_source.otherwise("commit").alias("owner_source"),
        severity_name("worst").alias("severity"),
        "findings",
        "priority",
    )
