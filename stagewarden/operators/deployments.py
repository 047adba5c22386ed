"""Deployments, their deployed items, and each item's latest promotion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import KEY_HASH, group_by_hash
from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.functions.snippets import alias_expressions, stage_struct_sql
from stagewarden.functions.text import name_key, empty_to_null, normalize_item_type
from stagewarden.functions.times import parse_time_text
from stagewarden.operators.responses import EntryList
from stagewarden.vocabulary import SCAN_ITEM_KEY, SUCCEEDED

OPERATIONS = EntryList(
    "entries",
    {
        "operation_id": "id",
        "operation_status": "status",
        "start_text": "execution_start_time",
        "end_text": "execution_end_time",
        "source_stage_id": "source_stage_id",
        "target_stage_id": "target_stage_id",
        "performer_id": "performed_by.id",
    },
)

STEPS = EntryList(
    "execution_plan.steps",
    {
        "item_display_name": "source_and_target.source_item_display_name",
        "item_id": "source_and_target.source_item_id",
        "item_type": "source_and_target.item_type",
        "item_deploy_status": "status",
        "pre_deployment_state": "pre_deployment_diff_state",
    },
)


def flatten_operations(
    operation_pages: DataFrame,
    scans: DataFrame | None = None,
    distinct: bool = True,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per listed deployment, with parsed timestamps. See :meth:`EntryList.entries`."""
    return OPERATIONS.entries(
        operation_pages, scans, distinct, passthrough_columns
    ).withColumns(
        {
            "created_at": parse_time_text("start_text"),
            "completed_at": parse_time_text("end_text"),
            "performer_id": empty_to_null("performer_id"),
        }
    )


def attach_steps(operations: DataFrame, operation_details: DataFrame) -> DataFrame:
    """Add the steps from each deployment's latest details response, as one array per field."""
    return STEPS.attach_last_answers(
        operations, operation_details, "operation_id", "left"
    )


def flatten_deployment_steps(operations_with_steps: DataFrame) -> DataFrame:
    """Explode deployments with resolved stages, user and steps into one row per deployed item.

    A deployment with no steps, or whose details were not ingested, keeps one row with a null item.
    """
    has_step = F.isnotnull("step_pos")
    derived_columns = {
        "name_key": F.when(has_step, name_key("item_display_name")),
        "item_type": F.when(has_step, normalize_item_type("item_type")),
    }
    steps = STEPS.explode(operations_with_steps, "step_pos", keep_empty=True)
    return steps.withColumns(derived_columns).selectExpr(
        "scan_id",
        "triplet_name",
        "operation_id",
        "operation_status",
        "source_stage",
        "target_stage",
        "triggered_by",
        "created_at",
        "completed_at",
        "item_id",
        "item_display_name",
        "name_key",
        "item_type",
        "item_deploy_status",
        "pre_deployment_state",
        "scan_timestamp",
        *skew_bucket_columns(operations_with_steps),
    )


def filter_successful_deployments(steps: DataFrame) -> DataFrame:
    """Return the named steps of successful deployments, regardless of each step's own status."""
    return steps.where(f"operation_status = '{SUCCEEDED}' AND name_key != ''")


def _latest_non_null_sql(column: str) -> str:
    """Build SQL for the end time, id and ``value`` of the latest deployment with non-null ``column``."""
    deployment_struct = f"struct(completed_at, operation_id, {column} AS value)"
    return f"(max({deployment_struct}) FILTER (WHERE {column} IS NOT NULL))"


def last_promotion(successful_steps: DataFrame) -> DataFrame:
    """Return the latest promotion per scan and item, with a ``reached`` flag per downstream stage.

    Each column takes its latest non-null value independently, so ``promoted_by`` falls back to an
    older deployment if the latest one has no user. Stages are never null.
    """
    latest = _latest_non_null_sql("target_stage")
    aggregations = alias_expressions(
        last_promoted_at=f"{latest}.completed_at",
        promoted_to_stage=f"{latest}.value",
        promoted_from_stage=f"{_latest_non_null_sql('source_stage')}.value",
        promoted_by=f"{_latest_non_null_sql('triggered_by')}.value",
        operation_id=f"{latest}.operation_id",
        reached=stage_struct_sql("bool_or(target_stage = '{stage}')"),
    )
    return group_by_hash(successful_steps, SCAN_ITEM_KEY).agg(*aggregations)


def last_promotion_by_stage(successful_steps: DataFrame) -> DataFrame:
    """Return the latest non-null promotion values per scan, item and target stage."""
    latest = _latest_non_null_sql("source_stage")
    aggregations = alias_expressions(
        completed_at=f"{latest}.completed_at",
        triggered_by=f"{_latest_non_null_sql('triggered_by')}.value",
        source_stage=f"{latest}.value",
        operation_id=f"{latest}.operation_id",
    )
    return (
        group_by_hash(successful_steps, [*SCAN_ITEM_KEY, "target_stage"])
        .agg(*aggregations)
        .drop(KEY_HASH)
    )


def compute_deployment_stats(steps: DataFrame, scans: DataFrame) -> DataFrame:
    """Count each scan's deployments and its step rows with and without an item name."""
    counts = steps.groupBy("scan_id").agg(
        F.count_distinct("operation_id").alias("operations"),
        F.count("item_display_name").alias("named_rows"),
        F.count_if(F.col("item_display_name").isNull()).alias("unnamed_rows"),
    )
    return (
        scans.select("scan_id", "triplet_name")
        .join(counts, "scan_id", "left")
        .fillna(0)
    )
