"""Features that are available when a deployment starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.lanes import SKEW_BUCKET, gather, plan_colocated_buckets
from stagewarden.functions.text import normalize_item_type
from stagewarden.functions.times import HOUR, floor_div, utc_date
from stagewarden.operators.deployments import STEPS

# First and last hour of the working day in UTC, inclusive.
WORKING_HOURS = (7, 18)

DEPLOYMENT_KEY = ["operation_id", "triplet_name"]


def _join_scan_manifests(details: DataFrame, scans: DataFrame) -> DataFrame:
    """Join details to manifests, colocated by triplet so cross-scan duplicates combine locally."""
    scan_keys = union_by_name(
        df.select("scan_id", "triplet_name") for df in (details, scans)
    )
    buckets, large_scan_ids, bucket_by = plan_colocated_buckets(
        scan_keys, "scan_id", "triplet_name"
    )
    is_large = F.col("scan_id").isin(large_scan_ids)
    join_inputs = [
        (
            gather(details.where(~is_large), bucket_by, buckets),
            gather(scans, bucket_by, buckets),
        )
    ]
    if large_scan_ids:
        join_inputs.append((details.where(is_large), scans.where(is_large)))
    return union_by_name(
        skew_join(df.drop("triplet_name"), manifests, ["scan_id"], "inner").drop(
            SKEW_BUCKET
        )
        for df, manifests in join_inputs
    )


def _summarize_planned_items(
    operation_details: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return each deployment's step count and distinct item types from its latest details."""
    details = STEPS.split(operation_details).select(
        "scan_id",
        "triplet_name",
        "operation_id",
        "response_id",
        F.coalesce(F.array_size("item_type"), F.lit(0)).alias("steps"),
        F.transform(F.array_distinct("item_type"), normalize_item_type).alias(
            "item_types"
        ),
    )
    latest_plan = F.max(
        F.struct("as_of", "scan_id", "response_id", "steps", "item_types")
    )
    return (
        _join_scan_manifests(details, scans)
        .groupBy(*DEPLOYMENT_KEY)
        .agg(latest_plan.alias("plan"))
        .select(*DEPLOYMENT_KEY, "plan.steps", "plan.item_types")
    )


def build_deployment_features(
    deployment_log: DataFrame, operation_details: DataFrame, scans: DataFrame
) -> DataFrame:
    """Build size, item type and timing features for logged deployments; unknown values are null.

    End times and step statuses are excluded to avoid target leakage.
    """
    hour = F.pmod(floor_div(F.unix_micros("created_at"), HOUR), F.lit(24))
    return deployment_log.join(
        _summarize_planned_items(operation_details, scans), DEPLOYMENT_KEY, "left"
    ).select(
        "triplet_name",
        "operation_id",
        "operation_status",
        "source_stage",
        "target_stage",
        "performer_id",
        "created_at",
        hour.alias("start_hour"),
        (~hour.between(*WORKING_HOURS)).alias("off_hours"),
        (F.weekday(utc_date("created_at")) >= 5).alias("on_weekend"),
        "steps",
        "item_types",
    )
