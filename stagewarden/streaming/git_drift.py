"""Streaming job that tracks Git drift: Dev items observed with uncommitted changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.functions.grading import classify_sync_state
from stagewarden.functions.text import name_key
from stagewarden.operators.items import GIT_CHANGES
from stagewarden.sources.landing import stream_table
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import BucketedTable
from stagewarden.streaming.runner import run_stream
from stagewarden.vocabulary import TRIPLET_ITEM_KEY, UNCOMMITTED


def extract_drift_observations(git_status_pages: DataFrame) -> DataFrame:
    """Return one row per Git status entry, with an empty ``name_key`` unless it is uncommitted.

    Empty pages also produce a row, to record that a scan ran and found no changes.
    """
    entries = GIT_CHANGES.explode(GIT_CHANGES.split(git_status_pages), keep_empty=True)
    sync_state = classify_sync_state(
        "workspace_change", "remote_change", "conflict_type"
    )
    dirty_name_key = F.when(
        sync_state == UNCOMMITTED, name_key("item_display_name")
    ).otherwise("")
    return entries.select(
        "scan_id",
        "triplet_name",
        dirty_name_key.alias("name_key"),
        F.col("fetched_at").alias("first_at"),
        F.col("fetched_at").alias("last_at"),
    )


def aggregate_observations(observations: DataFrame) -> DataFrame:
    """Return the first and last observation timestamps for each scan and item."""
    return observations.groupBy("scan_id", *TRIPLET_ITEM_KEY).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def find_drifting_items(observations: DataFrame) -> DataFrame:
    """Return each item ever observed as uncommitted, and whether it still is in the latest scan.

    Expects the output of ``aggregate_observations``.
    """
    latest_scans = observations.groupBy("triplet_name").agg(
        F.max(F.struct("last_at", "scan_id"))["scan_id"].alias("newest_scan_id")
    )
    return (
        skew_join(observations.where("name_key != ''"), latest_scans, ["triplet_name"])
        .groupBy(*TRIPLET_ITEM_KEY)
        .agg(
            F.min("first_at").alias("first_dirty_at"),
            F.max("last_at").alias("last_dirty_at"),
            F.count("*").alias("dirty_scans"),
            F.bool_or(F.col("scan_id") == F.col("newest_scan_id")).alias("still_dirty"),
        )
    )


def stream_git_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``git_drift``: one row per Dev item ever seen uncommitted, with its current status.

    A single new page can change the status of every item in a triplet. Per-scan observations are
    therefore also stored, with the same bucketing, and used to recompute each affected bucket.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    observations = extract_drift_observations(
        stream_table(spark, data_dir, "git_status_pages", files_per_batch)
    )
    state_table = BucketedTable(
        output_folder / "git_drift_sightings", "triplet_name"
    ).declare(observations.schema)
    drift_table = BucketedTable(
        output_folder / "git_drift", "triplet_name", state_table.buckets.count
    )
    drift_table.declare(find_drifting_items(state_table.read_buckets([])).schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates = materialize(aggregate_observations(batch_df), spark)
        if buckets := state_table.buckets.touched_by(updates):
            state_table.replace_buckets(
                buckets,
                aggregate_observations(
                    state_table.read_buckets(buckets).union(updates)
                ),
            )
            drift_table.replace_buckets(
                buckets, find_drifting_items(state_table.read_buckets(buckets))
            )

    run_stream(observations, upsert_batch, output_folder, "git_drift", every)
    return drift_table.create(drift_table.schema).read()
