"""Archive superseded scans to keep the scheduled audit's input small."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.lanes import SKEW_BUCKET, gather, plan_skew_buckets
from stagewarden.algorithms.screening import bloom_prefilter
from stagewarden.jobs.landing_index import LandingIndex
from stagewarden.jobs.logs import PROMOTION_SOURCES, update_promotion_log
from stagewarden.jobs.publishing import row_counts
from stagewarden.operators.scans import (
    find_expired_scans,
    exclude_scans,
    filter_by_scans,
    compute_scan_verdicts,
)
from stagewarden.plans.audit import DEFAULT_POLICY, Policy
from stagewarden.session import run_concurrently
from stagewarden.sources.landing import ARCHIVED_PROMOTIONS, Landing
from stagewarden.sources.schemas import RESPONSE_KINDS, TABLE_SCHEMAS
from stagewarden.storage.folders import Folder
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import AppendOnlyTable, StoredTable, replace_tables

TIERS = ("live", "archive")
MANIFESTS = "scan_runs"
RESPONSES = tuple(kind.table for kind in RESPONSE_KINDS)


def _read_tier_or_empty(tier: Folder, name: str, template_df: DataFrame) -> DataFrame:
    table = StoredTable(tier / f"{name}.parquet")
    return table.read() if table.exists else template_df.limit(0)


def _latest_manifests(*newest_first: DataFrame) -> DataFrame:
    """Return the latest manifest per scan. A manifest changes if its scan completes later."""
    latest, *older = newest_first
    for manifests in older:
        latest = latest.unionByName(exclude_scans(manifests, latest))
    return latest


def _make_triplet_partitioner(
    response_keys: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that partitions responses by triplet, so similar scans compress well.

    Skewed triplets are spread across partitions by response ID.
    """
    buckets, skewed_triplets = plan_skew_buckets(response_keys, "triplet_name")
    triplet_hash = F.when(
        ~F.col("triplet_name").isin(skewed_triplets), F.xxhash64("triplet_name")
    )
    partition_key = F.coalesce(triplet_hash, "response_id")
    return lambda df: gather(df, partition_key, buckets)


def _deduplicate_new_responses(
    responses: DataFrame,
    scans: DataFrame,
    to_lanes: Callable[[DataFrame], DataFrame],
    target_table: AppendOnlyTable | None = None,
) -> DataFrame:
    """Return the deduplicated responses for ``scans`` that are not already in ``target_table``.

    ID matching is null-safe. Only key columns are joined to the scans. Response bodies are
    shuffled once, which also co-locates duplicates.
    """
    scan_key = {"_scan": F.zeroifnull("scan_id"), "_no_scan": F.isnull("scan_id")}
    target_scans = scans.withColumns(scan_key).select(*scan_key)
    candidates = bloom_prefilter(responses.withColumns(scan_key), target_scans, "_scan")
    ids = skew_join(
        candidates.select("response_id", "triplet_name", *scan_key),
        target_scans,
        [*scan_key],
        "left_semi",
    )
    if target_table:
        ids = target_table.unseen(ids, "response_id")
    bodies, selected_ids = (
        to_lanes(df).withColumn("_id", F.struct("response_id", *scan_key))
        for df in (candidates, ids)
    )
    return (
        bodies.join(
            selected_ids.select(SKEW_BUCKET, "_id").distinct().hint("shuffle_hash"),
            [SKEW_BUCKET, "_id"],
        )
        .dropDuplicates(["response_id", SKEW_BUCKET])
        .select(*responses.columns)
        .sortWithinPartitions("scan_id")
    )


def archive_old_scans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = 7,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Split the landing tables into ``live`` and ``archive`` data folders without data loss.

    A scan is archived once its triplet has a later usable scan and it is more than
    ``retention_days`` older than the newest scan overall. Responses are deduplicated, and the input
    is never modified. Rows are written to their new tier before being removed from the old one, so
    an interrupted run loses no data. Returns the tier and row count per table and scan.

    Promotions found in archived scans under ``policy`` are retained in a log in ``live``, so audits
    of that tier can still determine when an item was last deployed.
    """
    output = resolve_output_folder(spark, output_dir)
    source = Landing.at(spark, data_dir)
    incoming = Landing(lambda name: source[name].select(*TABLE_SCHEMAS[name].names))
    live, archive = (
        Landing(
            lambda name, tier=tier: _read_tier_or_empty(
                output / tier, name, incoming[name]
            )
        )
        for tier in TIERS
    )
    manifests = materialize(
        _latest_manifests(*(t[MANIFESTS] for t in (incoming, live, archive)))
    )
    all_responses = {
        name: union_by_name([incoming[name], live[name], archive[name]])
        for name in RESPONSES
    }
    verdicts = compute_scan_verdicts(
        Landing({**all_responses, MANIFESTS: manifests}.__getitem__)
    )
    expired_scans = materialize(
        find_expired_scans(materialize(verdicts), retention_days)
    )
    # A late-arriving failed page can abort a current scan, so earlier scans may need restoring.
    needs_restore = not exclude_scans(archive[MANIFESTS], expired_scans).isEmpty()
    response_keys = union_by_name(
        df.select("scan_id", "triplet_name") for df in all_responses.values()
    )
    live_scans = materialize(
        exclude_scans(response_keys.select("scan_id").distinct(), expired_scans)
    )
    partition_by_triplet = _make_triplet_partitioner(response_keys)

    def get_archive_table(name: str) -> AppendOnlyTable:
        return AppendOnlyTable(output / "archive" / f"{name}.parquet")

    def archive_and_get_live_responses(name: str) -> DataFrame:
        table = get_archive_table(name)
        recent = incoming[name].union(live[name])
        table.append(
            _deduplicate_new_responses(
                recent, expired_scans, partition_by_triplet, table
            )
        )
        return _deduplicate_new_responses(
            all_responses[name] if needs_restore else recent,
            live_scans,
            partition_by_triplet,
        )

    def remove_restored_responses(name: str) -> None:
        table = get_archive_table(name)
        table.replace(filter_by_scans(table.read(), expired_scans))

    live_tables = run_concurrently(spark, archive_and_get_live_responses, RESPONSES)
    archived_manifests = filter_by_scans(manifests, expired_scans)
    index = LandingIndex(
        (output / "archive").path, output, PROMOTION_SOURCES, archived_manifests
    )
    update_promotion_log(index, policy, output / "live" / ARCHIVED_PROMOTIONS)
    live_tables[MANIFESTS] = exclude_scans(manifests, expired_scans)
    replace_tables(
        output / "live", {f"{name}.parquet": df for name, df in live_tables.items()}
    )
    if needs_restore:
        run_concurrently(spark, remove_restored_responses, RESPONSES)
    get_archive_table(MANIFESTS).replace(archived_manifests)

    def count_tier_rows(tier: str) -> DataFrame:
        landing = Landing.at(spark, (output / tier).path)
        counts = row_counts(
            {name: landing[name] for name in live_tables}, "table_name", "scan_id"
        )
        return counts.select(
            "table_name", "scan_id", F.lit(tier).alias("tier"), "row_count"
        )

    return union_by_name(map(count_tier_rows, TIERS))
