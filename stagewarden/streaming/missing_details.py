"""Track listed deployments with missing details, whose items would wrongly appear unverified.

A stream-stream outer join requires a watermark, which would drop late rows and delay the latest
listings. Instead, the two streams are unioned and joined against persisted tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.functions.times import HOUR, floor_div, within_lookback
from stagewarden.operators.deployments import flatten_operations
from stagewarden.operators.responses import is_successful_response
from stagewarden.operators.scans import build_scan_range_filter
from stagewarden.sources.landing import stream_table
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import AppendOnlyTable, BucketedTable
from stagewarden.streaming.runner import run_stream
from stagewarden.vocabulary import LOOKBACK_DAYS

# Maximum delay, in microseconds, between listing a deployment and fetching its details.
RESPONSE_TIMEOUT = HOUR // 2

REQUEST_KEY = ("scan_id", "operation_id")


def get_recent_operations(operation_pages: DataFrame, lookback_days: int) -> DataFrame:
    """Return the listed deployments recent enough for their details to be requested."""
    return (
        flatten_operations(operation_pages, distinct=False)
        .where("operation_id IS NOT NULL")
        .where(within_lookback("created_at", "fetched_at", lookback_days))
        .select(*REQUEST_KEY, F.col("fetched_at").alias("listed_at"))
    )


def get_detail_responses(operation_details: DataFrame) -> DataFrame:
    """Return the request key and fetch timestamp of each successful detail response."""
    responses = operation_details.where(is_successful_response())
    return responses.select(*REQUEST_KEY, F.col("fetched_at").alias("answered_at"))


def unanswered(listings: DataFrame, answered: DataFrame) -> DataFrame:
    """Return listings with no response between ``listed_at`` and ``listed_at + RESPONSE_TIMEOUT``.

    Timestamps are binned into slots of that length. Only the last response in a listing's slot and
    the first in the next slot need checking, so each listing joins to at most one row.
    """
    listed_at = F.unix_micros("listed_at")
    answered_at = F.unix_micros("answered_at")
    responses_by_slot = (
        answered.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            *REQUEST_KEY,
            (floor_div(answered_at, RESPONSE_TIMEOUT) - F.col("ahead")).alias("slot"),
        )
        .agg(
            F.max(F.when(F.col("ahead") == 0, answered_at)).alias("last_in_slot"),
            F.min(F.when(F.col("ahead") == 1, answered_at)).alias("first_in_next"),
        )
    )
    within_timeout = (F.col("last_in_slot") >= listed_at) | (
        F.col("first_in_next") <= listed_at + RESPONSE_TIMEOUT
    )
    listings_with_slot = listings.withColumn(
        "slot", floor_div(listed_at, RESPONSE_TIMEOUT)
    )
    joined = skew_join(listings_with_slot, responses_by_slot, [*REQUEST_KEY, "slot"])
    return joined.where(~within_timeout.eqNullSafe(True)).select(*listings.columns)


def stream_missing_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Maintain ``unanswered_listings``: the listed deployments with no detail response yet."""
    output_folder = resolve_output_folder(spark, output_dir)
    pages = stream_table(spark, data_dir, "operation_pages", files_per_batch)
    details = stream_table(spark, data_dir, "operation_details", files_per_batch)
    listings = get_recent_operations(pages, lookback_days)
    responses = get_detail_responses(details)
    pending_table = BucketedTable(
        output_folder / "unanswered_listings", "scan_id"
    ).create(listings.schema)
    responses_table = AppendOnlyTable(output_folder / "detail_answers").create(
        responses.schema
    )

    def reconcile_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct(), spark)
        responses_table.append(
            batch_df.where("answered_at IS NOT NULL").select(*responses.columns)
        )
        new_listings = batch_df.where("listed_at IS NOT NULL").select(*listings.columns)
        buckets = pending_table.buckets.touched_by(batch_df)
        candidates = pending_table.read_buckets(buckets).union(new_listings).distinct()
        # Only responses from this batch's scans can resolve a pending listing.
        relevant_responses = responses_table.read().where(
            build_scan_range_filter(batch_df)
        )
        pending_table.replace_buckets(
            buckets, unanswered(candidates, relevant_responses)
        )

    run_stream(
        union_by_name([listings, responses]),
        reconcile_batch,
        output_folder,
        "missing_details",
        every,
    )
    return pending_table.read()
