"""Running counts over streamed responses.

Events are deduplicated using Spark's state store. Each micro-batch counts only new events and
merges the counts into the output table, which has one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.functions.times import utc_date
from stagewarden.operators.deployments import flatten_operations
from stagewarden.sources import raw
from stagewarden.sources.landing import stream_table
from stagewarden.storage.folders import Folder
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import BucketedTable
from stagewarden.streaming.runner import run_stream
from stagewarden.vocabulary import FAILED, SUCCEEDED

ERROR_WINDOW = "30 minutes"
# HTTP status codes for rejected tokens and for rate limiting.
UNAUTHORIZED_STATUSES = (401, 403)
THROTTLED_STATUS = 429


def deduplicate_stream(events_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated event does not cause task skew. In a stream, ``current_timestamp`` returns the
    micro-batch timestamp, which stays the same on replay.
    """
    return (
        events_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*events_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _maintain_counts_table(
    events_df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    conditions: Mapping[str, Column],
    output: Folder,
    name: str,
    every: str | None,
) -> DataFrame:
    """Maintain the table ``name`` with per-key counts of distinct events meeting each condition.

    The table is bucketed by ``period_column``, so a batch of recent events rewrites few buckets.
    """
    counts = [
        F.count_if(condition).alias(column) for column, condition in conditions.items()
    ]
    sums = [F.sum(column).alias(column) for column in conditions]
    table = BucketedTable(output / name, period_column).create(
        events_df.groupBy(*keys).agg(*counts).schema
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.ledger.state.get("micro_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.folder.path} is ahead of its stream's checkpoint."
            )
        # Evaluate replayed batches too, so that the stream's state store is updated.
        increments_df = materialize(batch_df.groupBy(*keys).agg(*counts), output.spark)
        if batch_id > last_batch_id and (
            buckets := table.buckets.touched_by(increments_df)
        ):
            totals_df = (
                table.read_buckets(buckets)
                .union(increments_df)
                .groupBy(*keys)
                .agg(*sums)
            )
            table.replace_buckets(buckets, totals_df, micro_batch=batch_id)

    run_stream(deduplicate_stream(events_df), upsert_counts, output, name, every)
    return table.read()


def stream_deployment_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``deployment_counts``: completed deployments per day, deduplicated across scans."""
    pages_df = stream_table(spark, data_dir, "operation_pages", files_per_batch)
    status = F.col("operation_status")
    completed_df = (
        flatten_operations(pages_df, distinct=False)
        .where(status.isin(SUCCEEDED, FAILED))
        .select(
            "operation_id",
            "triplet_name",
            utc_date("completed_at").alias("end_date"),
            status,
        )
        .where("operation_id IS NOT NULL AND end_date IS NOT NULL")
    )
    conditions = {"succeeded": status == SUCCEEDED, "failed": status == FAILED}
    keys = ["triplet_name", "end_date"]
    output = resolve_output_folder(spark, output_dir)
    return _maintain_counts_table(
        completed_df, keys, "end_date", conditions, output, "deployment_counts", every
    )


def stream_fetch_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``fetch_errors``: counts of each error type per response kind and half hour."""
    parsed_df = raw.parse_responses(
        stream_table(spark, data_dir, "raw_responses", files_per_batch)
    )
    status = F.col("http_status")
    verdict = F.col("verdict")
    window_start = F.window("fetched_at", ERROR_WINDOW)["start"].alias("window_start")
    responses_df = parsed_df.select(
        "response_id", window_start, "kind", status, verdict
    )
    conditions = {
        "responses": F.lit(True),
        "failed": verdict == raw.FAILED,
        "unauthorized": status.isin(*UNAUTHORIZED_STATUSES),
        "throttled": status == THROTTLED_STATUS,
        "timed_out": status.isNull(),
        "malformed": verdict == raw.MALFORMED,
    }
    keys = ["window_start", "kind"]
    output = resolve_output_folder(spark, output_dir)
    return _maintain_counts_table(
        responses_df, keys, "window_start", conditions, output, "fetch_errors", every
    )
