"""Run a Structured Streaming query with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stagewarden.storage.folders import Folder
from stagewarden.storage.scratch import scratch_scope


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    output_folder: Folder,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> None:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and its batch ID.

    If ``trigger_interval`` is set (e.g. ``"30 minutes"``), the query runs on that interval until
    stopped. Otherwise it processes the available data and exits. Checkpoints are stored under
    ``output_folder``, so the next run resumes where this one stopped. Spark replays the last batch
    after a failure, so the handler must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option(
            "checkpointLocation", (output_folder / "checkpoints" / checkpoint_name).path
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
