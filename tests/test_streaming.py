"""Test that streams match batch results regardless of arrival order, micro-batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stagewarden.storage.folders import Folder
from stagewarden.storage.ledger import TransactionLog
from stagewarden.streaming import counters, git_drift, missing_details, scans
from tests.support.landing import ScanFixtureBuilder
from tests.support.results import collect_sorted_tuples

# Each entry is (streaming job, streaming source tables, sink table).
STREAMS = [
    (scans.refresh_on_arrival, ["scan_runs"], "facts"),
    (scans.stream_critical_alerts, ["scan_runs"], "alert_outbox"),
    (counters.stream_deployment_counts, ["operation_pages"], "deployment_counts"),
    (counters.stream_fetch_errors, ["raw_responses"], "fetch_errors"),
    (git_drift.stream_git_drift, ["git_status_pages"], "git_drift"),
    (
        missing_details.stream_missing_details,
        ["operation_pages", "operation_details"],
        "unanswered_listings",
    ),
]


def test_stream_fails_when_counts_table_is_ahead_of_checkpoint(
    spark, tmp_path, output_dir
):
    builder = ScanFixtureBuilder().scan(1, "a", "2026-05-01")
    counters.stream_deployment_counts(spark, builder.land(tmp_path), output_dir)
    TransactionLog(Folder(spark, output_dir) / "deployment_counts").record(
        micro_batch=7
    )
    data_dir = builder.scan(2, "a", "2026-05-02").land(tmp_path)
    with pytest.raises(Exception, match="ahead of its stream's checkpoint"):
        counters.stream_deployment_counts(spark, data_dir, output_dir)


def test_scheduled_stream_processes_new_pages_until_stopped(
    spark, tmp_path, output_dir
):
    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while (
            TransactionLog(Folder(spark, output_dir) / "git_drift").state.get(
                "version", 0
            )
            < count
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    builder = ScanFixtureBuilder().scan(1, "a", "2026-05-01", {"sales": "Uncommitted"})
    data_dir = builder.land(tmp_path)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            git_drift.stream_git_drift, spark, data_dir, output_dir, "1 second"
        )
        try:
            wait_for_batches(1)
            builder.scan(2, "a", "2026-05-02").land(tmp_path)
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(stream_future.result(), "name_key", "still_dirty") == [
        ("sales", False)
    ]


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_responses.parquet"):
        counters.stream_fetch_errors(spark, str(tmp_path))
