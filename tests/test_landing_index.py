"""Test that scheduled runs process only new data. Old files are corrupted to prove they are not read."""

import json

import pytest

from stagewarden.jobs.findings_history import append_findings_history
from stagewarden.streaming.scans import refresh_on_arrival
from tests.support.faults import corrupt_files, list_response_files
from tests.support.landing import Deployment, ScanFixtureBuilder
from tests.support.results import collect_sorted_tuples


def add_scan(builder, scan_id, triplet, **options):
    day = f"2026-05-{scan_id:02d}"
    deployments = [Deployment("x", "Test", day)]
    commits = {f"item{scan_id}": day}
    return builder.scan(
        scan_id, triplet, day, {"x": "New"}, "", "y", deployments, commits, **options
    )


@pytest.mark.parametrize(
    "job",
    [
        append_findings_history,
        refresh_on_arrival,
    ],
)
def test_incremental_run_skips_files_of_rejected_and_processed_scans(
    spark, tmp_path, output_dir, job
):
    builder = add_scan(ScanFixtureBuilder(), 1, "a").scan(
        2, "without findings", "2026-05-01"
    )
    add_scan(builder, 9, "aborted", failing=["item_pages"])
    add_scan(builder, 8, "unfinished", finished=False)
    rows_before = collect_sorted_tuples(job(spark, builder.land(tmp_path), output_dir))
    corrupt_files(list_response_files(tmp_path))
    rows_after = collect_sorted_tuples(
        job(spark, add_scan(builder, 5, "new").land(tmp_path), output_dir)
    )
    added_rows = set(rows_after) - set(rows_before)
    assert set(rows_before) < set(rows_after) and all(
        "new" in row for row in added_rows
    )
