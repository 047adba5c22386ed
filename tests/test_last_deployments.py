"""Test that looking up a flagged item's last deployment reads only the required history."""

from datetime import datetime

import pytest
from stagewarden.operators import deployments
from stagewarden.plans.audit import audit_current_scans
from tests.support.landing import Deployment, ScanFixtureBuilder
from tests.support.results import collect_sorted_tuples


def test_details_of_unflagged_triplets_are_pruned_before_sort_and_join(
    spark, tmp_path, monkeypatch
):
    def attach_steps_spy(operations, details):
        joined_scan_ids.update(collect_sorted_tuples(details, "scan_id"))
        return original_attach_steps(operations, details)

    builder = ScanFixtureBuilder()
    prod_deployments = [Deployment("costs", "Prod", "2026-03-20")]
    for scan_id, triplet in ((1, "flagged"), (2, "clean"), (1000, "flagged")):
        builder.scan(scan_id, triplet, "2026-03-21", deployments=prod_deployments)
    builder.scan(3, "flagged", "2026-05-10", prod="costs").scan(
        4, "clean", "2026-05-10"
    )
    audit = audit_current_scans(spark, builder.land(tmp_path))
    findings_df = audit.findings
    joined_scan_ids = set()
    original_attach_steps = deployments.attach_steps
    monkeypatch.setattr(deployments, "attach_steps", attach_steps_spy)
    assert collect_sorted_tuples(
        audit.traced(findings_df), "v4_last_deployed_prod"
    ) == [(datetime(2026, 3, 20),)]
    assert joined_scan_ids == {(1,), (1000,)}
