"""Test a scan that exercises every rule against hand-computed results."""

import json
from datetime import datetime

import pytest
from stagewarden.plans.audit import Audit, Policy
from stagewarden.plans.diagnostics import queries as diagnostics
from stagewarden.plans.scanning import queries as scanning
from stagewarden.sources.landing import Landing
from tests.support.landing import Deployment, ScanFixtureBuilder
from tests.support.results import collect_rows, collect_sorted_tuples

AS_OF = "2026-03-10 12:00"
FLAGS = {
    "v1_uncommitted_in_dev": "v1",
    "v2_promoted_while_dirty": "v2",
    "v3_modified_after_commit": "v3",
    "v4_direct_edit_test": "test",
    "v4_direct_edit_prod": "prod",
    "pending_promotion": "pending",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    uncommitted_items = dict.fromkeys(
        ["alpha", "bravo", "charlie", "delta"], "Uncommitted"
    )
    committed_items = dict.fromkeys(["foxtrot", "golf", "india"], "Committed")
    builder = ScanFixtureBuilder().scan(
        1,
        "finance",
        AS_OF,
        dev={**uncommitted_items, **committed_items, "hotel": "Conflict"},
        test="bravo charlie delta echo foxtrot HOTEL india",
        prod="charlie ECHO golf juliet",
        deployments=[
            Deployment("bravo foxtrot india", "Test", "2026-03-01"),
            Deployment("charlie", "Prod", "2026-03-02"),
            Deployment("delta", "Test", "2026-03-01", status="Failed"),
            Deployment("golf", "Prod", "2026-01-15"),
            Deployment("hotel", "Test", "2026-03-01", step_status="Failed"),
            Deployment("india", "Test", "2026-03-06", by=None),
            Deployment("juliet", "Prod", "2026-03-04"),
        ],
        commits={
            "echo": "2026-03-03",
            "foxtrot": "2026-03-05",
            "golf": "2026-03-05",
            "india": "2026-03-06",
        },
    )
    return builder.land(tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def findings(spark, data_dir):
    return {
        row["name_key"]: row
        for row in collect_rows(scanning.detect_violations(spark, data_dir))
    }


def test_flags_and_severities(findings):
    actual = {
        name: (row["severity"], *(label for flag, label in FLAGS.items() if row[flag]))
        for name, row in findings.items()
    }
    assert actual == {
        "alpha": ("LOW", "v1"),
        "bravo": ("MEDIUM", "v1", "v2"),
        "charlie": ("HIGH", "v1", "v2", "test"),
        "delta": ("MEDIUM", "v1", "test"),
        "echo": ("CRITICAL", "test", "prod"),
        "foxtrot": ("NONE", "pending"),
        "golf": ("CRITICAL", "prod", "pending"),
        "hotel": ("NONE",),
        "india": ("NONE",),
    }


def test_item_missing_from_dev_gets_one_placeholder_row(findings):
    echo = findings["echo"]
    assert (echo["item_display_name"], echo["git_sync_state"]) == ("echo", "Unknown")
    assert echo["last_commit_at"] is None
    assert echo["v4_note"].endswith("in last 30 days — unverified origin in Prod")


def test_null_promoted_by_falls_back_to_earlier_deployment(findings):
    india = findings["india"]
    assert (india["last_promoted_at"], india["promoted_by"]) == (
        datetime(2026, 3, 6),
        "ann",
    )


def test_diagnostics_report_v4_causes_and_false_negatives(spark, data_dir):
    causes_df = diagnostics.unverified_causes(spark, data_dir)
    assert collect_sorted_tuples(causes_df, "name_key", "stage", "cause") == [
        ("charlie", "Test", "other_stage_only"),
        ("delta", "Test", "not_succeeded"),
        ("echo", "Prod", "no_record"),
        ("echo", "Test", "no_record"),
        ("golf", "Prod", "no_record"),
    ]
    failed_steps_df = diagnostics.failed_step_promotions(spark, data_dir)
    assert collect_sorted_tuples(failed_steps_df, "name_key") == [("hotel",)]


def test_longer_lookback_verifies_older_deployments(spark, data_dir):
    unverified_df = scanning.unverified_downstream(
        spark, data_dir, Policy(lookback_days=60)
    )
    (row,) = collect_rows(unverified_df.where("stage = 'Prod'"))
    assert row["name_key"] == "echo" and "last 60 days" in row["v4_note"]


def test_lookback_window_includes_lower_bound_and_undated_deployments(spark, tmp_path):
    deployments = [
        Deployment("edge", "Prod", "2026-02-08T12:00:00Z"),
        Deployment("early", "Prod", "2026-02-08T11:59:59.999999Z"),
        Deployment("undated", "Prod", "n/a"),
    ]
    builder = ScanFixtureBuilder().scan(
        1, "a", AS_OF, prod="edge early undated", deployments=deployments
    )
    builder.scan(2, "b", AS_OF, prod="edge")
    unverified_df = scanning.unverified_downstream(spark, builder.land(tmp_path))
    assert collect_sorted_tuples(unverified_df, "triplet_name", "name_key") == [
        ("a", "early"),
        ("b", "edge"),
    ]


def test_nonstandard_stage_name_requires_alias(spark, tmp_path):
    deployments = [Deployment("sales", "Prod", "2026-03-01")]
    stage_names = ("Dev", "Test", "Production")
    builder = ScanFixtureBuilder().scan(
        1, "a", AS_OF, prod="sales", deployments=deployments, stage_names=stage_names
    )
    landing = Landing.at(spark, builder.land(tmp_path))
    assert Audit.of_all_scans(landing).unverified.count() == 1
    alias_policy = Policy(stage_aliases={"Production": "Prod"})
    assert Audit.of_all_scans(landing, alias_policy).unverified.count() == 0
