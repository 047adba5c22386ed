"""Test ties, nulls and boundary cases in multi-scan queries against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support.landing import Deployment, ScanFixtureBuilder


def may_datetime(day, hour=0):
    return datetime(2026, 5, day, hour)


def build_deployment_scan(*specs):
    """Build a scan with one deployment per (items, stage, day in May[, status]) tuple."""
    deployments = [
        Deployment(items, stage, f"2026-05-{day:02d}", *rest)
        for items, stage, day, *rest in specs
    ]
    return ScanFixtureBuilder().scan(9, "a", "2026-05-30", deployments=deployments)


@pytest.fixture
def relapsing():
    """Build scans in which an item is uncommitted, then also in Prod, then absent, then uncommitted again."""
    return (
        ScanFixtureBuilder()
        .scan(7, "a", "2026-05-01", {"x": "Uncommitted"})
        .scan(2, "a", "2026-05-02", {"x": "Uncommitted"}, prod="x")
        .scan(3, "a", "2026-05-02")
        .scan(4, "a", "2026-05-03", prod="x", finished=False)
        .scan(5, "a", "2026-05-04", {"x": "Uncommitted", "y": "Committed"})
        .scan(6, "b", "2026-05-02T23:59", prod="x")
    )


def test_transitions_order_usable_scans_by_time_then_id(answer, relapsing):
    columns = "scan_id previous_scan_id previous_severity severity transition"
    assert answer("finding_transitions", relapsing, columns) == [
        (2, 7, "LOW", "CRITICAL", "escalated"),
        (3, 2, "CRITICAL", "NONE", "resolved"),
        (5, 3, "NONE", "LOW", "opened"),
    ]


def test_violation_episode_ends_at_next_clean_scan(answer, relapsing):
    assert answer("violation_episodes", relapsing) == [
        ("a", "x", 1, may_datetime(1), may_datetime(2), 2, "CRITICAL", 24.0),
        ("a", "x", 2, may_datetime(4), None, 1, "LOW", 0.0),
        ("b", "x", 1, datetime(2026, 5, 2, 23, 59), None, 1, "CRITICAL", 0.0),
    ]


def test_promotion_history_uses_latest_scan_reporting_success(answer):
    builder = build_deployment_scan(
        ("x X", "Prod", 10), ("y", "Prod", 11, "Failed"), ("z", "Gone", 12)
    )
    repeated_deployments = [Deployment("x X", "Prod", "2026-05-10", by=None)]
    builder.scan(10, "a", "2026-05-30", deployments=repeated_deployments)
    builder.scan(
        11, "a", "2026-05-31", deployments=repeated_deployments, failing=["stage_lists"]
    )
    history = answer("promotion_history", builder, "name_key target_stage triggered_by")
    assert history == [("x", "Prod", None)]


def test_simultaneous_test_promotion_covers_only_one_prod_release(answer):
    builder = build_deployment_scan(
        ("x", "Test", 5), ("x y", "Prod", 5), ("x", "Prod", 6), ("y", "Test", 7)
    )
    columns = "name_key completed_at last_test_at previous_prod_at reason"
    assert answer("prod_without_test", builder, columns) == [
        ("x", may_datetime(6), may_datetime(5), may_datetime(5), "not_retested"),
        ("y", may_datetime(5), None, None, "never_tested"),
    ]


def test_promotion_chain_links_only_strictly_earlier_promotions(answer):
    builder = build_deployment_scan(
        ("x", "Test", 3), ("x z", "Test", 3), ("y", "Test", 5), ("x y", "Prod", 5)
    )
    assert answer(
        "promotion_chains", builder, "name_key hops origin_operation_id from_dev"
    ) == [
        ("x", 2, "x z to Test at 2026-05-03", True),
        ("y", 1, "x y to Prod at 2026-05-05", False),
    ]


def test_dirty_check_uses_latest_scan_at_or_before_promotion(answer):
    builder = build_deployment_scan(
        ("x", "Test", 2), ("x y", "Test", 5), ("x", "Prod", 6)
    )
    builder.scan(2, "a", "2026-05-05", {"x": "Uncommitted"}).scan(1, "a", "2026-05-05")
    assert answer(
        "dirty_at_promotion", builder, "name_key scan_id evidence_age_hours was_dirty"
    ) == [
        ("x", None, None, None),
        ("x", 2, 0.0, True),
        ("x", 2, 24.0, True),
        ("y", 2, 0.0, False),
    ]


def test_commits_match_promotions_at_or_after_commit_time(answer):
    builder = build_deployment_scan(("x y", "Prod", 10), ("x", "Test", 12))
    builder.commit("c1", "2026-05-10", "/x.R", email="ANN")
    builder.commit("c0", "2026-05-10", "/x.R", email="bo")
    builder.commit("c2", "2026-05-08", "/y.R", email="ann").commit(
        "c3", "2026-05-09", "/y.R"
    )
    builder.commit("c4", None, "/y.R", email="ann")
    assert answer("self_promoted_changes", builder, "name_key commit_id") == [
        ("x", "c1")
    ]
    assert answer(
        "commit_to_prod_lead_time", builder, "commit_id hours_to_test hours_to_prod"
    ) == [
        ("c0", 48.0, 0.0),
        ("c1", 48.0, 0.0),
        ("c2", None, 48.0),
        ("c3", None, 24.0),
    ]


def test_failure_recovery_uses_strictly_later_success_across_weeks(answer):
    sunday_deployments = [("x", "Prod", 10, "Failed"), ("y", "Prod", 10)]
    builder = build_deployment_scan(
        *sunday_deployments, ("x", "Prod", 11), ("x", "Test", 11, "Running")
    )
    assert answer("deployment_reliability", builder) == [
        ("a", "Prod", date(2026, 5, 4), 2, 1, 1, 50.0, 1, 24.0),
        ("a", "Prod", date(2026, 5, 11), 1, 1, 0, 0.0, 0, None),
        ("a", "Test", date(2026, 5, 11), 1, 0, 0, None, 0, None),
    ]


def test_commit_message_compliance_requires_exact_ticket_format(answer):
    builder = build_deployment_scan().commit(
        "0", None, email="ann", comment="reworded later"
    )
    for index, comment in enumerate(
        ["O2-1: x", " OPS-1: x", "OPS-1:  ", "2O-1: x", None]
    ):
        builder.commit(str(index), None, email="Ann", comment=comment)
    assert answer("commit_message_compliance", builder) == [("a", "ann", 5, 1, 20.0)]


def test_renames_create_new_versions_and_group_transitively(answer):
    builder = ScanFixtureBuilder()
    for day, items in enumerate(
        [{"1": "b"}, {"1": "b"}, {"1": "c"}, {"2": "c"}, {"2": "a"}], 1
    ):
        entries = [
            {"id": item_id, "display_name": name} for item_id, name in items.items()
        ]
        builder.scan(day, "t", f"2026-05-0{day}").respond(
            "item_pages", stage="Prod", entries=entries
        )
    assert answer(
        "downstream_item_versions", builder, "item_id valid_from valid_to end_reason"
    ) == [
        ("1", may_datetime(1), may_datetime(3), "changed"),
        ("1", may_datetime(3), may_datetime(4), "removed"),
        ("2", may_datetime(4), may_datetime(5), "changed"),
        ("2", may_datetime(5), None, None),
    ]
    assert answer("item_rename_groups", builder) == [
        ("t", name, "a", 3) for name in "abc"
    ]


def test_release_bundles_use_only_prod_deployments(answer):
    builder = build_deployment_scan(
        ("c b", "Prod", 1), ("b a", "Prod", 2), ("d", "Prod", 3), ("a d", "Test", 4)
    )
    bundled_rows = [("a", name, "a", 3, 2) for name in "abc"]
    assert answer("release_bundles", builder) == [*bundled_rows, ("a", "d", "d", 1, 1)]
