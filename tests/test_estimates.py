"""Test sketch estimates and fuzzy name matching against exact results."""

from collections import defaultdict

import pytest

from stagewarden.plans.diagnostics.queries import similar_name_matches
from stagewarden.plans.history.queries import (
    approx_active_items,
    approx_drift_quantiles,
)
from tests.support.brute_force import edit_distance
from tests.support.results import expected_rows, collect_rows, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_item_estimates_are_within_five_percent(spark, data_dir):
    changes_by_date = defaultdict(list)
    for row in expected_rows("commit_item_changes", data_dir):
        if row["committed_at"] and row["name_key"]:
            changes_by_date[row["committed_at"].date()].append(row)
    estimates = collect_rows(approx_active_items(spark, data_dir))
    assert sorted(row["commit_date"] for row in estimates) == sorted(changes_by_date)
    for row in estimates:
        for period, window_days in (("day", 1), ("7d", 7)):
            days = [
                day
                for day in changes_by_date
                if 0 <= (row["commit_date"] - day).days < window_days
            ]
            window_changes = [change for day in days for change in changes_by_date[day]]
            items = {
                (change["triplet_name"], change["name_key"])
                for change in window_changes
            }
            emails = {change["committed_by"] for change in window_changes} - {None}
            for metric, distinct_values in (
                ("items", items),
                ("authors", set(map(str.lower, emails))),
            ):
                assert row[f"{metric}_{period}"] == pytest.approx(
                    len(distinct_values), rel=0.05
                )


def test_similar_names_match_brute_force_within_two_edits(spark, data_dir):
    current_scan_ids = {
        row["scan_id"] for row in expected_rows("current_scans", data_dir)
    }
    deployed_names = defaultdict(list)
    for row in expected_rows("last_promotion_by_stage", data_dir):
        deployed_names[row["scan_id"], row["target_stage"]].append(row["name_key"])
    expected = {
        (row["triplet_name"], row["stage"], row["name_key"], deployed_name, distance)
        for row in expected_rows("unverified_downstream", data_dir)
        if row["scan_id"] in current_scan_ids and row["name_key"]
        for deployed_name in deployed_names[row["scan_id"], row["stage"]]
        if (distance := edit_distance(row["name_key"], deployed_name)) <= 2
    }
    assert collect_sorted_tuples(similar_name_matches(spark, data_dir)) == sorted(
        expected
    )
