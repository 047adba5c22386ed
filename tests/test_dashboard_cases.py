"""Test dashboard metrics against hand-computed results for data with nulls and duplicates."""

import pytest

from stagewarden.sources.schemas import INVENTORY_SCHEMA
from tests.support.landing import ScanFixtureBuilder, utc

ORPHAN = "ORPHANED_OBJECT"


@pytest.fixture
def exports():
    inventory = [
        ("a", "Prod", "Report", "Sales", "Synced", True, True, True, None),
        ("a", "Test", "Report", "Costs", "synced", False, True, True, True),
        (None, None, None, None, "Synced", None, True, False, True),
        ("b", "Prod", None, "sales", "Unsynced", False, False, True, False),
    ]
    violations = [
        *(
            ("a", "Prod", "SALES", ORPHAN, utc(f"2026-05-0{day}"))
            for day in (1, 1, 3, 9)
        ),
        ("a", "Prod", "Costs ", ORPHAN, utc("2026-05-08")),
        ("a", "Test", None, ORPHAN, None),
        ("c", "Prod", "costs", None, None),
        ("c", "Dev", "costs", "UNSYNCED", None),
    ]
    builder = ScanFixtureBuilder()
    columns = (
        "triplet_name",
        "workspace",
        "object_name",
        "violation_type",
        "detected_at",
    )
    builder.tables["inventory"] = [
        dict(zip(INVENTORY_SCHEMA.names, row)) for row in inventory
    ]
    builder.tables["violations"] = [dict(zip(columns, row)) for row in violations]
    return builder


def test_inventory_kpis_join_violations_by_name_across_triplets(answer, exports):
    assert answer("inventory_kpis", exports) == [
        (False, None, 1, 0, 1, 0, 0),
        (False, "a", 2, 1, 1, 1, 6),
        (False, "b", 1, 0, 0, 0, 4),
        (True, None, 4, 1, 2, 1, 8),
    ]


def test_workspace_compliance_counts_violations_once_for_matching_names_only(
    answer, exports
):
    rates = answer("workspace_compliance", exports)
    assert rates == [(None, 1, 0, 100.0), ("Prod", 2, 4, -100.0), ("Test", 1, 0, 100.0)]


def test_coverage_can_exceed_100_percent_and_is_null_without_dev(answer, exports):
    assert answer("environment_coverage", exports) == [
        (None, 0, 1, 0, None, None),
        ("a", 1, 2, 2, 200.0, 200.0),
        ("b", 0, 0, 1, None, None),
    ]


def test_null_violation_type_ranks_last_in_ties(answer, exports):
    shares = answer("violation_type_share", exports)
    assert shares == [
        (None, 1, 12.5, 3),
        (ORPHAN, 6, 75.0, 1),
        ("UNSYNCED", 1, 12.5, 2),
    ]


def test_heatmap_counts_null_type_as_other(answer, exports):
    assert answer("violation_heatmap", exports) == [
        ("a", 0, 6, 0, 0, "0", "4+", "0", "0"),
        ("c", 1, 0, 0, 1, "1-3", "0", "0", "1-3"),
    ]


def test_null_grouping_keys_are_distinct_from_totals(answer, exports):
    cells = answer("object_distribution", exports)
    assert [cell[2:] for cell in cells if cell[:2] == (None, None)] == [
        (False, False, 1),
        (False, True, 2),
        (True, False, 1),
        (True, True, 4),
    ]


def test_cube_counts_all_violations_only_when_unfiltered(answer, exports):
    cube = answer("slicer_kpi_cube", exports)
    by_has_violation = [(row[2], *row[6:]) for row in cube if row[3] and row[4]]
    assert by_has_violation == [
        (None, 4, 8, -100.0),
        ("No", 3, 6, -100.0),
        ("Yes", 1, 4, -300.0),
    ]


def test_filter_values_are_distinct_and_include_null(answer, exports):
    filter_values = answer("filter_values", exports)
    workspaces = [
        value
        for *slicer, value in filter_values
        if slicer == ["inventory", "workspace"]
    ]
    assert workspaces == [None, "Prod", "Test"] and len(filter_values) == 19


def test_selections_match_only_objects_in_same_triplet(answer, exports):
    for query in ("drill_through", "filtered_inventory"):
        assert answer(query, exports, "triplet_name object_name") == [("a", "Sales")]


def test_violation_age_is_measured_from_first_detection(answer, exports):
    assert answer("violation_aging", exports) == [
        ("a", ORPHAN, 6, 3, 1, 4.5, 8.0),
        ("c", None, 1, 1, 1, None, None),
        ("c", "UNSYNCED", 1, 1, 1, None, None),
    ]


def test_frequent_names_ignore_case_but_not_whitespace(answer, exports):
    names = answer("frequent_violating_names", exports)
    assert names == [("costs", 2), ("costs ", 1), ("sales", 4)]
