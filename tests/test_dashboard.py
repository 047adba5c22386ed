"""Test the dashboard's table relationships, data import and tables derived from scans."""

from datetime import datetime

import pytest

from stagewarden.jobs.dashboard import (
    build_compliance_tables,
    export_dashboard_pages,
    refresh_compliance_model,
)
from stagewarden.operators.compliance_model import apply_filters
from stagewarden.plans.dashboard import queries as dashboard
from stagewarden.sources.compliance import read_compliance_table, read_compliance_tables
from stagewarden.sources.schemas import INVENTORY_SCHEMA
from tests.support.landing import Deployment, ScanFixtureBuilder, write_tables
from tests.support.results import (
    collect_rows,
    read_sorted_tuples,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    columns = ("triplet_name", "workspace", "object_name", "violation_type")
    inventory = [("a", "Dev", "Sales"), ("b", "Prod", "Costs")]
    violations = [
        ("a", "Prod", "SALES", "UNSYNCED"),
        ("b", "Dev", "sales", "UNSYNCED"),
        ("b", "Prod", "Costs ", "ORPHANED_OBJECT"),
    ]
    tables = {"inventory": inventory, "violations": violations}
    rows = {
        name: [dict(zip(columns, row)) for row in table]
        for name, table in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("dashboard"), rows)


@pytest.mark.parametrize(
    ("on_inventory", "on_violations", "objects", "reports"),
    [
        ({}, {}, ["Costs", "Sales"], ["Costs ", "SALES", "sales"]),
        ({"workspace": []}, {"workspace": ["Dev"]}, ["Costs", "Sales"], ["sales"]),
        ({"triplet_name": ["a"]}, {}, ["Sales"], ["SALES", "sales"]),
        (
            {"workspace": ["Dev", "Prod"]},
            {"triplet_name": ["b"]},
            ["Costs", "Sales"],
            ["sales"],
        ),
        ({"has_violation": ["No"]}, {}, ["Costs"], []),
        ({"has_violation": ["Yes"]}, {"triplet_name": ["b"]}, ["Sales"], ["sales"]),
    ],
)
def test_inventory_filters_propagate_to_violations_by_name_only(
    spark, data_dir, on_inventory, on_violations, objects, reports
):
    filtered_dfs = apply_filters(
        *read_compliance_tables(spark, data_dir), on_inventory, on_violations
    )
    names = [
        [name for (name,) in collect_sorted_tuples(df, "object_name")]
        for df in filtered_dfs
    ]
    assert names == [objects, reports]


def test_rejects_unknown_slicers_and_scalar_values(spark, data_dir):
    with pytest.raises(ValueError, match="no slicer 'sync_state'"):
        dashboard.apply_filters(spark, data_dir, {"sync_state": ["Synced"]})
    with pytest.raises(TypeError, match="list of values"):
        dashboard.apply_filters(spark, data_dir, {"workspace": "Dev"})


def test_rates_can_be_negative_and_type_ties_break_alphabetically(spark, data_dir):
    assert collect_sorted_tuples(dashboard.executive_kpis(spark, data_dir)) == [
        (2, 3, 1, -50.0)
    ]
    assert [
        tuple(row) for row in dashboard.triplet_health(spark, data_dir).collect()
    ] == [
        ("b", 2, "ORPHANED_OBJECT", 0.0, -100.0),
        ("a", 1, "UNSYNCED", 50.0, 0.0),
    ]


@pytest.mark.parametrize(
    "query", [dashboard.violations_detail, dashboard.inventory_detail]
)
def test_detail_tables_are_sorted_by_triplet(spark, sample_dir, query):
    triplets = [
        row["triplet_name"] or "" for row in collect_rows(query(spark, sample_dir))
    ]
    assert triplets == sorted(triplets)


def test_export_is_cast_to_declared_schema(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/inventory.parquet").selectExpr(
        "* EXCEPT (exists_in_git, last_modified)",
        "1 AS exists_in_git",
        "TIMESTAMP_NTZ '2026-05-01 08:30:00' AS last_modified",
        "'x' AS extra",
    ).write.parquet(f"{tmp_path}/inventory.parquet")
    inventory_df = read_compliance_table(spark, str(tmp_path), "inventory")
    assert inventory_df.schema == INVENTORY_SCHEMA
    assert collect_sorted_tuples(inventory_df)[0][-2:] == (
        True,
        datetime(2026, 5, 1, 8, 30),
    )


def test_missing_column_error_includes_column_name(spark, data_dir, tmp_path):
    inventory_df = spark.read.parquet(f"{data_dir}/inventory.parquet")
    inventory_df.drop("exists_in_git").write.parquet(f"{tmp_path}/inventory.parquet")
    with pytest.raises(
        ValueError, match="inventory .* lacks the columns exists_in_git"
    ):
        refresh_compliance_model(spark, str(tmp_path))


def test_dashboard_runs_on_tables_derived_from_scans(spark, tmp_path, output_dir):
    builder = ScanFixtureBuilder().scan(1, "a", "2026-04-01", prod="gone")
    builder.scan(
        2,
        "a",
        "2026-05-01",
        {
            "clean": "Committed",
            "dirty": "Uncommitted",
            "draft": "New",
            "remote": "Incoming",
        },
        test="dirty quiet",
        prod="clean dirty stray",
        deployments=[Deployment("dirty quiet", "Test", "2026-04-20")],
    )
    build_compliance_tables(spark, builder.land(tmp_path), output_dir)
    inventory_df, violations_df = read_compliance_tables(spark, output_dir)
    assert collect_sorted_tuples(
        violations_df, "object_name", "workspace", "violation_type"
    ) == [
        ("dirty", "Dev", "UNSYNCED"),
        ("dirty", "Test", "UNCOMMITTED_PROMOTION"),
        ("draft", "Dev", "UNSYNCED"),
        ("quiet", "Test", "ORPHANED_OBJECT"),
        ("remote", "Dev", "UNSYNCED"),
        ("stray", "Prod", "ORPHANED_OBJECT"),
    ]
    locations = ("dev", "git", "test", "prod")
    locations_by_object = {
        row["object_name"]: " ".join(
            location for location in locations if row[f"exists_in_{location}"]
        )
        for row in collect_rows(inventory_df)
    }
    assert locations_by_object == {
        "clean": "dev git prod",
        "dirty": "dev git test prod",
        "draft": "dev",
        "quiet": "test",
        "remote": "git",
        "stray": "prod",
    }
    assert collect_sorted_tuples(dashboard.executive_kpis(spark, output_dir))[0][
        :3
    ] == (9, 6, 2)


def test_orphan_detection_uses_item_history_when_git_lists_only_changes(
    spark, tmp_path, output_dir
):
    deployments = [Deployment("promoted", "Prod", "2025-01-01")]
    commits = {"committed": "2025-01-01"}
    builder = ScanFixtureBuilder().scan(
        1, "a", "2026-01-01", {"edited": "New"}, "", "", deployments, commits
    )
    build_compliance_tables(spark, builder.land(tmp_path), output_dir)
    builder.scan(2, "a", "2026-05-01", prod="promoted committed edited stray")
    builder.scan(3, "b", "2026-05-01", prod="committed")
    build_compliance_tables(spark, builder.land(tmp_path), output_dir)
    orphans = read_sorted_tuples(
        f"{output_dir}/violations.parquet", "triplet_name", "object_name"
    )
    assert orphans == [("a", "stray"), ("b", "committed")]
    assert len(read_sorted_tuples(f"{output_dir}/inventory.parquet")) == 5


def test_extract_paths_are_stable_across_refreshes(
    spark, data_dir, empty_dir, output_dir
):
    for input_dir in (empty_dir, data_dir):
        export_dashboard_pages(spark, input_dir, output_dir)
        refresh_compliance_model(spark, input_dir, output_dir)
    assert read_sorted_tuples(f"{output_dir}/extracts/executive_kpis") == [
        (2, 3, 1, -50.0)
    ]
    assert read_sorted_tuples(f"{output_dir}/model/inventory", "has_violation") == [
        ("No",),
        ("Yes",),
    ]


def test_each_detail_page_applies_only_its_own_slicers(spark, data_dir):
    def collect_visuals(*filters):
        pages_df = dashboard.slice_detail_pages(spark, data_dir, *filters)
        details_df = pages_df.where("object_name IS NOT NULL")
        totals_df = pages_df.where("is_total OR (all_types AND all_workspaces)")
        return (
            collect_sorted_tuples(
                details_df, "object_name", "violation_flag", "dev_mark"
            ),
            collect_sorted_tuples(
                totals_df, "visual", "total_objects", "total_violations", "object_count"
            ),
        )

    assert collect_visuals(
        {"workspace": ["Dev"]}, {"violation_type": ["ORPHANED_OBJECT"]}
    ) == (
        [("Costs ", None, "✗"), ("Sales", "UNSYNCED", None)],
        [("inventory_kpis", 1, 2, None), ("object_distribution", None, None, 1)],
    )
    details, totals = collect_visuals({}, {"triplet_name": ["a"]})
    assert [row[0] for row in details] == ["Costs", "SALES", "Sales"]
    assert totals == [
        ("inventory_kpis", 2, 3, None),
        ("object_distribution", None, None, 2),
    ]


def test_derived_orphans_reconcile_with_derived_inventory(
    spark, hostile_dir, output_dir
):
    build_compliance_tables(spark, hostile_dir, output_dir)
    outcomes_df = (
        dashboard.reconcile_orphans(spark, output_dir).select("outcome").distinct()
    )
    assert collect_sorted_tuples(outcomes_df) == [("confirmed",)]
