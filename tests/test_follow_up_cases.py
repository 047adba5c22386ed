"""Test incomplete lists, Git sync lag and violation ownership against hand-computed results."""

from datetime import datetime

from stagewarden.jobs.worklists import assign_violation_owners
from tests.support.landing import Deployment, ScanFixtureBuilder
from tests.support.results import read_sorted_tuples, collect_sorted_tuples


def test_unlisted_id_is_missing_if_seen_before_and_after_or_has_details(answer):
    deployments = [Deployment("x", "Test", "2026-04-30")]
    builder = ScanFixtureBuilder().scan(
        30, "a", "2026-05-01", prod="steady lost replaced early"
    )
    builder.scan(10, "a", "2026-05-02", prod="steady", deployments=deployments)
    builder.tables["operation_pages"][-1]["entries"] = []
    builder.respond(
        "item_pages", workspace_id="w", stage="Prod", entries=[{"id": None}]
    )
    builder.tables["item_pages"].append(builder.tables["item_pages"][-1])
    builder.scan(
        20, "a", "2026-05-02", prod="steady lost replaced late", finished=False
    )
    builder.scan(40, "b", "2026-05-09", prod="early")
    columns = "scan_id list_name listed_ids null_ids missing_ids looks_incomplete"
    list_stats = answer("find_incomplete_lists", builder, columns)
    assert len(list_stats) == 16 and [row for row in list_stats if any(row[2:])] == [
        (10, "operations", 0, 0, 1, True),
        (10, "prod_items", 1, 1, 2, True),
        (20, "prod_items", 4, 0, 0, False),
        (30, "prod_items", 4, 0, 0, False),
        (40, "prod_items", 1, 0, 0, False),
    ]


def test_sync_lag_streak_resets_on_unknown_state_and_ignores_aborted_scans(answer):
    builder = ScanFixtureBuilder()
    heads = {
        "behind": ["old", "", "old", "aborted", "older"],
        "caught up": ["old", "new"],
    }
    for triplet, history in heads.items():
        for day, head in enumerate(history, 1):
            failing = ["commit_pages"] if head == "aborted" else []
            builder.scan(
                len(builder.tables["scan_runs"]),
                triplet,
                f"2026-05-0{day}",
                failing=failing,
            )
            hashes = {
                "workspace_head": "new" if failing else head,
                "remote_commit_hash": "new",
            }
            builder.tables["git_status_pages"][-1].update(hashes)
            builder.respond(
                "git_status_pages", workspace_id="w", workspace_head="a later page"
            )
    assert answer("dev_sync_lag", builder) == [
        ("behind", 4, "older", "new", "behind", 2, datetime(2026, 5, 3), 48),
        ("caught up", 6, "new", "new", "in_sync", 0, None, None),
    ]


def test_owner_assignment_prefers_editor_to_committer_and_drops_resolved_items(
    spark, tmp_path, output_dir
):
    builder = ScanFixtureBuilder().scan(
        1, "b", "2026-05-01", {"sales": "Uncommitted"}, prod="costs stray"
    )
    builder.tables["git_status_pages"][0]["changes"][0]["modified_by"] = "\tANN "
    builder.commit("c1", "2026-04-29", "/sales.Report/a", email="bob")
    builder.commit("c2", "2026-04-30", "/costs.Report/a", email="Ann")
    builder.scan(2, "a", "2026-05-01", test="costs").commit(
        "c3", None, "/costs.R/a", email="ann"
    )
    assert collect_sorted_tuples(
        assign_violation_owners(spark, builder.land(tmp_path), output_dir)
    ) == [
        ("Unknown", "b", "Prod", "stray", "none", "CRITICAL", 1, 1),
        ("ann", "a", "Test", "costs", "commit", "MEDIUM", 1, 2),
        ("ann", "b", "Dev", "sales", "editor", "LOW", 1, 3),
        ("ann", "b", "Prod", "costs", "commit", "CRITICAL", 1, 1),
    ]
    assign_violation_owners(
        spark, builder.scan(3, "b", "2026-05-02").land(tmp_path), output_dir
    )
    stored_rows = read_sorted_tuples(
        f"{output_dir}/worklists", "owner", "triplet_name", "priority"
    )
    assert stored_rows == [("ann", "a", 1)]
