"""Test shuffle volume. All scans and names are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest

from stagewarden.algorithms import lanes
from stagewarden.algorithms.graphs import find_chain_roots
from stagewarden.algorithms.ordering import AsOfEvents, as_of_join
from stagewarden.algorithms.similarity import edit_distance_join
from stagewarden.catalog import QUERIES
from stagewarden.storage.tables import StoredTable
from tests.support.landing import Deployment, ScanFixtureBuilder, create_df, utc
from tests.support.results import collect_sorted_tuples
from tests.support.shuffles import (
    count_shuffled_rows,
    capture_shuffles,
    collect_shuffles,
    without_broadcasts,
)

# Number of items in the busy_dir scan, each with one deployment and one commit.
ITEMS = 100


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    names = [f"item{index}" for index in range(ITEMS)]
    builder = ScanFixtureBuilder().scan(
        1,
        "a",
        "2026-05-03",
        dict.fromkeys(names, "Committed"),
        deployments=[Deployment(name, "Prod", "2026-05-02") for name in names],
        commits=dict.fromkeys(names, "2026-05-01"),
    )
    return builder.land(tmp_path_factory.mktemp("busy"))


def test_findings_shuffle_unskewed_scan_data_once(spark, busy_dir):
    assert (
        count_shuffled_rows(
            spark, lambda: QUERIES["detect_violations"](spark, busy_dir)
        )
        < 5 * ITEMS
    )


def test_promotion_is_shuffled_once_by_scan_and_once_by_deployment(spark, busy_dir):
    assert (
        count_shuffled_rows(
            spark, lambda: QUERIES["promotion_history"](spark, busy_dir)
        )
        < 3 * ITEMS
    )


def test_archiving_shuffles_each_response_body_once(
    spark, tmp_path, output_dir, monkeypatch
):
    shuffles, original_stage = [], StoredTable.stage

    def stage_spy(table, df, *args):
        if "workspace_head" in df.columns:
            shuffles.extend(collect_shuffles(df))
        return original_stage(table, df, *args)

    monkeypatch.setattr(StoredTable, "stage", stage_spy)
    data_dir = (
        ScanFixtureBuilder()
        .scan(1, "a", "2026-05-01")
        .scan(2, "a", "2026-05-20")
        .land(tmp_path)
    )
    with without_broadcasts(spark):
        QUERIES["archive_old_scans"](spark, data_dir, output_dir)
    assert (
        sum(shuffle.rows for shuffle in shuffles if "workspace_head" in shuffle.columns)
        == 2
    )


def test_as_of_join_shuffles_unskewed_keys_once(spark):
    df = spark.range(ITEMS).selectExpr(
        "id % 10 AS item", "timestamp_seconds(id * 7200) AS at"
    )
    prior_events = AsOfEvents(df, "at", strict=True)
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: as_of_join(df, ["item"], "at", last=prior_events), "item"
    )
    assert shuffled_row_count == 2 * ITEMS


def test_as_of_join_is_consistent_for_hot_and_unskewed_keys(spark):
    group_sizes = {"hot": lanes.LARGE_GROUP, "plain": 5, None: 5}
    start = utc("2026-05-01")
    key_positions = [(key, n) for key, size in group_sizes.items() for n in range(size)]
    rows = [(key, n, start + timedelta(minutes=7 * n)) for key, n in key_positions]
    df = create_df(spark, "key string, n int, at timestamp", rows)
    joined_df = as_of_join(df, ["key"], "at", last=AsOfEvents(df, "at", strict=True))
    actual = collect_sorted_tuples(
        joined_df.selectExpr("key", "n", "nvl(last.n, -1) AS before")
    )
    assert len(actual) == len(key_positions) and set(actual) == {
        (key, n, n - 1) for key, n in key_positions
    }


def test_chain_root_lookup_does_not_shuffle_unreferenced_nodes(spark):
    edges_df = spark.range(ITEMS).selectExpr(
        "id AS node", "if(id = 1, 0L, NULL) AS parent"
    )
    assert (
        count_shuffled_rows(spark, lambda: find_chain_roots(edges_df, []), "onward")
        == 1
    )


def test_lead_time_query_does_not_shuffle_commit_messages(spark, busy_dir):
    shuffles = capture_shuffles(
        spark, lambda: QUERIES["commit_to_prod_lead_time"](spark, busy_dir)
    )
    assert shuffles and not any("commit_msg" in shuffle.columns for shuffle in shuffles)


def test_dev_flags_shuffle_unskewed_scan_data_once(spark, busy_dir):
    assert (
        count_shuffled_rows(spark, lambda: QUERIES["dev_item_flags"](spark, busy_dir))
        < 3 * ITEMS
    )


def test_list_entry_ids_are_shuffled_three_times(spark, busy_dir):
    shuffles = capture_shuffles(
        spark, lambda: QUERIES["find_incomplete_lists"](spark, busy_dir)
    )
    assert sum("entry_id:string" in shuffle.columns for shuffle in shuffles) == 3


def test_deletion_variant_shuffle_excludes_strings_and_bounds_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr("stagewarden.algorithms.similarity.DELETIONS_PER_TASK", 2_000)
    names_df = spark.range(1000, 1400).selectExpr(
        "'a' AS key", "'report ' || id AS text"
    )
    shuffles = capture_shuffles(
        spark, lambda: edit_distance_join(names_df, names_df, ["key"], 2)
    )
    largest = max(
        (shuffle for shuffle in shuffles if "block" in shuffle.columns),
        key=lambda shuffle: shuffle.rows,
    )
    assert "string" not in largest.columns
    assert largest.rows > 20_000 and largest.rows / largest.tasks < 2_000


def test_new_scan_findings_are_written_without_shuffle(spark, busy_dir, output_dir):
    refresh = QUERIES["refresh_on_arrival"]
    shuffles = capture_shuffles(spark, lambda: refresh(spark, busy_dir, output_dir))
    assert any("deployed_at" in shuffle.columns for shuffle in shuffles)
    assert not any("last_commit_msg" in shuffle.columns for shuffle in shuffles)


@pytest.fixture(scope="module")
def overlapping_dir(tmp_path_factory):
    """Write twenty scans of one triplet that all list the same deployment and commit."""
    builder = ScanFixtureBuilder()
    deployments = [Deployment("sales", "Prod", "2026-05-02")]
    for day in range(3, 23):
        builder.scan(
            day,
            "a",
            f"2026-05-{day:02d}",
            {"sales": "Committed"},
            deployments=deployments,
        )
        builder.commit("c1", "2026-05-01", "/sales.R/x", email="ann")
    return builder.land(tmp_path_factory.mktemp("overlapping"))


@pytest.mark.parametrize("named", [100, 2], ids=["all named", "too many to name"])
def test_responses_with_mismatched_triplet_name_still_join_to_manifest(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(lanes, "_NAMED_GROUPS", named)
    builder = ScanFixtureBuilder()
    for scan_id in range(20):
        builder.scan(scan_id, f"former name {scan_id}", "2026-05-01", {"sales": "New"})
        builder.tables["scan_runs"][-1]["triplet_name"] = "a"
    findings_df = QUERIES["detect_violations"](spark, builder.land(tmp_path))
    assert collect_sorted_tuples(findings_df, "scan_id", "triplet_name") == [
        (n, "a") for n in range(20)
    ]


def test_promotions_and_commits_are_deduplicated_before_shuffle(spark, overlapping_dir):
    def query_self_promotions():
        return QUERIES["self_promoted_changes"](spark, overlapping_dir)

    assert count_shuffled_rows(spark, query_self_promotions, "last_seen_at") == 2
    assert collect_sorted_tuples(query_self_promotions(), "name_key", "commit_id") == [
        ("sales", "c1")
    ]


def test_failure_model_deduplicates_deployments_before_shuffle(spark, overlapping_dir):
    predict = QUERIES["predict_deployment_failure"]
    shuffles = capture_shuffles(spark, lambda: predict(spark, overlapping_dir))
    deployment_shuffles = [
        shuffle for shuffle in shuffles if "operation_id" in shuffle.columns
    ]
    assert (
        max(
            shuffle.rows
            for shuffle in deployment_shuffles
            if "lane" not in shuffle.columns
        )
        == 1
    )
