"""Test the physical plan properties that determine whether the jobs scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.algorithms.ordering import (
    AsOfEvents,
    as_of_join,
    with_sorted_running_aggregates,
    aggregate_preceding_slices,
)
from stagewarden.catalog import QUERIES
from stagewarden.operators.items import flatten_git_status
from stagewarden.operators.scans import build_scan_range_filter
from stagewarden.sources.landing import Landing
from tests.support.landing import ScanFixtureBuilder, write_tables
from tests.support.results import collect_sorted_tuples

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

# Simulate large inputs: disable broadcast joins and the coalescing of small partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@contextmanager
def as_if_large(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_TABLE_CONF}
    for key, value in LARGE_TABLE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts()) / len(
        partition_ids
    )


def find_plan_operators(plan, name_pattern):
    """Return the descriptions of the operators in a formatted plan whose names match the pattern."""
    return [
        section
        for section in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {name_pattern}\b", section)
    ]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "detect_violations",
        "dirty_at_promotion",
        "similar_name_matches",
        "scan_coverage",
        "slicer_kpi_cube",
        "triplet_health",
        "violation_aging",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, plan_of, name
):
    with as_if_large(spark):
        assert not re.search(
            "Broadcast|Cartesian|Python|InPandas|InArrow", plan_of(name)
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("load_deployment_steps", 11), ("detect_violations", 11)],
)
def test_large_audit_has_expected_shuffle_count(spark, plan_of, name, shuffles):
    with as_if_large(spark):
        assert (
            len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE))
            == shuffles
        )


def test_findings_use_sort_aggregate_only_for_four_string_aggregations(spark, plan_of):
    with as_if_large(spark):
        assert (
            len(find_plan_operators(plan_of("detect_violations"), "SortAggregate"))
            == 2 * 4
        )


@pytest.mark.parametrize("name", ["load_git_status", "load_downstream_items"])
def test_page_deduplication_uses_only_ids(spark, plan_of, name):
    with as_if_large(spark):
        plan = plan_of(name)
    payload_operator_counts = {
        pattern: sum(
            "item_display_name" in operator
            for operator in find_plan_operators(plan, pattern)
        )
        for pattern in ("Exchange", "Sort", r"\w*Aggregate")
    }
    assert list(payload_operator_counts.values()) == [1, 0, 0]
    assert not find_plan_operators(plan, "SortAggregate")


def test_commit_paths_are_shuffled_once(spark, plan_of):
    with as_if_large(spark):
        exchanges = find_plan_operators(plan_of("last_commit_per_item"), "Exchange")
    assert sum(" path#" in exchange for exchange in exchanges) == 1


def test_pages_are_deduplicated_across_files_and_partitions(spark, tmp_path):
    builder = ScanFixtureBuilder().scan(
        1, "a", "2026-05-01", {"sales": "New", "costs": "New"}
    )
    duplicates = {"git_status_pages": builder.tables["git_status_pages"] * 500}
    landing = Landing.at(spark, builder.land(tmp_path))
    for _ in range(2):
        write_tables(tmp_path, duplicates)
    stored_df = landing["git_status_pages"]
    for pages_df in (stored_df, stored_df.union(stored_df), stored_df.repartition(3)):
        items_df = flatten_git_status(pages_df, landing["scan_runs"])
        assert collect_sorted_tuples(items_df, "name_key") == [("costs",), ("sales",)]


def test_null_deployment_ids_do_not_cause_skew(spark, tmp_path):
    builder = ScanFixtureBuilder().scan(1, "a", "2026-05-01")
    for _ in range(20):
        builder.respond("operation_pages", entries=[{"status": "Running"}] * 100)
    with as_if_large(spark):
        steps_df = QUERIES["load_deployment_steps"](spark, builder.land(tmp_path))
        assert largest_task_share(steps_df) < 0.3 and steps_df.count() == 2_000


def test_unused_nested_fields_are_pruned(plan_of):
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan_of("last_promotion")))
    assert (
        "source_item_display_name" in read_schemas
        and "source_item_id" not in read_schemas
    )
    assert "comment" not in plan_of("recent_commits")


def test_http_status_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(http_status,200\)", plan_of("load_git_status")
    )


def test_findings_read_the_two_largest_tables_once(plan_of):
    plan = plan_of("detect_violations")
    assert [
        plan.count(f"{t}.parquet") for t in ("operation_details", "commit_changes")
    ] == [1, 1]


def test_scan_range_filter_is_exact_for_few_sparse_ids(spark):
    all_scans_df = spark.range(-500, 6000).toDF("scan_id")
    sparse_df = all_scans_df.where("scan_id % 499 = 0")
    dense_df = all_scans_df.where("scan_id % 7 = 0")
    assert (
        all_scans_df.where(build_scan_range_filter(sparse_df)).count()
        == sparse_df.count()
    )
    assert dense_df.where(build_scan_range_filter(dense_df)).count() == dense_df.count()
    assert all_scans_df.where(build_scan_range_filter(sparse_df.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["load_deployment_steps", "detect_violations"])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.toArrow()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_skew_join_splits_hot_key_after_aggregation_on_join_key(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS key", "id"
    )
    with as_if_large(spark):
        aggregated_df = df.groupBy("key").agg(F.max("id").alias("last"))
        assert largest_task_share(df.join(aggregated_df, "key", "left")) > 0.5
        assert largest_task_share(skew_join(df, aggregated_df, ["key"])) < 0.15


@pytest.mark.parametrize(
    "time",
    ["timestamp_seconds(id * 60)", "timestamp_millis(id * 15)", "timestamp(NULL)"],
    ids=["two weeks", "a burst of five minutes", "undated"],
)
def test_as_of_join_distributes_hot_key_across_partitions(spark, time):
    df = spark.range(0, 20_000, 1, 100).selectExpr("'hot' AS key", f"{time} AS at")
    with as_if_large(spark):
        joined_df = as_of_join(
            df, ["key"], "at", previous=AsOfEvents(df, "at", strict=True)
        )
        assert largest_task_share(joined_df) < 0.25


def test_block_aggregation_distributes_narrow_slices_across_partitions(spark):
    slices_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "'hot' AS key", "id * 60 AS _slice", "1 AS n"
    )
    with as_if_large(spark):
        assert (
            largest_task_share(
                aggregate_preceding_slices(slices_df, ["key"], {"n": F.sum})
            )
            == 1
        )
        hourly_blocks_df = aggregate_preceding_slices(
            slices_df, ["key"], {"n": F.sum}, block_slices=3600
        )
        assert largest_task_share(hourly_blocks_df) < 0.25
        assert hourly_blocks_df.where("nvl(n, 0) = _slice / 60").count() == 20_000


def test_hot_key_rows_are_numbered_lexicographically_across_partitions(spark):
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "id % 100 > 0 AS hot", "hex(id) AS name", "1 n"
    )
    with as_if_large(spark):
        numbered_df = with_sorted_running_aggregates(
            df, ["hot"], ["name"], {"n": F.sum}
        )
        assert largest_task_share(numbered_df) < 0.5
    row_numbers = [number for _, _, number in collect_sorted_tuples(numbered_df)]
    assert row_numbers == [*range(1, 501), *range(1, 49_501)]


def test_detail_pages_are_filtered_once(plan_of):
    plan = plan_of("slice_detail_pages")
    assert plan.count("inventory.parquet") + plan.count("violations.parquet") == 2


def test_findings_distribute_hot_item_name_across_partitions(spark, tmp_path):
    builder = ScanFixtureBuilder().scan(
        1, "a", "2026-05-01", {"copy": "Uncommitted"}, prod="copy"
    )
    (page,) = builder.tables["git_status_pages"]
    builder.tables["git_status_pages"] = [
        {**page, "response_id": n} for n in range(2_000)
    ]
    with as_if_large(spark):
        findings_df = QUERIES["detect_violations"](spark, builder.land(tmp_path))
        assert largest_task_share(findings_df) < 0.3
        assert findings_df.groupBy("severity").count().collect() == [
            ("CRITICAL", 2_000)
        ]
