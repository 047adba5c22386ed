"""Tests for mixing sources according to curriculum weight schedules."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stagewarden.llm import queries
from stagewarden.llm.curriculum import (
    assign_schedules_round_robin,
    mix_sources,
    plan_curriculum,
    training_order,
)
from stagewarden.session import setting
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, words_of
from tests.support.landing import create_df
from tests.support.results import collect_rows, collect_sorted_tuples


def make_schedules_df(spark, **weights):
    return create_df(spark, "source string, weights array<double>", weights.items())


def reference_capped_targets(sizes, weights):
    """Compute target sizes, iteratively capping sources at 3x and redistributing the excess."""
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = [
            source for source in uncapped if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}


def reference_schedule_quantile(fraction, weights):
    """Evaluate a schedule's inverse CDF at ``fraction`` using numerical integration."""
    grid = np.linspace(0, 1, 60_001)
    density = np.interp(grid, np.linspace(0, 1, len(weights)), weights)
    cumulative = np.append(0, np.cumsum(density[1:] + density[:-1]))
    return np.interp(fraction * cumulative[-1], cumulative, grid)


def test_positions_match_sequential_reference(spark):
    rng = random.Random(3)
    weights = {"bulk": [7.0, 5.0, 3.0], "flat": [2.0], "rare": [0.0, 1.0, 0.5, 9.0]}
    sources = rng.choices(list(weights), [20, 4, 1], k=300)
    rows = [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents_df(spark, rows)
    docs_with_size = docs.withColumn("size", F.expr("length(text) DIV 2"))
    queue = collect_sorted_tuples(
        docs_with_size.selectExpr(
            "xxhash64(0, doc_id, size)", "doc_id", "size", "source"
        )
    )
    sizes = {
        name: sum(size for *_, size, source in queue if source == name)
        for name in weights
    }
    targets = reference_capped_targets(sizes, {"bulk": 5, "flat": 2, "rare": 2})
    expected = defaultdict(list)
    consumed = defaultdict(int)
    for _, doc_id, size, source in queue * 3:
        fraction = (consumed[source] + size / 2) / targets[source]
        consumed[source] += size
        if size and fraction < 1:
            expected[doc_id].append(
                reference_schedule_quantile(fraction, weights[source])
            )

    plan = collect_sorted_tuples(
        plan_curriculum(docs, make_schedules_df(spark, **weights)),
        "row.doc_id",
        "positions",
    )
    assert plan == [
        (doc_id, pytest.approx(expected[doc_id], abs=1e-6)) for doc_id, *_ in rows
    ]
    assert {len(positions) for _, positions in plan} == {0, 1, 2, 3}


def test_targets_are_capped_redistributed_and_met(spark, tmp_path):
    counts = {"A": 2, "B": 400, "Z": 30, "a": 60, "é": 24, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_capped_targets(sizes, dict(zip(counts, [5, 2, 1, 5, 2, 1])))
    assert sum(targets[source] == 3 * sizes[source] for source in counts) == 3

    mix = collect_rows(queries.source_mix(spark, str(tmp_path)))
    assert sorted(row["doc_id"] for row in mix) == list(range(len(rows)))
    for source in counts:
        source_rows = [row for row in mix if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], abs=4.5
        )
        assert np.ptp([row["epochs"] for row in source_rows]) <= 1
    assert all(row["taken"] <= 3 * row["size"] for row in mix)


def test_training_order_prefixes_match_cumulative_schedules(spark):
    docs = make_documents_df(
        spark, [(n, "two words", "early" if n % 2 else "late") for n in range(2000)]
    )
    plan = plan_curriculum(
        docs, make_schedules_df(spark, early=[2.0, 0.0], late=[0.0, 0.0, 4.0])
    )
    order = training_order(plan).select("row.source", "position").collect()
    assert [row.position for row in order] == sorted(row.position for row in order)
    for progress in (0.1, 0.5, 0.6, 0.9, 1.0):
        prefix = [row.source for row in order if row.position <= progress]
        assert prefix.count("early") == pytest.approx(
            1000 * (2 * progress - progress**2), abs=1
        )
        assert prefix.count("late") == pytest.approx(
            4000 * max(progress - 0.5, 0) ** 2, abs=1
        )


def test_plan_is_independent_of_partitioning(spark):
    def collect_plan(num_partitions):
        docs = make_documents_df(
            spark, [(n, "w " * (n % 7), str(n % 3)) for n in range(300)], num_partitions
        )
        with setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
            plan = plan_curriculum(
                docs, assign_schedules_round_robin(docs, [[3.0, 1.0], [1.0]])
            )
            return collect_sorted_tuples(plan, "row.doc_id", "positions")

    assert collect_plan(1) == collect_plan(5)


def test_positions_for_duplicate_id_and_size_are_independent_of_partitioning(spark):
    def collect_positions(num_partitions):
        docs = make_documents_df(
            spark, [(n % 5, f"text {n}") for n in range(60)], num_partitions
        )
        plan = plan_curriculum(docs, make_schedules_df(spark, web=[3.0, 1.0]))
        return collect_sorted_tuples(training_order(plan), "row.doc_id", "position")

    baseline = collect_positions(1)
    assert baseline == collect_positions(7)
    assert len(set(baseline)) == 60


def test_non_blank_edge_case_rows_are_sampled_once_at_natural_weights(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "source", F.lit(None).cast("string")
    )
    mixed = mix_sources(docs, assign_schedules_round_robin(docs, [[1.0]]))
    assert mixed.columns == docs.columns
    assert collect_sorted_tuples(mixed) == [
        row for row in collect_sorted_tuples(docs) if words_of(row[1])
    ]


def test_empty_input_missing_schedule_and_negative_weight(spark):
    docs = make_documents_df(
        spark, [(1, "a", "web"), (2, "b", "unlisted"), (3, "", "blank")]
    )
    schedules = make_schedules_df(spark, web=[1.0], blank=[1.0])
    assert collect_sorted_tuples(mix_sources(docs, schedules), "doc_id") == [(1,), (1,)]
    assert mix_sources(make_documents_df(spark, []), schedules).count() == 0
    with pytest.raises(PySparkException, match="none below 0"):
        mix_sources(docs, make_schedules_df(spark, web=[1.0, -1.0]))
