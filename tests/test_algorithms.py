"""Test the distributed algorithms against brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from stagewarden.algorithms import ordering
from stagewarden.algorithms.graphs import find_chain_roots, connected_components
from stagewarden.algorithms.similarity import edit_distance_join
from tests.support.brute_force import edit_distance
from tests.support.landing import create_df, utc
from tests.support.results import collect_sorted_tuples


@pytest.fixture
def rng():
    return random.Random(7)


def test_running_totals_accumulate_across_slices(spark, rng):
    rows = [
        (rng.choice("aab"), rng.randrange(-40, 40), rng.randrange(9))
        for _ in range(200)
    ]
    df = create_df(spark, "key string, at long, total long", rows)
    result_df = ordering.with_running_aggregates(
        df, ["key"], "at", {"total": F.sum}, slice_width=7
    )
    expected = [
        (key, position, sum(n for k, t, n in rows if k == key and t <= position))
        for key, position, _ in rows
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, rng, forward, strict):
    def generate_rows(num_rows, keys):
        times = [
            utc("1970-01-01") + timedelta(minutes=20 * step) for step in range(-25, 25)
        ]
        return [
            (row_id, rng.choice(keys), rng.choice([*times, None]))
            for row_id in range(num_rows)
        ]

    def find_nearest_event(key, row_ts):
        candidates = [
            (event_ts, event_id)
            for event_id, event_key, event_ts in events
            if event_key == key and event_ts and row_ts
            if (event_ts > row_ts if forward else event_ts < row_ts)
            or (event_ts == row_ts and not strict)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    rows = generate_rows(300, "aabc")
    events = generate_rows(60, "aabd")
    schema = "id int, key string, at timestamp"
    left_df = create_df(spark, schema, rows)
    right_events = ordering.AsOfEvents(create_df(spark, schema, events), "at", strict)
    joined_df = ordering.as_of_join(
        left_df, ["key"], "at", forward=forward, event=right_events
    )
    expected = [
        (row_id, find_nearest_event(key, row_ts)) for row_id, key, row_ts in rows
    ]
    assert (
        collect_sorted_tuples(joined_df, "id", F.col("event.id").alias("event"))
        == expected
    )


def test_exact_median(spark, rng):
    groups = {
        size: [rng.randrange(-9, 9) for _ in range(size)] for size in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = ordering.exact_median(
        create_df(spark, "key int, v long", rows), ["key"], "v", 4
    )
    assert collect_sorted_tuples(medians_df) == [
        (key, statistics.median(v)) for key, v in groups.items()
    ]


def test_consecutive_runs_are_merged_across_slices(spark, rng):
    rows = [
        (key, position, rng.choice(["x"] * 8 + [None]))
        for key, position in product("ab", range(90))
        if rng.random() < 0.9
    ]
    runs = []
    for key, position, label in rows:
        if runs and (runs[-1][0], runs[-1][2] + 1, runs[-1][3]) == (
            key,
            position,
            label,
        ):
            runs[-1][2] = position
        else:
            runs.append([key, position, position, label])
    df = create_df(spark, "key string, at long, label string", rows)
    result_df = ordering.consecutive_runs(
        df, ["key"], "at", {}, ["label"], slice_width=4
    )
    assert collect_sorted_tuples(
        result_df, "key", "run_start", "run_end", "label"
    ) == list(map(tuple, runs))


def test_top_per_key_breaks_ties_by_id(spark, rng):
    rows = [("hot" if n % 500 else "cold", rng.randrange(50), n) for n in range(3000)]
    df = create_df(spark, "key string, score int, id int", rows)
    top_df = ordering.top_per_key(df, ["key"], F.desc("score"), ["id"], 70, "rank")
    expected = []
    for key in ("cold", "hot"):
        top_rows = sorted(
            (-score, row_id) for row_key, score, row_id in rows if row_key == key
        )[:70]
        expected += [
            (key, rank, row_id) for rank, (_, row_id) in enumerate(top_rows, 1)
        ]
    assert collect_sorted_tuples(top_df, "key", "rank", "id") == expected


def test_connected_components_of_chains_hubs_and_random_graphs(spark, rng):
    shuffled = rng.sample(range(600), 600)
    graphs = {
        "sorted chain": [(n, n + 1) for n in range(600)],
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "one large link": [range(300), (299, 400), (500,)],
        "sparse": [rng.sample(range(400), 2) for _ in range(220)],
    }
    rows, expected = [], set()
    for name, hyperedges in graphs.items():
        component_by_node = defaultdict(set)
        for edge_id, nodes in enumerate(hyperedges):
            rows += [(name, node, edge_id) for node in nodes]
            merged = set(nodes).union(*(component_by_node[node] for node in nodes))
            component_by_node.update(dict.fromkeys(merged, merged))
        expected |= {
            (name, node, min(component))
            for node, component in component_by_node.items()
        }
    df = create_df(spark, "graph string, node int, link int", rows)
    components_df = connected_components(df, ["graph"], "node", "link")
    assert (
        set(collect_sorted_tuples(components_df, "graph", "node", "component"))
        == expected
    )


def test_find_chain_roots_in_deep_forest(spark, rng):
    parents = {
        n: None if n % 300 == 0 else max(0, n - rng.randrange(1, 3)) for n in range(700)
    }
    root_and_depth_by_node = {}
    for node, parent in parents.items():
        root, depth = root_and_depth_by_node.get(parent, (node, -1))
        root_and_depth_by_node[node] = (root, depth + 1)
    rows = [("deep", *edge) for edge in parents.items()] + [("flat", 5, None)]
    roots_df = find_chain_roots(
        create_df(spark, "graph string, node int, parent int", rows), ["graph"]
    )
    expected = [
        ("deep", node, *pair) for node, pair in root_and_depth_by_node.items()
    ] + [("flat", 5, 5, 0)]
    assert collect_sorted_tuples(roots_df) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs(spark, rng, max_distance):
    def generate_strings():
        short = {
            ("short", "".join(rng.choices("ab😀", k=rng.randrange(9))))
            for _ in range(150)
        }
        # Enough strings share a prefix to trigger deletion-based matching.
        skewed = {
            ("crowded", "ab" + "".join(rng.choices("abcdefé", k=4))) for _ in range(200)
        }
        return short | skewed

    left = generate_strings()
    right = generate_strings()
    expected = [
        (left_key, left_text, right_text, distance)
        for (left_key, left_text), (right_key, right_text) in product(left, right)
        if left_key == right_key
        and (distance := edit_distance(left_text, right_text)) <= max_distance
    ]
    dfs = (create_df(spark, "key string, text string", side) for side in (left, right))
    assert collect_sorted_tuples(
        edit_distance_join(*dfs, ["key"], max_distance)
    ) == sorted(expected)
