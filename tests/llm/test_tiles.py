"""Tests for partitioning groups of sets into tiles and distributing the tiles across tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stagewarden.llm.tiles import group_by_tile, assign_tiles
from stagewarden.session import setting


@pytest.mark.parametrize("part_weight", [1, 40, 10_000])
def test_each_pair_with_an_active_set_is_covered_by_exactly_one_tile(
    spark, part_weight
):
    rng = random.Random(1)
    rows = [
        (
            group,
            rng.randrange(-1 << 63, 1 << 63),
            rng.randint(1, 9),
            rng.random() < passive_fraction,
        )
        for group, (size, passive_fraction) in enumerate(
            [(1, 0), (9, 1), (30, 0), (60, 0.9)]
        )
        for _ in range(size)
    ]
    members_df = spark.createDataFrame(
        rows, "crowd int, set_key long, weight long, passive boolean"
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in assign_tiles(members_df, ["crowd"], part_weight).collect():
        tiles[row.crowd, row.stored_part, row.probe_part].append(row)
    for (_, *parts), tile_rows in tiles.items():
        for left, right in combinations(tile_rows, 2):
            pair_counts[frozenset([left.set_key, right.set_key])] += (
                sorted([left.part, right.part]) == parts
            )
    assert pair_counts == Counter(
        frozenset([left[1], right[1]])
        for left, right in combinations(rows, 2)
        if left[0] == right[0] and not (left[3] and right[3])
    )
    assert len(
        {(tile_rows[0].crowd, tile_rows[0].number) for tile_rows in tiles.values()}
    ) == len(tiles)


@pytest.mark.parametrize("active", [3, 2_000])
def test_large_group_is_balanced_across_partitions(spark, active):
    members_df = spark.range(10_000).selectExpr(
        "0 AS crowd",
        "xxhash64(id) AS set_key",
        "1 AS weight",
        f"id >= {active} AS passive",
    )
    with setting(spark, "spark.sql.shuffle.partitions", "50"):
        tile_counts_df = group_by_tile(
            assign_tiles(members_df, ["crowd"], 256), ["crowd"]
        ).count()
        partition_sizes = Counter()
        for partition_id, row_count in tile_counts_df.select(
            F.spark_partition_id(), "count"
        ).collect():
            partition_sizes[partition_id] += row_count
    assert len(partition_sizes) == 50
    assert max(partition_sizes.values()) < 1.3 * partition_sizes.total() / 50
