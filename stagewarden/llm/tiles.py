"""Splits groups of sets into tiles of bounded size, and distributes the tiles evenly across tasks.

A group's *active* sets must be compared with all its sets, while its *passive* sets need not be
compared with each other. The group is split into parts, active ones first, and a tile pairs an
active part with itself or a later one. Each required pair is therefore compared in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.session import get_shuffle_partitions

TILE_PART_COLUMNS = ("stored_part", "probe_part")

# Maximum ratio between the target weights of a full part and a passive part.
_MAX_SPLIT_FACTOR = 8


def _plan_tile_layouts(
    members: DataFrame, group_keys: Sequence[str], part_weight: int
) -> DataFrame:
    """Compute ``active_parts`` and ``passive_parts`` for each group that has pairs to compare."""

    def total_weight(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    def count_parts(condition: Column, target_weight: Column) -> Column:
        return F.least(
            F.ceil(total_weight(condition) / target_weight), F.count_if(condition)
        )

    is_passive = F.col("passive")
    max_weight = F.lit(part_weight)
    passive_part_weight = F.least(
        F.greatest(total_weight(~is_passive), max_weight / _MAX_SPLIT_FACTOR),
        max_weight,
    )
    return (
        members.groupBy(*group_keys)
        .agg(
            count_parts(~is_passive, max_weight).alias("active_parts"),
            count_parts(is_passive, passive_part_weight).alias("passive_parts"),
            F.count("*").alias("members"),
        )
        .where("active_parts > 0 AND members > 1")
    )


def assign_tiles(
    members: DataFrame, group_keys: Sequence[str], part_weight: int
) -> DataFrame:
    """Return one row per set and tile, with ``part``, ``TILE_PART_COLUMNS`` and the tile ``number``.

    ``members`` has the ``group_keys`` columns, a random ``set_key``, a ``weight`` and ``passive``.
    ``part_weight`` is the approximate maximum weight of a part. Passive parts shrink towards the
    total weight of the active sets. This spreads a large group with few active sets over more
    tasks, at the cost of up to twice as many rows.
    """
    part_expr = "if(passive, active_parts + pmod(set_key, passive_parts), pmod(set_key, active_parts))"
    partners_expr = "sequence(0, active_parts + if(passive, 0, passive_parts) - 1)"
    offset_expr = "stored_part * (active_parts + passive_parts) - stored_part * (stored_part + 1) DIV 2"
    return (
        skew_join(
            members,
            _plan_tile_layouts(members, group_keys, part_weight),
            group_keys,
            "inner",
        )
        .selectExpr("*", f"{part_expr} AS part", f"explode({partners_expr}) AS partner")
        .withColumn("stored_part", F.least("part", "partner"))
        .withColumn("probe_part", F.greatest("part", "partner"))
        .selectExpr(
            *members.columns,
            "part",
            *TILE_PART_COLUMNS,
            f"{offset_expr} + probe_part AS number",
        )
    )


def group_by_tile(assignments: DataFrame, group_keys: Sequence[str]) -> GroupedData:
    """Group the output of :func:`assign_tiles` by tile in a single shuffle.

    The tiles of a group have similar cost, so they are assigned round-robin to balance the tasks.
    A tile costs far more than its size in bytes suggests, so Spark must not coalesce partitions.
    """
    num_partitions = get_shuffle_partitions(assignments.sparkSession)
    partition_id = F.pmod(
        F.hash(*group_keys) + F.col("number"), F.lit(num_partitions)
    ).cast("int")
    partitioned = assignments.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("task", *group_keys, *TILE_PART_COLUMNS)
