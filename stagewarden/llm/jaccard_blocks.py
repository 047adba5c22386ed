"""Assign ordered sets to bounded-size tiles so that each similar pair is counted in exactly one.

Similar sets share a token in their prefixes, so the sets containing a prefix token form a *block*.
Near-duplicates share many blocks. To avoid replicating them to each one, every set is assigned a
*primary group* (``home``): the smallest set key in any of its blocks. Pairs in the same primary
group are compared in that group's block. Other pairs are compared in the block of their first
common token, so token blocks with only one primary group are pruned.

Within a block, *passive* sets need not be compared with each other. In a token block, these are
the sets with the smallest ``home``. In an oversized primary group they are its *core*, which is
known to be fully connected, so the cost of a large near-duplicate cluster is linear in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.llm.tiles import TILE_PART_COLUMNS, assign_tiles
from stagewarden.storage.scratch import materialize

# Minimum weight of a set, in tokens, so that tiles of short sets are also bounded.
MIN_WEIGHT = 512

BLOCK_KEYS = ("by_token", "block")
TILE_KEYS = (*BLOCK_KEYS, *TILE_PART_COLUMNS)


def prefix_blocks(candidates: DataFrame, percent: int) -> DataFrame:
    """Return ``token``, ``set_key``, ``weight`` and ``hub`` (smallest set key) for unpruned blocks.

    A pair's first common token lies in an even shorter prefix of the smaller set, so a block needs
    at least one such member. Among tokens that occur in the same sets, only the rarest can be a
    pair's first common token.
    """
    shared, size = F.col("shared"), F.col("size")
    slack = shared - F.expr(f"({percent} * size + 99) DIV 100").cast("int")
    prefix = F.posexplode(F.slice("tokens", 1, slack + 1)).alias("at", "token")
    with_counts = candidates.withColumn("shared", F.size("tokens"))
    prefixes = with_counts.select("set_key", "size", "shared", prefix)
    in_short_prefix = (100 + percent) * (
        shared.cast("long") - F.col("at")
    ) >= 2 * percent * size
    blocks = (
        prefixes.groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            F.bool_or(in_short_prefix).alias("early"),
            F.min("set_key").alias("hub"),
            F.bit_xor("set_key").alias("holders_hash"),
        )
        .where("holders > 1 AND early")
        .groupBy("holders_hash", "holders", "hub")
        .agg(F.min("token").alias("token"))
    )
    weight = F.greatest(shared, F.lit(MIN_WEIGHT)).alias("weight")
    return skew_join(prefixes, blocks, ["token"], "inner").select(
        "token", "set_key", "hub", weight
    )


def assign_primary_groups(members: DataFrame) -> DataFrame:
    return members.groupBy("set_key", "weight").agg(F.min("hub").alias("home"))


def find_core_sets(
    primary_groups: DataFrame, candidates: DataFrame, percent: int, part_weight: int
) -> DataFrame:
    """Return ``set_key``, ``home`` and ``copies`` for sets near an oversized group's centroid.

    The centroid contains the tokens found in most of the group's sets. Two sets are similar if and
    only if their symmetric difference is at most (1 - t) / (1 + t) of their combined size. If each
    differs from the centroid by at most that fraction of its own size, the triangle inequality
    guarantees that they are similar without a comparison.
    """
    oversized_groups = (
        primary_groups.groupBy("home")
        .agg(F.count("*").alias("residents"), F.sum("weight").alias("load"))
        .where(f"load > {part_weight} AND residents > 2")
    )
    group_members = skew_join(primary_groups, oversized_groups, ["home"], "inner").join(
        candidates, "set_key"
    )
    centroids = (
        group_members.select("home", "residents", F.explode("tokens").alias("token"))
        .groupBy("home", "residents", "token")
        .count()
        .where("2 * count > residents")
        .groupBy("home")
        .agg(F.collect_list("token").alias("centre"))
    )
    overlap = F.size(F.array_intersect("tokens", "centre"))
    distance = F.col("size") + F.size("centre") - 2 * overlap
    return (
        skew_join(group_members, centroids, ["home"], "inner")
        .where((100 + percent) * distance <= (100 - percent) * F.col("size"))
        .select("set_key", "home", "copies")
    )


def _assign_blocks(
    members: DataFrame, primary_groups: DataFrame, core: DataFrame
) -> DataFrame:
    """Return one row per set and block in which it must be compared."""
    group_members = primary_groups.join(
        core.select("set_key", F.lit(True).alias("core")), "set_key", "left"
    )
    token_members = members.join(primary_groups.drop("weight"), "set_key")
    cross_group_blocks = (
        token_members.groupBy("token")
        .agg(F.min("home").alias("least_home"), F.max("home").alias("greatest_home"))
        .where("least_home < greatest_home")
    )
    columns = ("set_key", "home", "weight")
    return group_members.selectExpr(
        "FALSE AS by_token", "home AS block", "core IS NOT NULL AS passive", *columns
    ).union(
        skew_join(token_members, cross_group_blocks, ["token"], "inner").selectExpr(
            "TRUE", "token", "home = least_home", *columns
        )
    )


def assign_block_tiles(
    members: DataFrame, primary_groups: DataFrame, core: DataFrame, part_weight: int
) -> DataFrame:
    """Return one row per set and block tile, with the set's ``home``. Weights are in tokens."""
    assignments = assign_tiles(
        materialize(_assign_blocks(members, primary_groups, core)),
        BLOCK_KEYS,
        part_weight,
    )
    return assignments.drop("passive", "weight")
