"""An exact edit distance join that uses blocking to avoid all-pairs comparison within a group."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.storage.scratch import materialize

# Target number of deletion variant hashes per task, regardless of the total.
DELETIONS_PER_TASK = 1 << 20


def _segment_probes(max_distance: int) -> list[tuple[int, int, int]]:
    """List where an unedited segment can occur, as (length difference, segment index, shift).

    The bounds on the shift are from Li et al., "Pass-Join" (2011).
    """
    offsets = range(-max_distance, max_distance + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]


def _segment_blocks(
    texts: DataFrame,
    keys: Sequence[str],
    probes: Sequence[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Return one row per text and probe, with a hash of the probed segment in ``block``."""
    probes_sql = ", ".join(f"struct{probe}" for probe in probes)
    length = "(length(text) - longer_by)"
    start = f"(segment * {length} DIV {num_segments})"
    end = f"((segment + 1) * {length} DIV {num_segments})"
    substring = f"substring(text, {start} + shift + 1, {end} - {start})"
    probed = texts.selectExpr(
        "*", f"inline(array({probes_sql})) AS (longer_by, segment, shift)"
    )
    blocking_key = F.xxhash64(*keys, F.expr(length), "segment", F.expr(substring))
    return probed.select(*texts.columns, blocking_key.alias("block"))


def _estimate_deletion_variants(length: Column, max_distance: int) -> Column:
    """Estimate the number of ways to delete up to ``max_distance`` characters from a text."""
    return F.pow(length + 1, max_distance) / factorial(max_distance)


def _deletion_blocks(
    texts: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return one row per ``text_id`` and variant with up to ``max_distance`` characters deleted."""
    variants = texts.withColumns({"variant": F.col("text"), "cut": F.lit(1)})
    for _ in range(max_distance):
        # Delete from left to right; the position just past the end is a no-op.
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "cut", 1)
        )
    return variants.select(
        "text_id", F.xxhash64(*keys, "variant").alias("block")
    ).distinct()


def _deletion_pairs(
    texts: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return candidate pairs of ``left_text`` and ``right_text`` that share a deletion variant.

    Each row explodes into many variants, so these carry an id instead of the text. The partition
    count is set from the estimated number of variants, because Spark cannot predict the fan-out.
    """
    texts = materialize(texts.withColumn("text_id", F.monotonically_increasing_id()))
    (num_variants,) = texts.agg(
        F.zeroifnull(F.sum(_estimate_deletion_variants(F.length("text"), max_distance)))
    ).first()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(num_variants / DELETIONS_PER_TASK), cores)

    def prepare_side(condition: str, prefix: str) -> tuple[DataFrame, DataFrame]:
        side_df = texts.where(condition)
        blocks = _deletion_blocks(
            side_df.repartition(num_partitions, "text_id"), keys, max_distance
        )
        lookup = side_df.selectExpr(
            *keys, f"text_id AS {prefix}_id", f"text AS {prefix}_text"
        )
        return (
            blocks.toDF(f"{prefix}_id", "block").repartition(num_partitions, "block"),
            lookup,
        )

    (left, left_texts), (right, right_texts) = prepare_side(
        "is_left", "left"
    ), prepare_side("NOT is_left", "right")
    pairs = left.join(right.hint("merge"), "block").drop("block")
    pairs = skew_join(pairs, left_texts, ["left_id"], "inner")
    pairs = skew_join(pairs, right_texts, ["right_id", *keys], "inner")
    return pairs.select(*keys, "left_text", "right_text")


def edit_distance_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return all ``left_text``, ``right_text`` pairs with equal keys within ``max_distance`` edits.

    Both inputs must have the ``keys`` and ``text`` columns. After k edits, at least one of a text's
    k + 1 segments is unchanged, so only texts that share a segment are candidates. A common prefix
    can make such a block oversized. When a text would have more candidates in a block than ways to
    delete k characters, it is matched on deletion variants instead, since texts within k edits
    always share one. Neither filter has false negatives, and the work per text depends on its
    length rather than the size of its group.
    """
    sides = [
        side.select(*keys, "text", F.lit(side_is_left).alias("is_left"))
        for side, side_is_left in ((left, True), (right, False))
    ]
    texts = materialize(union_by_name(sides).distinct())
    num_segments = max_distance + 1
    unshifted_probes = [(0, segment, 0) for segment in range(num_segments)]
    members = union_by_name(
        [
            _segment_blocks(
                texts.where("is_left"),
                keys,
                _segment_probes(max_distance),
                num_segments,
            ),
            _segment_blocks(
                texts.where("NOT is_left"), keys, unshifted_probes, num_segments
            ),
        ]
    )
    shared_blocks = (
        members.groupBy("block")
        .agg(
            F.least(F.count_if("is_left"), F.count_if(~F.col("is_left"))).alias(
                "smaller_side"
            ),
            F.max(F.length("text")).alias("longest"),
        )
        .where("smaller_side > 0")
    )
    members = materialize(skew_join(members, shared_blocks, ["block"], "inner"))
    is_oversized = F.col("smaller_side") > _estimate_deletion_variants(
        F.col("longest"), max_distance
    )
    oversized_block_texts = (
        members.where(is_oversized).select(*texts.columns).distinct()
    )
    candidates = members.where(~is_oversized)

    def select_side(condition: str, alias: str) -> DataFrame:
        return candidates.where(condition).select(
            "block", *keys, F.col("text").alias(alias)
        )

    distance = F.levenshtein("left_text", "right_text", max_distance)
    right_candidates = select_side("NOT is_left", "right_text").hint("merge")
    segment_pairs = (
        select_side("is_left", "left_text")
        .join(right_candidates, ["block", *keys])
        .drop("block")
    )
    return (
        union_by_name(
            [segment_pairs, _deletion_pairs(oversized_block_texts, keys, max_distance)]
        )
        .select(*keys, "left_text", "right_text", distance.alias("edit_distance"))
        .where("edit_distance >= 0")
        .distinct()
    )
