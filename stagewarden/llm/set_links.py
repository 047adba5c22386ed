"""Verify candidate matches on full shingle sets, pairwise or in bounded tiles for dense groups.

Each set is serialized in ``shingles`` as the bytes of its sorted 64-bit hashes. Two sets match if
``100 * intersection >= threshold_percent * union``. Each match is a ``(set_key, partner)`` edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagewarden.algorithms.joins import skew_join
from stagewarden.llm.arrays import find_in_sorted, from_bytes, offsets_to_row_indices
from stagewarden.llm.tiles import TILE_PART_COLUMNS, group_by_tile, assign_tiles

_LINK_COLUMNS = ("set_key", "partner")
_LINK_SCHEMA = "set_key long, partner long"

# Fixed weight added to each set's shingle count, which caps the number of sets in a tile part.
_SET_OVERHEAD_WEIGHT = 256
_SHINGLE_BATCH_SIZE = 2048


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Check each pair against the threshold. ``size_sums`` is the sum of the two set sizes."""
    return 100 * overlaps >= threshold_percent * (size_sums - overlaps)


def verify_candidate_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold. Handles skew on ``partner``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps, size_sums = np.zeros((2, len(batch)), np.int64)
            for row, pair in enumerate(
                zip(batch["shingles"], batch["partner_shingles"])
            ):
                left, right = (
                    np.frombuffer(side.as_buffer(), np.uint64) for side in pair
                )
                overlaps[row] = len(np.intersect1d(left, right, assume_unique=True))
                size_sums[row] = len(left) + len(right)
            yield batch.select(_LINK_COLUMNS).filter(
                _meets_jaccard_threshold(overlaps, size_sums, threshold_percent)
            )

    partners_df = sets_df.selectExpr(
        "set_key AS partner", "shingles AS partner_shingles"
    )
    joined_df = skew_join(
        pairs_df.join(sets_df, "set_key"), partners_df, ["partner"], "inner"
    )
    return joined_df.mapInArrow(verify_batches, _LINK_SCHEMA)


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and ``right``."""
    sides = [from_bytes(sets, np.uint64) for sets in (left, right)]
    shared_shingles = np.intersect1d(*(shingles for shingles, _ in sides))
    sparse_sides = []
    for shingles, offsets in sides:
        columns = find_in_sorted(shared_shingles, shingles)
        order = np.argsort(columns)
        sparse_sides.append(
            (len(offsets) - 1, offsets_to_row_indices(offsets)[order], columns[order])
        )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(shared_shingles) - start)
        matrices = []
        for num_sets, rows, columns in sparse_sides:
            batch_slice = slice(*np.searchsorted(columns, [start, start + width]))
            matrices.append(np.zeros((num_sets, width), np.float32))
            matrices[-1][rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int32)
    return overlaps


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_tile_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Compare a tile's two parts and return edges from matched sets to their component roots."""
    parts, set_keys, sizes = (
        tile[name].to_numpy() for name in ("part", "set_key", "size")
    )
    left, right = (
        np.flatnonzero(parts == tile[name][0].as_py()) for name in TILE_PART_COLUMNS
    )
    overlaps = _intersection_sizes(
        *(tile["shingles"].take(side).combine_chunks() for side in (left, right))
    )
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(
            overlaps, sizes[left, None] + sizes[right], threshold_percent
        )
    )
    roots = _component_roots(len(tile), left[rows], right[columns])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        [set_keys[non_roots], set_keys[roots[non_roots]]], names=_LINK_COLUMNS
    )


def verify_dense_groups(
    members_df: DataFrame, sets_df: DataFrame, threshold_percent: int, part_weight: int
) -> DataFrame:
    """Return edges spanning all matches of each group's non-core sets, at most one per set and tile.

    ``members_df`` has ``crowd`` (the group ID), ``set_key``, ``size`` and a ``core`` flag for sets
    already known to be connected. Each non-core set is compared with every set in its group, so
    the cost is linear when nearly all sets are core. A task loads two parts of about
    ``part_weight`` each.
    """
    weighted_df = members_df.selectExpr(
        "*", "core AS passive", f"size + {_SET_OVERHEAD_WEIGHT} AS weight"
    )
    assignments_df = assign_tiles(weighted_df, ["crowd"], part_weight).drop(
        "core", "passive", "weight"
    )
    tiles = group_by_tile(assignments_df.join(sets_df, "set_key"), ["crowd"])
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold_percent), _LINK_SCHEMA
    )
