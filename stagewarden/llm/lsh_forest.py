"""An LSH forest over MinHash signatures, based on Bawa, Condie and Ganesan (2005).

Each tree assigns a set a *key* of ``DEPTH`` labels, one per MinHash value, and is stored as a sorted
list of those keys. A subtree is then a contiguous range with a common prefix. A set's *region* is
its largest subtree at depth ``MIN_DEPTH`` or more with at most ``region_size`` sets: shallow where
sets are sparse and deep where they are dense. Sets in the same region form candidate pairs. A leaf
that still exceeds the limit is *dense*, and its members are emitted individually instead of as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.llm.arrays import concat_ranges, mix64
from stagewarden.storage.scratch import materialize

# Each label is one byte, so a key fits in one long.
DEPTH, MIN_DEPTH = 8, 5

# Row kinds in a scan: pending entry, processed entry, candidate pair and dense leaf member.
_OPEN, _JUDGED, _PAIR, _CROWDED = range(4)
_COLUMNS = ("tree", "key", "set_key", "partner", "kind")
_TREE, _KEY, _SET, _PARTNER, _KIND = range(len(_COLUMNS))


def required_num_trees(percent: int, max_miss_probability: float) -> int:
    """Return the tree count that bounds the probability of two sets at the threshold sharing no leaf."""
    tree_miss_probability = 1 - (percent / 100) ** DEPTH
    return (
        math.ceil(math.log(max_miss_probability, tree_miss_probability))
        if tree_miss_probability
        else 1
    )


def tree_keys(shingles: np.ndarray, offsets: np.ndarray, num_trees: int) -> np.ndarray:
    """Return one row of per-tree keys for each set of shingle hashes delimited by ``offsets``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_trees * DEPTH + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
    for column, multiplier in enumerate(multipliers):
        min_hashes[non_empty, column] = np.minimum.reduceat(
            values * multiplier, offsets[non_empty]
        )
    return (mix64(min_hashes) >> 56).astype(np.uint8).view(">i8").astype(np.int64)


def may_meet_threshold(
    keys_col: str, other_keys_col: str, percent: int, num_trees: int
) -> Column:
    """Check whether the Hamming distance of two signatures is plausible for the similarity threshold.

    Labels of different MinHash values differ in 4 bits on average, with a variance of 2. The cutoff
    is six standard deviations above the expected distance for sets at the threshold.
    """
    num_labels = num_trees * DEPTH
    mismatch_rate = 1 - percent / 100
    variance = num_labels * (
        2 * mismatch_rate + 16 * mismatch_rate * (1 - mismatch_rate)
    )
    bit_diffs = F.zip_with(
        keys_col,
        other_keys_col,
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    distance = F.aggregate(bit_diffs, F.lit(0), lambda acc, x: acc + x)
    return distance <= 4 * num_labels * mismatch_rate + 6 * math.sqrt(variance)


def region_ends(tree_ids: np.ndarray, keys: np.ndarray, region_size: int) -> np.ndarray:
    """Return the exclusive end index of each sorted entry's region, or 0 if it is in a dense leaf."""
    adjacent_xor = (keys[1:] ^ keys[:-1]).view(np.uint64)
    common_prefix = sum(
        adjacent_xor >> (8 * dropped_labels) == 0 for dropped_labels in range(DEPTH)
    )
    common_prefix[tree_ids[1:] != tree_ids[:-1]] = 0
    ends = np.zeros(len(keys), np.int64)
    for depth in range(DEPTH, MIN_DEPTH - 1, -1):
        offsets = np.flatnonzero(
            np.concatenate([[True], common_prefix < depth, [True]])
        )
        sizes = np.diff(offsets)
        ends = np.where(
            np.repeat(sizes <= region_size, sizes), np.repeat(offsets[1:], sizes), ends
        )
    return ends


def _generate_candidates(
    entries: np.ndarray, indices: np.ndarray, region_size: int
) -> np.ndarray:
    """Pair each entry at ``indices`` with later entries in its region, or flag it as in a dense leaf."""
    ends = region_ends(entries[_TREE], entries[_KEY], region_size)[indices]
    pair_counts = np.maximum(ends - indices - 1, 0)
    pairs = entries[:, np.repeat(indices, pair_counts)]
    dense_entries = entries[:, indices[ends == 0]]
    pairs[_PARTNER] = entries[_SET, concat_ranges(indices + 1, pair_counts)]
    pairs[_KIND], dense_entries[_KIND] = _PAIR, _CROWDED
    return np.hstack([pairs, dense_entries])


def _scan_partition(
    batches: Iterator[pa.RecordBatch], region_size: int, sees_all: bool
) -> Iterator[pa.RecordBatch]:
    """Process each pending entry once ``region_size`` neighbours are available on both sides.

    Entries at the partition boundaries are emitted with their local neighbours for a second pass,
    unless ``sees_all`` is set, in which case they are processed here.
    """
    boundary = np.empty((len(_COLUMNS), 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [boundary, np.stack([batch[name].to_numpy() for name in _COLUMNS])]
        )
        ready = region_size + np.flatnonzero(
            entries[_KIND, region_size:-region_size] == _OPEN
        )
        if len(ready):
            yield pa.record_batch(
                list(_generate_candidates(entries, ready, region_size)), names=_COLUMNS
            )
        entries[_KIND, ready] = _JUDGED
        boundary = np.delete(entries, slice(2 * region_size, -2 * region_size), axis=1)
    if sees_all and boundary.size:
        boundary = _generate_candidates(
            boundary, np.flatnonzero(boundary[_KIND] == _OPEN), region_size
        )
    yield pa.record_batch(list(boundary), names=_COLUMNS)


def search_forest(
    signatures: DataFrame, region_size: int
) -> tuple[DataFrame, DataFrame]:
    """Sort and scan the LSH forest for ``signatures``, which has ``set_key`` and ``keys`` columns.

    Returns the distinct (``set_key``, ``partner``) candidate pairs and the (``set_key``, ``leaf``)
    memberships of dense leaves. Range partitioning can spread even one leaf over many tasks. The few
    entries at partition boundaries get a second pass, so partitioning does not affect the result.
    """
    sort_columns = _COLUMNS[:_PARTNER]
    schema = ", ".join(f"{name} long" for name in _COLUMNS)

    def sort_and_scan(entries: DataFrame, sees_all: bool) -> DataFrame:
        scan = partial(_scan_partition, region_size=region_size, sees_all=sees_all)
        return materialize(
            entries.sortWithinPartitions(*sort_columns).mapInArrow(scan, schema)
        )

    entries = signatures.selectExpr(
        "set_key", "posexplode(keys) AS (tree, key)"
    ).selectExpr("bigint(tree)", "key", "set_key", "0L AS partner", f"{_OPEN}L AS kind")
    first_pass = sort_and_scan(
        entries.repartitionByRange(*sort_columns), sees_all=False
    )
    boundary_entries = first_pass.where(F.col("kind").isin(_OPEN, _JUDGED)).repartition(
        1
    )
    results = first_pass.union(sort_and_scan(boundary_entries, sees_all=True))
    pairs = results.where(F.col("kind") == _PAIR).selectExpr(
        "greatest(set_key, partner) AS set_key", "least(set_key, partner) AS partner"
    )
    dense_entries = results.where(F.col("kind") == _CROWDED)
    return pairs.distinct(), dense_entries.selectExpr(
        "set_key", "xxhash64(tree, key) AS leaf"
    )
