"""Word shingle sets, with shingles globally ordered by ascending frequency.

Each set is identified by ``set_key``, a 64-bit hash of its shingles, so duplicates share one set.
A shingle unique to one set cannot be in any intersection and is only counted. Every other shingle
is encoded as a *token*: an integer that is the same across sets and sorts by the number of sets
containing the shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import union_by_name
from stagewarden.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    mix64,
    to_list_array,
)
from stagewarden.llm.tasks import CHUNK_BYTES, Columns, map_chunks
from stagewarden.llm.words import TextBatch, compute_ngram_hashes
from stagewarden.session import get_shuffle_partitions
from stagewarden.storage.scratch import materialize

# Approximate number of shingle occurrences that a task sorts at a time.
BUCKET_SHINGLES = 2_000_000
# Maximum number of shingles treated as hot keys, which caps their broadcast at 8 MB.
MAX_HOT_SHINGLES = 1_000_000

_CHUNK_BYTES = 2 * CHUNK_BYTES
_PACKED_SCHEMA = "bucket int, holders array<long>, items array<long>"
# Minimum document frequency within a chunk for a shingle to be reported.
_MIN_REPORTED_FREQUENCY = 3
# A token stores the frequency in its high bits and a serial number in its low bits.
# Hot shingles are assigned the maximum frequency.
_SERIAL_BITS = 46
_HOT_FREQUENCY = (1 << (63 - _SERIAL_BITS)) - 1


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their row offsets, and each text's set key."""
    words = TextBatch(pc.ascii_lower(texts)).words()
    hashes, keep_mask = compute_ngram_hashes(words, n)
    # Keep the first n-gram of each non-empty text, even if it has fewer than n words.
    keep_mask[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    hashes = hashes[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, words.bounds))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    first_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    hashes = hashes[first_indices]
    offsets = np.searchsorted(first_indices, offsets)
    return (
        hashes.view(np.int64),
        offsets,
        mix64(row_sums(hashes, offsets)).view(np.int64),
    )


def _describe_chunk(n: int, docs: pa.RecordBatch) -> Columns:
    shingles, offsets, set_keys = shingle_sets(docs["text"], n)
    unique_shingles, doc_counts = np.unique(shingles, return_counts=True)
    is_frequent = doc_counts >= _MIN_REPORTED_FREQUENCY
    frequent_shingles = pa.StructArray.from_arrays(
        [unique_shingles[is_frequent], doc_counts[is_frequent]], ["shingle", "holders"]
    )
    return {
        "doc_id": docs["doc_id"],
        "row_key": docs["row_key"],
        "set_key": pa.array(set_keys, mask=np.diff(offsets) == 0),
        "size": np.diff(offsets),
        "repeated": to_list_array(
            frequent_shingles,
            np.minimum(np.arange(len(offsets)), 1) * len(frequent_shingles),
        ),
    }


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, set ``size`` and ``set_key`` (null if empty).

    The first row of each chunk also lists that chunk's frequent shingles in ``repeated``.
    """
    schema = (
        "doc_id long, row_key long, set_key long, size long, "
        "repeated array<struct<shingle: long, holders: long>>"
    )
    return map_chunks(docs, partial(_describe_chunk, n), schema, _CHUNK_BYTES)


def hot_shingles(set_stats_df: DataFrame, min_doc_freq: int) -> np.ndarray:
    """Return shingles known to occur in at least ``min_doc_freq`` texts, least frequent first."""
    hot_df = (
        set_stats_df.select(F.inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(F.col("holders") >= min_doc_freq)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    return hot_df.toArrow()["shingle"].to_numpy()[::-1]


@dataclass(frozen=True)
class _ShufflePass:
    """One of ``count`` passes, each shuffling an equal share of shingles to its own ``buckets``."""

    number: int
    count: int
    buckets: int

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> 32) % self.count == self.number

    def serials(self, bucket_id: int, num_serials: int) -> np.ndarray:
        """Generate serial numbers that are unique across all buckets and passes."""
        return (
            np.arange(num_serials) * self.count + self.number
        ) * self.buckets + bucket_id


def _pack_by_bucket(
    partition_keys: np.ndarray,
    num_buckets: int,
    set_keys: np.ndarray,
    items: np.ndarray,
) -> Columns:
    """Pack (set key, item) pairs into one ``_PACKED_SCHEMA`` row per bucket."""
    bucket_ids = (partition_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
        "holders": to_list_array(set_keys[order], offsets),
        "items": to_list_array(items[order], offsets),
    }


def _distinct_pairs(
    set_keys: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((items, set_keys))
    first_indices = order[run_offsets(set_keys[order], items[order])[:-1]]
    return set_keys[first_indices], items[first_indices]


def _partition_shingles(
    docs: pa.RecordBatch,
    n: int,
    sorted_hot_keys: np.ndarray,
    shuffle_pass: _ShufflePass,
) -> Columns:
    """Partition this pass's shingles by hash, or by the row's ``salt`` for hot shingles."""
    shingles, offsets, set_keys = shingle_sets(docs["text"], n)
    pass_indices = np.flatnonzero(shuffle_pass.holds(shingles))
    shingles = shingles[pass_indices]
    row_indices = offsets_to_row_indices(offsets)[pass_indices]
    partition_keys = np.where(
        find_in_sorted(sorted_hot_keys, shingles) < 0,
        shingles,
        docs["salt"].to_numpy()[row_indices],
    )
    return _pack_by_bucket(
        partition_keys, shuffle_pass.buckets, set_keys[row_indices], shingles
    )


def _filter_shared_shingles(
    bucket: pa.Table, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (set key, shingle) pairs whose shingle is hot or occurs more than once."""
    shingles = from_list_array(bucket["items"])[0]
    order = np.argsort(shingles)
    shingles = shingles[order]
    equals_next = shingles[1:] == shingles[:-1]
    keep_mask = np.append(equals_next, False)
    keep_mask[1:] |= equals_next
    hot_indices = find_in_sorted(shingles, hot_keys)
    keep_mask[hot_indices[hot_indices >= 0]] = True
    return _distinct_pairs(
        from_list_array(bucket["holders"])[0][order[keep_mask]], shingles[keep_mask]
    )


def _partition_tokens(
    bucket: pa.Table, hot_keys: np.ndarray, shuffle_pass: _ShufflePass
) -> pa.Table:
    """Encode a bucket's shared shingles as tokens and partition them by set key."""
    set_keys, shingles = _filter_shared_shingles(bucket, hot_keys)
    unique_shingles, inverse, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    serials = shuffle_pass.serials(bucket["bucket"][0].as_py(), len(unique_shingles))
    frequencies = np.minimum(frequencies, _HOT_FREQUENCY - 1)
    hot_indices = find_in_sorted(unique_shingles, hot_keys)
    hot_ranks = np.flatnonzero(hot_indices >= 0)
    frequencies[hot_indices[hot_ranks]], serials[hot_indices[hot_ranks]] = (
        _HOT_FREQUENCY,
        hot_ranks,
    )
    is_shared = frequencies[inverse] > 1
    set_keys = set_keys[is_shared]
    tokens = (frequencies << _SERIAL_BITS | serials)[inverse[is_shared]]
    return pa.table(_pack_by_bucket(set_keys, shuffle_pass.buckets, set_keys, tokens))


def _collect_token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect the distinct tokens of each set.

    Deduplicates incrementally, since every bucket may emit a heavily duplicated set's hot tokens.
    """
    chunks, num_pending = [], 0
    for batch in batches:
        chunks.append(
            [from_list_array(batch[name])[0] for name in ("holders", "items")]
        )
        num_pending += len(chunks[-1][0])
        if num_pending > BUCKET_SHINGLES:
            chunks = [_distinct_pairs(*map(np.concatenate, zip(*chunks)))]
            num_pending = 0
    set_keys, tokens = _distinct_pairs(*map(np.concatenate, zip(*chunks)))
    offsets = run_offsets(set_keys)
    yield pa.record_batch(
        {"set_key": set_keys[offsets[:-1]], "tokens": to_list_array(tokens, offsets)}
    )


def _group_by_bucket(packed_df: DataFrame) -> GroupedData:
    """Group by bucket, partitioning round-robin since hashing so few large keys would cause skew."""
    num_partitions = get_shuffle_partitions(packed_df.sparkSession)
    return packed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def shared_tokens(
    docs: DataFrame, n: int, hot_keys: np.ndarray, total_shingles: int, num_passes: int
) -> DataFrame:
    """Return the sorted ``tokens`` of each ``set_key`` that has at least one shared shingle.

    Every shingle in the corpus is shuffled once, in packed arrays, to a bucket that counts the sets
    containing it. ``hot_keys`` are already known to be frequent, so they are salted to avoid skew.
    Bucket contents do not depend on how the rows were batched, so tasks are safe to retry.

    Shingles take more space than the source text, so they are shuffled in ``num_passes`` passes.
    Each pass scans all texts and materializes its tokens before the next starts, so only one pass's
    shuffle data is on disk at a time.
    """
    sc = docs.sparkSession.sparkContext
    num_buckets = max(
        total_shingles // (num_passes * BUCKET_SHINGLES) + 1, sc.defaultParallelism
    )
    hot_by_frequency_bc = sc.broadcast(hot_keys)
    hot_by_hash_bc = sc.broadcast(np.sort(hot_keys))
    salted_df = docs.select(
        "text", F.xxhash64("doc_id", F.spark_partition_id()).alias("salt")
    )

    def compute_pass_tokens(shuffle_pass: _ShufflePass) -> DataFrame:
        shingles_df = map_chunks(
            salted_df,
            lambda batch: _partition_shingles(
                batch, n, hot_by_hash_bc.value, shuffle_pass
            ),
            _PACKED_SCHEMA,
            _CHUNK_BYTES,
        )
        tokens_df = _group_by_bucket(shingles_df).applyInArrow(
            lambda bucket: _partition_tokens(
                bucket, hot_by_frequency_bc.value, shuffle_pass
            ),
            _PACKED_SCHEMA,
        )
        return _group_by_bucket(tokens_df).applyInArrow(
            _collect_token_sets, "set_key long, tokens array<long>"
        )

    partial_tokens_df = union_by_name(
        materialize(
            compute_pass_tokens(_ShufflePass(pass_index, num_passes, num_buckets))
        )
        for pass_index in range(num_passes)
    )
    merged_tokens = F.sort_array(F.flatten(F.collect_list("tokens")))
    return partial_tokens_df.groupBy("set_key").agg(merged_tokens.alias("tokens"))
