"""Exact per-language counts of all words and short phrases in a corpus.

Each text is ASCII-lowercased and split into *segments* at punctuation and line breaks. A phrase is
a word n-gram within one segment. Words are counted first so that the most frequent get short ids.

Each task then inserts the words starting at every position, up to the maximum phrase length, into
a :mod:`hat_trie`. A full trie is spilled as sorted runs, one per *prefix partition*, and each
partition's runs are merged. A phrase's count is the sum over all keys with that prefix, so each
position is shuffled once rather than once per phrase length.

Keys are partitioned by their first two words. If both are *hot* (too frequent for one partition),
the next word is added to the partition key, and so on. This spreads the keys under a hot prefix
across partitions to avoid skew, and the prefix itself is counted under a separate key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
    to_binary_array,
    to_list_array,
)
from stagewarden.llm.hat_trie import KeyCounts, HatTrie, key_hashes, argsort_keys
from stagewarden.llm.tasks import CHUNK_BYTES, Columns, iter_chunks, map_chunks
from stagewarden.llm.words import Spans, TextBatch
from stagewarden.session import get_shuffle_partitions
from stagewarden.storage.scratch import materialize

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = PHRASE_DELIMITERS + b" \t"
UNDETERMINED_LANGUAGE = "und"

# Runs store word ids as 16-bit codes: 0 for padding after a key's last word, a common word's rank,
# or this sentinel for a rare word whose hash is stored separately. Decoded keys hold the hash itself.
_RARE_WORD_CODE = np.iinfo(np.uint16).max
_RUN_SCHEMA = "partition int, codes binary, rare binary, counts binary"
_CHUNK_BYTES = 2 * CHUNK_BYTES


def _tokenize_words(docs: pa.RecordBatch) -> tuple[Spans, np.ndarray]:
    """Return the word spans of a chunk and a language-specific hash for each word."""
    batch = TextBatch(pc.ascii_lower(docs["text"]))
    words = batch.runs(~batch.among(WORD_DELIMITERS))
    lang_hashes = np.repeat(
        docs["lang_hash"].to_numpy().view(np.uint64), np.diff(words.bounds)
    )
    return words, mix64(words.hashes + lang_hashes)


def _count_words(docs: pa.RecordBatch) -> Columns:
    words, hashes = _tokenize_words(docs)
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    unique_indices = order[offsets[:-1]]
    lengths = (words.ends - words.starts)[unique_indices]
    word_bytes = words.batch.data[concat_ranges(words.starts[unique_indices], lengths)]
    return {
        "lang": docs["lang"].take(offsets_to_row_indices(words.bounds)[unique_indices]),
        "word": to_binary_array(word_bytes, lengths_to_offsets(lengths)).view(
            pa.string()
        ),
        "word_hash": hashes[unique_indices].view(np.int64),
        "count": np.diff(offsets),
    }


@dataclass(frozen=True)
class _EncodingLayout:
    """Encoding and partitioning settings shared by all tasks.

    ``common`` holds word hashes by frequency rank, starting at 1. The first ``hot`` are hot words.
    """

    common: np.ndarray
    hot: int
    max_words: int
    partitions: int

    def keys(self, docs: pa.RecordBatch) -> np.ndarray:
        """Build a key for each position that starts a phrase, plus one for each of its hot prefixes."""
        words, hashes = _tokenize_words(docs)
        ranks = pc.index_in(hashes, pa.array(self.common)).fill_null(-1).to_numpy() + 1
        ids = np.pad(
            np.where(ranks > 0, ranks.astype(np.uint64), hashes), (0, self.max_words)
        )
        segment_ids = np.searchsorted(
            np.flatnonzero(words.batch.among(PHRASE_DELIMITERS)), words.starts
        )
        segment_ids = np.pad(segment_ids, (0, self.max_words), constant_values=-1)
        starts = np.flatnonzero(
            segment_ids[: len(hashes)] == segment_ids[1 : len(hashes) + 1]
        )
        positions = starts[:, None] + np.arange(self.max_words)
        keys = ids[positions] * (segment_ids[positions] == segment_ids[starts, None])
        prefixes = [
            keys[self._splits_after(keys, length)]
            for length in range(2, self.max_words)
        ]
        for length, prefix in enumerate(prefixes, 2):
            prefix[:, length:] = 0
        return np.concatenate([keys, *prefixes])

    def _splits_after(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the keys that extend past a hot prefix of ``length`` words."""
        extends_hot_prefix = keys[:, length] > 0
        for ids in keys.T[:length]:
            extends_hot_prefix &= ids <= self.hot
        return extends_hot_prefix

    def runs(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Partition sorted keys and encode each partition's sorted run as one row."""
        prefixes = keys.copy()
        for length in range(2, self.max_words):
            prefixes[:, length] *= self._splits_after(keys, length)
        partition_ids = key_hashes(prefixes) % self.partitions
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.partitions)), kind="stable"
        )
        offsets = run_offsets(partition_ids[order])
        ids = keys.take(order, 0, out=prefixes).ravel()
        rare_indices = np.flatnonzero(ids >= _RARE_WORD_CODE)
        codes = ids.astype(np.uint16)
        codes[rare_indices] = _RARE_WORD_CODE
        columns = {
            "partition": partition_ids[order[offsets[:-1]]].astype(np.int32),
            "codes": to_binary_array(codes, offsets * self.max_words),
            "rare": to_binary_array(
                ids[rare_indices],
                np.searchsorted(rare_indices, offsets * self.max_words),
            ),
            "counts": to_binary_array(counts[order], offsets),
        }
        return pa.record_batch(columns)

    def merged(self, acc: KeyCounts, runs: pa.RecordBatch) -> KeyCounts:
        """Merge ``acc`` and ``runs`` into one sorted run, summing the counts of duplicate keys."""
        ids = from_bytes(runs["codes"], np.uint16)[0].astype(np.uint64)
        ids[ids == _RARE_WORD_CODE] = from_bytes(runs["rare"], np.uint64)[0]
        keys = np.concatenate([acc[0], ids.reshape(-1, self.max_words)])
        counts = np.concatenate([acc[1], from_bytes(runs["counts"], np.int64)[0]])
        order = argsort_keys(keys)
        keys = keys.take(order, 0)
        group_starts = run_offsets(*keys.T)[:-1]
        return keys.take(group_starts, 0), np.add.reduceat(counts[order], group_starts)

    def frequent(
        self, key_counts: KeyCounts, length: int, min_count: int
    ) -> pa.RecordBatch:
        """Return a merged partition's phrases of ``length`` words with at least ``min_count`` occurrences."""
        keys, counts = key_counts
        if length < self.max_words:
            counts = counts * ~self._splits_after(keys, length)
        group_starts = run_offsets(*keys.T[:length])[:-1]
        totals = np.add.reduceat(counts, group_starts)
        is_frequent = (totals >= min_count) & (keys[group_starts, length - 1] > 0)
        hashes = keys[group_starts[is_frequent], :length].ravel()
        hashes[hashes < _RARE_WORD_CODE] = self.common[
            hashes[hashes < _RARE_WORD_CODE] - 1
        ]
        offsets = np.arange(np.count_nonzero(is_frequent) + 1) * length
        return pa.record_batch(
            {
                "hashes": to_list_array(hashes.view(np.int64), offsets),
                "count": totals[is_frequent],
            }
        )


def _plan_layout(
    word_counts: DataFrame, max_words: int, task_keys: int
) -> _EncodingLayout:
    total_words = word_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    num_partitions = max(
        total_words // task_keys + 1, get_shuffle_partitions(word_counts.sparkSession)
    )
    ranked = word_counts.select("word_hash", "count").orderBy(
        F.desc("count"), "word_hash"
    )
    hashes, counts = (
        column.to_numpy()
        for column in ranked.limit(_RARE_WORD_CODE - 1).toArrow().columns
    )
    num_hot_words = np.count_nonzero(counts > total_words // (2 * num_partitions))
    return _EncodingLayout(
        hashes.view(np.uint64), int(num_hot_words), max_words, num_partitions
    )


def _spill_sorted_runs(
    layout: _EncodingLayout, task_keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = HatTrie(layout.max_words)
    for docs in iter_chunks(batches, _CHUNK_BYTES):
        keys = layout.keys(docs)
        for key_batch in np.array_split(keys, len(keys) // task_keys + 1):
            trie.add(key_batch, np.ones(len(key_batch), np.int64))
            if len(trie) >= task_keys:
                yield layout.runs(*trie.spill())
    if len(trie):
        yield layout.runs(*trie.spill())


def _decode_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = phrases.selectExpr(
        "hashes", "count", "posexplode(hashes) AS (place, word_hash)"
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        skew_join(exploded, vocabulary.drop("count"), ["word_hash"], "inner")
        .groupBy("hashes", "lang", "count")
        .agg(ordered_words.alias("words"))
        .select("lang", "words", "count")
    )


def count_phrases(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, task_keys: int = 500_000
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per language.

    Returns ``lang``, a ``words`` array and its ``count``. Occurrences may overlap. A row with an empty
    array holds each language's total word count, regardless of ``min_count``. Null text is treated
    as empty and a null language as ``und``. Duplicate rows are each counted, other columns are
    ignored, and empty input gives empty output. Words are identified by 64-bit hashes.

    The texts are read twice. ``task_keys`` sets the trie's spill threshold and the approximate number
    of keys per partition, and only affects performance. Texts are never split, so a worker also
    needs memory of about 40 times the size of the longest one.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words and occurs at least once.")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    schema = "lang string, word string, word_hash long, count long"
    word_counts = materialize(
        map_chunks(texts, _count_words, schema, 2 * _CHUNK_BYTES)
        .groupBy("word_hash", "lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    layout = _plan_layout(word_counts, max_words, task_keys)

    def merge_runs(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_counts = np.empty((0, max_words), np.uint64), np.empty(0, np.int64)
        for batch in runs:
            key_counts = layout.merged(key_counts, batch)
        return (
            layout.frequent(key_counts, length, min_count)
            for length in range(2, max_words + 1)
        )

    phrases = (
        texts.drop("lang")
        .mapInArrow(partial(_spill_sorted_runs, layout, task_keys), _RUN_SCHEMA)
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "partition")
        .groupBy("partition")
        .applyInArrow(merge_runs, "hashes array<long>, count long")
    )
    frequent_words = word_counts.where(F.col("count") >= min_count)
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("count"))
    return (
        _decode_phrases(phrases, frequent_words)
        .union(frequent_words.select("lang", F.array("word"), "count"))
        .union(totals.select("lang", F.array().cast("array<string>"), "count"))
    )
