"""Exact deduplication with a two-pass Bloom prefilter, using only built-in functions.

The first pass hashes each text into a few cells of a counting Bloom filter and keeps the cells
with a count above one. The second pass probes those cells for every row. A row with any cell that
was hit only once is unique and passes straight through; only the remaining candidates are shuffled
and compared. The filter has no false negatives, so its size affects cost but never the result.

Texts are duplicates if they are identical after removing whitespace, with null treated as empty.
The longest original text in each group is kept, with ties broken by the smallest ``doc_id``, nulls
last. Among identical rows, exactly one is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.llm.columns import (
    BITMAP_BITS,
    BITMAP_BYTES,
    WHITE_SPACE,
    is_bit_set,
    null_to_empty,
)
from stagewarden.llm.dropping import drop_documents
from stagewarden.storage.scratch import materialize

# Blocked Bloom filter: all cells for a text fall in one block, a 4 KiB Spark bitmap.
BLOCK_BYTES = BITMAP_BYTES
BLOCK_CELLS = BITMAP_BITS
# These settings give a false positive rate of about 1 in 1,400.
NUM_HASH_PROBES = 3
CELLS_PER_ROW = 32
# Maximum size of one broadcast. A larger filter is folded to this size, up to MAX_FOLDS times.
MAX_FILTER_BYTES = 128 << 20
MAX_FOLDS = 24


def text_digest(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the text with whitespace removed."""
    stripped = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, null_to_empty(text)
    )
    return F.sha2(stripped, 256)


def _probe_index(seed: int, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256", F.lit(seed)), F.lit(num_buckets))


def split_candidate_duplicates(
    df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``text_sha256`` into candidate duplicates and rows known to be unique.

    Neither output is shuffled. The counting filter scales with the input and stays distributed.
    Cells with a count above one are sparse, so the filter remains selective after being folded
    into the ``max_filter_bytes`` broadcast to each executor. Exceeding ``MAX_FOLDS`` would
    saturate it, so blocks are split into ranges within that limit. Each range has its own
    broadcast and its own pass over the input: one per 800 million rows at the default size.
    """
    num_blocks = df.count() * CELLS_PER_ROW // BLOCK_CELLS + 1
    num_folded_blocks = max(1, min(num_blocks, max_filter_bytes // BLOCK_BYTES))
    block = _probe_index(NUM_HASH_PROBES, num_blocks)
    span = MAX_FOLDS * num_folded_blocks
    cells = [_probe_index(seed, BLOCK_CELLS) for seed in range(NUM_HASH_PROBES)]

    def fold_block(block_index: Column) -> Column:
        return block_index - block_index % span + block_index % num_folded_blocks

    duplicate_bitmaps = materialize(
        df.select(
            block.alias("block"),
            F.explode(F.array_distinct(F.array(cells))).alias("cell"),
        )
        .groupBy("block", "cell")
        .count()
        .where("count > 1")
        .groupBy(fold_block(F.col("block")).alias("block"))
        .agg(F.bitmap_construct_agg("cell").alias("bitmap"))
    )
    candidate_dfs, unique_dfs = [], []
    for start in range(0, num_blocks, span):
        bitmaps = duplicate_bitmaps.where(
            F.col("block").between(start, start + span - 1)
        )
        # Skip the range filter when all rows would pass it, since it recomputes the digest.
        range_rows = (
            df.where(block.between(start, start + span - 1))
            if num_blocks > span
            else df
        )
        joined = range_rows.join(
            F.broadcast(bitmaps), fold_block(block) == bitmaps.block, "left"
        )
        all_set = reduce(and_, (is_bit_set(bitmaps.bitmap, cell) for cell in cells))
        is_candidate = F.coalesce(all_set, F.lit(False))
        candidate_dfs.append(joined.where(is_candidate).select(df["*"]))
        unique_dfs.append(joined.where(~is_candidate).select(df["*"]))
    return union_by_name(candidate_dfs), union_by_name(unique_dfs)


def _with_canonical_record(
    docs: DataFrame, tiebreaker: Column, max_filter_bytes: int
) -> DataFrame:
    """Return each row's ``text_sha256``, ``group_size``, sort key ``own`` and group's ``best`` key.

    ``tiebreaker`` must be unique per row.
    """
    sort_key = F.struct(
        (-F.length(null_to_empty("text"))).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        tiebreaker.alias("last_resort"),
    )
    digests = materialize(
        docs.select(text_digest("text").alias("text_sha256"), sort_key.alias("own"))
    )
    candidate_df, unique_df = split_candidate_duplicates(digests, max_filter_bytes)
    groups = candidate_df.groupBy("text_sha256").agg(
        F.min("own").alias("best"), F.count("*").alias("group_size")
    )
    singletons = unique_df.withColumns(
        {"best": F.col("own"), "group_size": F.lit(1).cast("long")}
    )
    return skew_join(candidate_df, groups, ["text_sha256"]).unionByName(singletons)


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Each text is read once, in full. Other columns are ignored, and empty input gives empty output.
    """
    return _with_canonical_record(
        docs, F.monotonically_increasing_id(), max_filter_bytes
    ).select(
        "own.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("own.last_resort") == F.col("best.last_resort")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged. Empty input gives empty output.

    Each text is hashed once and never shuffled: the filter operates on digests, and
    :func:`drop_documents` then removes the non-canonical rows.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        tiebreaker = F.struct(F.xxhash64("text").alias("spelling"), "place")
        with_canonical = _with_canonical_record(df, tiebreaker, max_filter_bytes)
        return with_canonical.where("group_size > 1 AND own != best").select(
            "own.last_resort.place"
        )

    return drop_documents(docs, find_duplicates, max_filter_bytes)
