"""Bloom filter that avoids shuffling wide rows that a join would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 1 << 20


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose long ``key`` may be in ``keys_df``, without shuffling ``df``.

    There are no false negatives. False positives increase as the number of keys approaches the
    number of bits in the filter, which only affects the cost of the exact join that must follow.
    """
    word_index = F.expr(f"pmod(xxhash64({key} >> 6), {BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(f"1L << int({key} & 63)")
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"))
    return joined.where(F.col("_bits").bitwiseAND(bit_mask) != 0).drop("_word", "_bits")
