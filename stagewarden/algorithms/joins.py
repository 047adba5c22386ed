"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stagewarden.algorithms.lanes import skew_bucket_columns

# Maximum number of tasks that :func:`salt_bucket` spreads one key's rows across.
NUM_SALT_BUCKETS = 1024

KEY_HASH = "key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``KEY_HASH`` to a hash of ``keys``. Use it alongside the keys, never instead of them."""
    return df.withColumn(KEY_HASH, F.expr(f"xxhash64({', '.join(keys)})"))


def group_by_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``KEY_HASH`` followed by ``keys``. The hash column is kept in the result.

    Aggregates over strings and structs are sort-based, and a sort is only fast when its first
    column is selective. A hash stays selective even if one scan or one name dominates the data.
    Two such results can be joined on ``KEY_HASH`` and their keys without another shuffle or sort.
    """
    return with_key_hash(df, keys).groupBy(KEY_HASH, *keys, *skew_bucket_columns(df))


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A table that was
    just grouped by the join key violates the first condition, sending all rows of a hot key to one
    task. Adding a hash to the join keys gives the join its own shuffles. No broadcast is forced,
    but Spark can still choose one if the lookup table is small. If both sides are co-partitioned by
    skew bucket, they are joined within those buckets.
    """
    join_keys = [KEY_HASH, *keys, *skew_bucket_columns(df, lookup)]
    df = with_key_hash(df, keys)
    lookup = with_key_hash(lookup, keys)
    return df.join(lookup, join_keys, how).drop(KEY_HASH)


def salt_bucket(*columns: Column | str, salts: int = NUM_SALT_BUCKETS) -> Column:
    """Return a uniform salt in ``[0, salts)``, hash-based so task retries are deterministic."""
    return F.pmod(F.hash(*columns), F.lit(salts))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
