"""Partition once by a key so that subsequent per-key operations need no further shuffles.

:func:`gather` sends all rows of a group to one partition and stores its id in ``SKEW_BUCKET``.
Spark can then run any join, aggregate or window whose keys include this column without a shuffle.
Groups too large for one task must be excluded and partitioned by finer-grained keys.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKEW_BUCKET = "lane"

# Target rows per bucket, and the row count above which a group is too large to be bucketed.
ROWS_PER_LANE, LARGE_GROUP = 80_000, 1_000
# Groups in a family with more rows than this are not colocated in one bucket.
LARGE_FAMILY_THRESHOLD = 8_000
# Maximum number of hot keys to collect. Any other key has under 1 / _NAMED_GROUPS of all rows.
_NAMED_GROUPS = 4096


def _num_skew_buckets(total: int, spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    # Spark treats a single bucket as unpartitioned and would shuffle it again.
    return ceil(max(total / ROWS_PER_LANE, min(total / LARGE_GROUP, cores), 2))


def plan_skew_buckets(rows: DataFrame, key: str) -> tuple[int, list]:
    """Return the number of buckets needed for ``rows`` and the hot values of ``key``."""
    sizes = (
        rows.where(F.isnotnull(key))
        .rollup(key)
        .count()
        .where(F.col("count") > LARGE_GROUP)
    )
    hot_counts = dict(
        sizes.orderBy(F.desc("count"), key).limit(_NAMED_GROUPS + 1).collect()
    )
    return _num_skew_buckets(hot_counts.pop(None, 1), rows.sparkSession), sorted(
        hot_counts
    )


def plan_colocated_buckets(
    rows: DataFrame, key: str, family_col: str
) -> tuple[int, list, Column]:
    """Like :func:`plan_skew_buckets`, but also return a partition key that colocates each family.

    ``key`` must be a long column. A family is the set of groups with the same ``family_col`` value.
    Colocating them lets their duplicates be combined before the next shuffle, regardless of the
    bucket count. Large families, and groups that span several families, are partitioned by ``key``
    instead. If there are too many multi-family groups or hot keys to collect, all groups are.
    """
    family_hash = F.xxhash64(family_col)
    groups = (
        rows.where(F.isnotnull(key))
        .groupBy(F.col(key).alias("value"))
        .agg(
            F.count("*").alias("size"),
            F.min(family_hash).alias("kin"),
            F.max(family_hash).alias("other_kin"),
        )
    )
    categorized = groups.selectExpr(
        f"""stack(4,
          if(size > {LARGE_GROUP}, 'large', NULL), bigint(value),
          if(kin != other_kin, 'mixed', NULL), bigint(value),
          if(size > {LARGE_GROUP}, NULL, 'family'), kin,
          'all', 0L) AS (kind, value)""",
        "size",
    ).where("kind IS NOT NULL")
    sizes = categorized.groupBy("kind", "value").agg(F.sum("size").alias("size"))
    size_window = Window.partitionBy("kind").orderBy(F.desc("size"), "value")
    ranked = sizes.where(
        f"kind != 'family' OR size > {LARGE_FAMILY_THRESHOLD}"
    ).withColumn("rank", F.row_number().over(size_window))
    stats = defaultdict(dict)
    for kind, value, size, _ in ranked.where(F.col("rank") <= _NAMED_GROUPS).collect():
        stats[kind][value] = size
    skip_colocation = F.col(key).isin(sorted(stats["mixed"])) | family_hash.isin(
        sorted(stats["family"])
    )
    partition_key = F.when(skip_colocation, F.col(key)).otherwise(family_hash)
    if len(stats["mixed"]) == _NAMED_GROUPS or len(stats["large"]) == _NAMED_GROUPS:
        partition_key = F.col(key)
    return (
        _num_skew_buckets(sum(stats["all"].values()), rows.sparkSession),
        sorted(stats["large"]),
        partition_key,
    )


def gather(rows: DataFrame, key: Column | str, lanes: int) -> DataFrame:
    """Hash-partition ``rows`` by ``key`` into ``lanes`` buckets, and add ``SKEW_BUCKET``."""
    return rows.withColumn(
        SKEW_BUCKET, F.pmod(F.hash(key), F.lit(lanes))
    ).repartitionById(lanes, SKEW_BUCKET)


def skew_bucket_columns(*dfs: DataFrame) -> list[str]:
    """Return ``[SKEW_BUCKET]`` if every DataFrame has that column, otherwise an empty list."""
    return [SKEW_BUCKET] if all(SKEW_BUCKET in df.columns for df in dfs) else []
