"""Hash bucketing, which lets a write overwrite only the affected partitions of a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.storage.folders import Folder

# Bucket count for new tables; defaults to one per cluster core. Existing tables keep their count.
BUCKETS_CONF_KEY = "spark.stagewarden.table.buckets"


def get_default_bucket_count(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BUCKETS_CONF_KEY, None) or spark.sparkContext.defaultParallelism
    )


def bucket_folder(bucket: int | str) -> str:
    return f"bucket={bucket}"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning on ``column`` into ``count`` buckets."""

    column: str
    count: int

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(self.column), F.lit(self.count))
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        bucket_ids_df = self._labelled(df).select("bucket").distinct()
        return sorted(bucket_id for (bucket_id,) in bucket_ids_df.collect())

    def write(self, df: DataFrame, folder: Folder) -> list[int]:
        """Append to ``folder`` and return its bucket IDs. Large buckets are split across tasks."""
        rebalanced_df = self._labelled(df).hint("rebalance", "bucket")
        rebalanced_df.write.partitionBy("bucket").mode("append").parquet(folder.path)
        return [
            int(name.partition("=")[2]) for name in folder.names(bucket_folder("*"))
        ]
