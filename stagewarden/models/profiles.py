"""Clustering of triplets by compliance profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.session import run_concurrently
from stagewarden.sources.compliance import read_compliance_table
from stagewarden.storage.scratch import materialize
from stagewarden.vocabulary import IN_SYNC

PROFILE_FEATURES = ("synced_share", "git_share", "test_share", "prod_share")
# k-means can converge to a poor local optimum, so keep the best of this many runs.
KMEANS_NUM_RUNS = 3


def build_triplet_profiles(inventory: DataFrame) -> DataFrame:
    """Compute the fractions of rows synced, in Git, in Test and in Prod per non-null triplet."""
    flags = (
        F.col("sync_state") == IN_SYNC,
        "exists_in_git",
        "exists_in_test",
        "exists_in_prod",
    )
    shares = [
        (F.count_if(flag) / F.count("*")).alias(name)
        for name, flag in zip(PROFILE_FEATURES, flags)
    ]
    return (
        inventory.where("triplet_name IS NOT NULL").groupBy("triplet_name").agg(*shares)
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a k-means ``cluster_id`` in ``[0, clusters)``. ``profiles`` is read multiple times."""
    feature_array = F.array(*PROFILE_FEATURES)
    if profiles.select(feature_array).distinct().limit(2).count() < 2:
        # k-means cannot be fitted to a single point.
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(feature_array))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=clusters, seed=seed, predictionCol="cluster_id").fit(
            features_df
        )

    models = run_concurrently(
        profiles.sparkSession, fit_kmeans, range(KMEANS_NUM_RUNS)
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def cluster_triplet_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster triplets by compliance profile so that support can be tailored to each cluster."""
    profiles = build_triplet_profiles(
        read_compliance_table(spark, data_dir, "inventory")
    )
    return cluster_profiles(materialize(profiles), clusters)
