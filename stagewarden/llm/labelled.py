"""Bounded sampling of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one integer ``label`` per ``doc_id``, dropping nulls and ids whose labels conflict."""
    return (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def sample_labelled_documents(
    df: DataFrame, value_col: str, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``value_col`` for at most ``max_labelled`` documents.

    Only the ids with the smallest hashes are sampled, which bounds the broadcast size. An id with
    multiple values contributes one of them, and null values are dropped.
    """
    sample = (
        resolve_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return (
        df.select("doc_id", value_col)
        .dropna()
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(value_col).alias(value_col))
    )
