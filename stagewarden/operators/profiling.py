"""Profile the ingested data across all triplets, mostly using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.functions.measures import null_to_zero
from stagewarden.functions.times import parse_time_text, utc_date
from stagewarden.operators.responses import EntryList

# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ACTIVITY_WINDOW_DAYS = 7

OPERATION_TIMES = EntryList(
    "entries",
    {
        "execution_start_time": "execution_start_time",
        "execution_end_time": "execution_end_time",
    },
)
COMMIT_TIMES = EntryList("entries", {"author_date": "author.date"})


def normalize_timestamps(
    operation_pages: DataFrame, commit_pages: DataFrame
) -> DataFrame:
    """Parse each distinct deployment and commit timestamp string to UTC, or null if unparseable."""

    def unpivot_timestamps(entry_list: EntryList, pages: DataFrame) -> DataFrame:
        return entry_list.entries(pages).unpivot(
            [], list(entry_list.fields), "source_field", "raw_text"
        )

    return (
        unpivot_timestamps(OPERATION_TIMES, operation_pages)
        .union(unpivot_timestamps(COMMIT_TIMES, commit_pages))
        .where("raw_text IS NOT NULL")
        .groupBy("source_field", "raw_text")
        .agg(
            parse_time_text("raw_text").alias("parsed_at"),
            F.count("*").alias("occurrences"),
        )
    )


def estimate_active_items(item_changes: DataFrame) -> DataFrame:
    """Estimate distinct items and authors per commit date and over its trailing seven-day window.

    The changes are read once into daily HyperLogLog sketches, which are merged for each window.
    """
    author_hash = F.when(
        F.isnotnull("committed_by"), F.xxhash64(F.lower("committed_by"))
    )
    key_hashes = {
        "items": F.xxhash64("triplet_name", "name_key"),
        "authors": author_hash,
    }
    sketches = [
        F.hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    ]
    daily_sketches = (
        item_changes.where("committed_at IS NOT NULL AND name_key != ''")
        .groupBy(utc_date("committed_at").alias("day"))
        .agg(*sketches)
    )
    is_same_day = F.col("days_later") == 0
    estimates = [
        null_to_zero(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(in_period, F.col(name))))
        ).alias(f"{name}_{period}")
        for period, in_period in (
            ("day", is_same_day),
            (f"{ACTIVITY_WINDOW_DAYS}d", F.lit(True)),
        )
        for name in key_hashes
    ]
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.lit(list(range(ACTIVITY_WINDOW_DAYS))))
        )
        .groupBy(F.date_add("day", "days_later").alias("commit_date"))
        .agg(*estimates, F.bool_or(is_same_day).alias("has_commits"))
        .where("has_commits")
        .drop("has_commits")
    )


def estimate_drift_quantiles(drifts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ``drift_hours`` per item type."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        "drift_hours", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        drifts.where("drift_hours IS NOT NULL")
        .groupBy("item_type")
        .agg(
            F.count("*").alias("findings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
