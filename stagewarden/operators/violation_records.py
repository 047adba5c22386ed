"""Analyze recorded violations by age and by object name frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.ordering import exact_median
from stagewarden.functions.times import DAY
from stagewarden.operators.compliance_model import with_object_key
from stagewarden.storage.scratch import materialize


def violation_aging(violations: DataFrame) -> DataFrame:
    """Compute open case counts and median and maximum age in days, per triplet and violation type.

    Repeated reports of a violation count as one case. Its age is measured from its first report
    to the latest report in the entire table.
    """
    # Wrapping both columns in a struct makes the join key null-safe.
    group_key = F.struct("triplet_name", "violation_type").alias("group")
    cases = materialize(
        with_object_key(violations)
        .groupBy(group_key, "workspace", "object_key")
        .agg(
            F.count("*").alias("reports"),
            F.unix_micros(F.min("detected_at")).alias("first_seen"),
            F.unix_micros(F.max("detected_at")).alias("last_seen"),
        )
    )
    totals = cases.groupBy("group").agg(
        F.sum("reports").alias("reports"),
        F.count("*").alias("cases"),
        F.count_if(F.isnull("first_seen")).alias("undated_cases"),
        F.min("first_seen").alias("oldest"),
    )
    medians = exact_median(
        cases.where("first_seen IS NOT NULL"), ["group"], "first_seen"
    )
    latest_report_micros = cases.agg(F.max("last_seen")).scalar()
    return totals.join(medians, "group", "left").select(
        "group.*",
        "reports",
        "cases",
        "undated_cases",
        ((latest_report_micros - F.col("median")) / DAY).alias("median_age_days"),
        ((latest_report_micros - F.col("oldest")) / DAY).alias("max_age_days"),
    )


def find_frequent_names(violations: DataFrame, min_share: float) -> DataFrame:
    """Return the object names that account for at least ``min_share`` of all named violation rows.

    Counting per name uses map-side aggregation, so exact counts are feasible without a sketch.
    """
    named_violations = with_object_key(violations.where("object_name IS NOT NULL"))
    total_count = named_violations.agg(F.count("*")).scalar()
    return (
        named_violations.groupBy("object_key")
        .agg(F.count("*").alias("estimated_violations"))
        .where(F.try_divide("estimated_violations", total_count) >= min_share)
    )
