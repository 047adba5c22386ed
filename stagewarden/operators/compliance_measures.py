"""Aggregations for the compliance dashboard's KPI cards, charts and matrices.

All counts are row counts, including duplicates. Nulls in a grouping column form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.functions.measures import compliance_rate, null_to_zero, percent
from stagewarden.operators.compliance_model import (
    NAME_JOIN_KEYS,
    has_violation,
    with_object_key,
)
from stagewarden.vocabulary import (
    DOWNSTREAM_STAGES,
    IN_SYNC,
    ORPHANED_OBJECT,
    VIOLATION_TYPES,
)

# Slicers precomputed in the cube, each mapped to the flag column that marks it as unfiltered.
CUBE_SLICERS = {
    "workspace": "all_workspaces",
    "object_type": "all_types",
    "has_violation": "all_has_violation",
}


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _with_compliance_rate(counts: DataFrame) -> DataFrame:
    rate = compliance_rate("total_objects", "total_violations")
    return counts.withColumn("compliance_rate", rate)


def _with_violation_count(
    df: DataFrame, violations: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``reports``, the number of violation rows that match on ``join_keys``."""
    violation_counts = (
        with_object_key(violations)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("reports"))
    )
    return skew_join(df, violation_counts, join_keys).withColumn(
        "reports", null_to_zero("reports")
    )


def compute_violation_kpis(
    violations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count all violations and orphaned objects in Test or Prod, per group or overall."""
    is_orphaned = F.col("violation_type") == ORPHANED_OBJECT
    is_downstream = F.col("workspace").isin(*DOWNSTREAM_STAGES)
    return violations.groupBy(*group_cols).agg(
        F.count("*").alias("total_violations"),
        F.count_if(is_orphaned & is_downstream).alias("critical_orphans"),
    )


def executive_kpis(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute the four headline KPIs as a single row."""
    kpis = compute_violation_kpis(violations).select(
        _row_count(inventory).alias("total_objects"), "*"
    )
    return _with_compliance_rate(kpis)


def inventory_kpis(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute the inventory page's five KPIs per triplet and overall."""
    in_every_stage = (
        F.col("exists_in_dev") & F.col("exists_in_test") & F.col("exists_in_prod")
    )
    kpis = {
        "total_objects": F.count("*"),
        "objects_in_dev": F.count_if("exists_in_dev"),
        "git_backed": F.count_if("exists_in_git"),
        "fully_synced": F.count_if((F.col("sync_state") == IN_SYNC) & in_every_stage),
    }
    agg_exprs = [expr.alias(name) for name, expr in kpis.items()]
    per_name = (
        with_object_key(inventory)
        .groupBy("triplet_name", *NAME_JOIN_KEYS)
        .agg(*agg_exprs)
    )
    per_triplet = (
        _with_violation_count(per_name, violations, NAME_JOIN_KEYS)
        .groupBy(F.lit(False).alias("is_total"), "triplet_name")
        .agg(
            *(F.sum(name).alias(name) for name in kpis),
            F.sum("reports").alias("total_violations"),
        )
    )
    total = inventory.agg(*agg_exprs).withColumns(
        {"is_total": F.lit(True), "total_violations": _row_count(violations)}
    )
    return union_by_name([per_triplet, total])


def workspace_compliance(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute each workspace's compliance rate, matching violations on workspace and name."""
    join_keys = ["workspace", *NAME_JOIN_KEYS]
    object_counts = (
        with_object_key(inventory)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("objects"))
    )
    return (
        _with_violation_count(object_counts, violations, join_keys)
        .groupBy("workspace")
        .agg(
            F.sum("objects").alias("total_objects"),
            F.sum("reports").alias("total_violations"),
        )
        .transform(_with_compliance_rate)
    )


def slicer_kpi_cube(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute KPIs for every filtered or unfiltered combination of the three ``CUBE_SLICERS``.

    Violation counts are non-additive because a name can belong to several selections. The cube is
    therefore built per name first, so each name's violations are counted once per selection.
    """
    group_cols = [*CUBE_SLICERS, *CUBE_SLICERS.values()]
    object_counts = (
        with_object_key(has_violation(inventory, violations))
        .groupBy(*NAME_JOIN_KEYS, *CUBE_SLICERS)
        .agg(F.count("*").alias("objects"))
    )
    grouping_sets = [
        [*NAME_JOIN_KEYS, *slicers]
        for size in range(len(CUBE_SLICERS) + 1)
        for slicers in combinations(CUBE_SLICERS, size)
    ]
    per_name = (
        _with_violation_count(object_counts, violations, NAME_JOIN_KEYS)
        .groupingSets(grouping_sets, *NAME_JOIN_KEYS, *CUBE_SLICERS)
        .agg(
            *(
                (F.grouping(slicer) == 1).alias(flag)
                for slicer, flag in CUBE_SLICERS.items()
            ),
            F.sum("objects").alias("objects"),
            F.max("reports").alias("reports"),
        )
    )
    counts = per_name.groupBy(*group_cols).agg(
        F.sum("objects").alias("total_objects"), F.sum("reports").alias("reports")
    )
    is_unfiltered = F.least(*CUBE_SLICERS.values())
    violation_count = F.when(is_unfiltered, _row_count(violations)).otherwise(
        F.col("reports")
    )
    return _with_compliance_rate(
        counts.select(
            *group_cols, "total_objects", violation_count.alias("total_violations")
        )
    )


def environment_coverage(
    inventory: DataFrame, group_cols: Sequence[str] = ("triplet_name",)
) -> DataFrame:
    """Compute Test and Prod row counts as a percentage of the Dev count; values can exceed 100."""
    counts = inventory.groupBy(*group_cols).agg(
        F.count_if("exists_in_dev").alias("in_dev"),
        F.count_if("exists_in_test").alias("in_test"),
        F.count_if("exists_in_prod").alias("in_prod"),
    )
    return counts.withColumns(
        {
            "test_coverage_pct": percent("in_test", "in_dev"),
            "prod_coverage_pct": percent("in_prod", "in_dev"),
        }
    )


def violation_type_share(violations: DataFrame) -> DataFrame:
    """Compute each violation type's count and share of the total, in descending order.

    The unpartitioned windows process only one row per violation type.
    """
    counts = violations.groupBy("violation_type").agg(
        F.count("*").alias("total_violations")
    )
    rank_window = Window.orderBy(
        F.desc("total_violations"), F.asc_nulls_last("violation_type")
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "share_pct": percent(
                "total_violations", F.sum("total_violations").over(total_window)
            ),
            "sort_order": F.row_number().over(rank_window),
        }
    ).orderBy("sort_order")


def violation_heatmap(violations: DataFrame) -> DataFrame:
    """Pivot violation counts by triplet and type, adding a colour band for each cell."""
    violation_type = F.col("violation_type")
    type_counts = {
        name.lower(): F.count_if(violation_type == name) for name in VIOLATION_TYPES
    }
    cell_counts = {
        **type_counts,
        "other_types": F.count("*") - sum(type_counts.values()),
    }

    def get_colour_band(count: Column) -> Column:
        return F.when(count >= 4, "4+").when(count >= 1, "1-3").otherwise("0")

    matrix = violations.groupBy("triplet_name").agg(
        *(expr.alias(name) for name, expr in cell_counts.items())
    )
    return matrix.withColumns(
        {f"{name}_band": get_colour_band(F.col(name)) for name in cell_counts}
    )


def object_distribution(inventory: DataFrame) -> DataFrame:
    """Count objects by type and workspace, with row, column and grand totals."""
    dimensions = ["object_type", "workspace"]
    object_counts = inventory.groupBy(*dimensions).agg(F.count("*").alias("objects"))
    matrix = object_counts.groupingSets(
        [dimensions, dimensions[:1], dimensions[1:]], *dimensions
    ).agg(
        (F.grouping("object_type") == 1).alias("all_types"),
        (F.grouping("workspace") == 1).alias("all_workspaces"),
        F.sum("objects").alias("object_count"),
    )
    # An empty grouping set would give no grand total for an empty inventory.
    grand_total = object_counts.agg(
        F.lit(True).alias("all_types"),
        F.lit(True).alias("all_workspaces"),
        null_to_zero(F.sum("objects")).alias("object_count"),
    )
    return union_by_name([matrix, grand_total])


def get_top_violation_type(
    violations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's violation count and most common type, breaking ties lexicographically."""
    counts = violations.groupBy(*group_cols, "violation_type").agg(
        F.count("*").alias("reports")
    )
    sort_key = F.when(
        F.isnotnull("violation_type"), F.struct(-F.col("reports"), "violation_type")
    )
    return counts.groupBy(*group_cols).agg(
        null_to_zero(F.sum("reports")).alias("total_violations"),
        F.min(sort_key)["violation_type"].alias("top_violation_type"),
    )


def triplet_health(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Summarize triplets that have violations, sorted by descending violation count.

    ``compliance_rate`` uses the whole inventory as its denominator, because violation filters do
    not propagate to the inventory. ``triplet_compliance_rate`` uses the triplet's own rows.
    """
    object_counts = inventory.groupBy("triplet_name").agg(
        F.count("*").alias("own_objects")
    )
    return (
        get_top_violation_type(violations, ["triplet_name"])
        .join(object_counts, "triplet_name", "left")
        .withColumn("all_objects", _row_count(inventory))
        .select(
            "triplet_name",
            "total_violations",
            "top_violation_type",
            compliance_rate("all_objects", "total_violations").alias("compliance_rate"),
            compliance_rate("own_objects", "total_violations").alias(
                "triplet_compliance_rate"
            ),
        )
        .orderBy(F.desc("total_violations"), "triplet_name")
    )
