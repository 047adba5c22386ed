"""Compliance dashboard queries over the ``inventory`` and ``violations`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import union_by_name
from stagewarden.operators import compliance_measures as measures
from stagewarden.operators import compliance_model as model
from stagewarden.operators import reconciliation, violation_records
from stagewarden.operators.compliance_model import SlicerSelections
from stagewarden.sources.compliance import read_compliance_table, read_compliance_tables
from stagewarden.storage.scratch import materialize_all
from stagewarden.vocabulary import (
    DOWNSTREAM_STAGES,
    ORPHANED_OBJECT,
    UNCOMMITTED_PROMOTION,
    UNSYNCED,
)

# Default slicer selections, used unless the caller overrides them.
FLAGGED_DOWNSTREAM_CONTENT: SlicerSelections = {
    "workspace": DOWNSTREAM_STAGES,
    "object_type": ("Report", "Notebook"),
    "has_violation": ("Yes",),
}
UNSYNCED_OR_ORPHANED: SlicerSelections = {"violation_type": (UNSYNCED, ORPHANED_OBJECT)}
CRITICAL_ORPHANS: SlicerSelections = {
    "violation_type": (ORPHANED_OBJECT,),
    "workspace": DOWNSTREAM_STAGES,
}
DOWNSTREAM_BYPASSES: SlicerSelections = {
    "workspace": DOWNSTREAM_STAGES,
    "violation_type": (UNCOMMITTED_PROMOTION, ORPHANED_OBJECT),
}


def _read_filtered_tables(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections | None,
    violation_choices: SlicerSelections | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the inventory and violations tables, filtered by a page's slicer selections."""
    inventory, violations = read_compliance_tables(spark, data_dir)
    selected_inventory, selected_violations = model.apply_filters(
        inventory, violations, inventory_choices or {}, violation_choices or {}
    )
    return (
        selected_inventory.drop("has_violation") if inventory_choices else inventory
    ), selected_violations


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: objects, violations, critical orphans and compliance rate."""
    return measures.executive_kpis(*read_compliance_tables(spark, data_dir))


def inventory_kpis(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections | None = None,
) -> DataFrame:
    """Compute the inventory page's five KPIs, overall and per triplet."""
    return measures.inventory_kpis(
        *_read_filtered_tables(spark, data_dir, inventory_choices)
    )


def workspace_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compliance rate of each workspace stage."""
    return measures.workspace_compliance(*read_compliance_tables(spark, data_dir))


def environment_coverage(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections | None = None,
) -> DataFrame:
    """Compute the coverage of Dev objects in Test and in Prod, per triplet."""
    inventory, _ = _read_filtered_tables(spark, data_dir, inventory_choices)
    return measures.environment_coverage(inventory)


def violation_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by type, in descending order, with each type's share of the total."""
    return measures.violation_type_share(
        read_compliance_table(spark, data_dir, "violations")
    )


def violation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the triplet by violation type matrix, with colour bands."""
    return measures.violation_heatmap(
        read_compliance_table(spark, data_dir, "violations")
    )


def object_distribution(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections | None = None,
) -> DataFrame:
    """Build the object type by workspace matrix, with row, column and grand totals."""
    inventory, _ = _read_filtered_tables(spark, data_dir, inventory_choices)
    return measures.object_distribution(inventory)


def triplet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank triplets by violation count, with their most frequent type and compliance rate."""
    return measures.triplet_health(*read_compliance_tables(spark, data_dir))


def slicer_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every single-value combination of three inventory slicers."""
    return measures.slicer_kpi_cube(*read_compliance_tables(spark, data_dir))


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each of the eight slicers."""
    return model.filter_values(*read_compliance_tables(spark, data_dir))


def apply_filters(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections = FLAGGED_DOWNSTREAM_CONTENT,
    violation_choices: SlicerSelections = UNSYNCED_OR_ORPHANED,
) -> DataFrame:
    """Return the violations that match the slicer selections on both tables."""
    tables = read_compliance_tables(spark, data_dir)
    _, violations = model.apply_filters(*tables, inventory_choices, violation_choices)
    return violations


def filtered_inventory(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections = FLAGGED_DOWNSTREAM_CONTENT,
) -> DataFrame:
    """Return the inventory rows that match the slicer selections. See also ``apply_filters``."""
    tables = read_compliance_tables(spark, data_dir)
    inventory, _ = model.apply_filters(*tables, inventory_choices, {})
    return inventory


def violations_detail(
    spark: SparkSession,
    data_dir: str,
    violation_choices: SlicerSelections | None = None,
) -> DataFrame:
    """Return the violation records, showing whether each object exists in Dev and in Git."""
    return model.build_violations_detail(
        *_read_filtered_tables(spark, data_dir, None, violation_choices)
    )


def inventory_detail(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections | None = None,
) -> DataFrame:
    """Return the full inventory, labelling each object with its violation type or Clean."""
    return model.build_inventory_detail(
        *_read_filtered_tables(spark, data_dir, inventory_choices)
    )


def slice_detail_pages(
    spark: SparkSession,
    data_dir: str,
    inventory_choices: SlicerSelections = FLAGGED_DOWNSTREAM_CONTENT,
    violation_choices: SlicerSelections = DOWNSTREAM_BYPASSES,
) -> DataFrame:
    """Union the five filtered visuals of the two detail pages, labelled by a ``visual`` column.

    Slicer selections apply only to their own page. To get one visual with just its own columns, or
    a sorted detail table, call the query of that name with the same selections. The inventory page
    is filtered once, and its four visuals reuse the materialized result.
    """
    inventory, violations = materialize_all(
        *_read_filtered_tables(spark, data_dir, inventory_choices)
    )
    column_renames = {"exists_in_dev": "dev_mark", "exists_in_git": "git_mark"}
    violation_details = violations_detail(spark, data_dir, violation_choices)
    visuals = {
        "inventory_kpis": measures.inventory_kpis(inventory, violations),
        "environment_coverage": measures.environment_coverage(inventory),
        "object_distribution": measures.object_distribution(inventory),
        "inventory_detail": model.build_inventory_detail(inventory, violations),
        "violations_detail": violation_details.withColumnsRenamed(column_renames),
    }
    return union_by_name(
        df.select(F.lit(name).alias("visual"), "*") for name, df in visuals.items()
    )


def drill_through(
    spark: SparkSession, data_dir: str, selection: SlicerSelections = CRITICAL_ORPHANS
) -> DataFrame:
    """Return the inventory rows that correspond to the selected violations."""
    inventory, violations = read_compliance_tables(spark, data_dir)
    return model.drill_through(
        inventory, model.apply_slicers(violations, "violations", selection)
    )


def violation_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the recorded violations, by triplet and type."""
    return violation_records.violation_aging(
        read_compliance_table(spark, data_dir, "violations")
    )


def frequent_violating_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find object names with frequent violations across all triplets, such as a shared template."""
    violations = read_compliance_table(spark, data_dir, "violations")
    return violation_records.find_frequent_names(violations, min_share)


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported orphans in Test and Prod against the inventory."""
    return reconciliation.reconcile_orphans(*read_compliance_tables(spark, data_dir))
