"""Jobs that feed the compliance dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import union_by_name
from stagewarden.jobs.publishing import row_counts
from stagewarden.operators import compliance_measures as measures
from stagewarden.operators import compliance_model as model
from stagewarden.operators.reconciliation import assess_objects, split_compliance_tables
from stagewarden.plans.audit import DEFAULT_POLICY, Audit, Policy, audit_current_scans
from stagewarden.sources.compliance import read_compliance_tables
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import replace_tables
from stagewarden.vocabulary import TRIPLET_ITEM_KEY

# A lookback window long enough to include every date.
ALL_DAYS = date.max.toordinal()


def refresh_compliance_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both dashboard files into ``model`` and return the inventory with violation flags."""
    inventory, violations = read_compliance_tables(spark, data_dir)
    tables = {
        "inventory": model.has_violation(inventory, violations),
        "violations": violations,
    }
    return replace_tables(resolve_output_folder(spark, output_dir) / "model", tables)[
        "inventory"
    ]


def export_dashboard_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eleven dashboard datasets to ``extracts`` and return their row counts.

    The input files are listed once, so all extracts are built from the same snapshot.
    """
    inventory, violations = read_compliance_tables(spark, data_dir)
    extracts = {
        "executive_kpis": measures.executive_kpis(inventory, violations),
        "workspace_compliance": measures.workspace_compliance(inventory, violations),
        "violation_type_share": measures.violation_type_share(violations),
        "violation_heatmap": measures.violation_heatmap(violations),
        "triplet_health": measures.triplet_health(inventory, violations),
        "violations_detail": model.build_violations_detail(inventory, violations),
        "inventory_kpis": measures.inventory_kpis(inventory, violations),
        "environment_coverage": measures.environment_coverage(inventory),
        "object_distribution": measures.object_distribution(inventory),
        "inventory_detail": model.build_inventory_detail(inventory, violations),
        "filter_values": model.filter_values(inventory, violations),
    }
    written_tables = replace_tables(
        resolve_output_folder(spark, output_dir) / "extracts", extracts
    )
    return row_counts(written_tables, "extract_name")


def _names_seen_in_dev_or_git(audit: Audit) -> DataFrame:
    """Return the item names that any scan of a triplet reports as in Dev, committed or promoted."""
    history = audit.of_triplet_history(audit.scans, Policy(lookback_days=ALL_DAYS))
    sources = (history.git_status, history.item_changes, history.successful_steps)
    return union_by_name(df.select(*TRIPLET_ITEM_KEY) for df in sources)


def build_compliance_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the dashboard's ``inventory.parquet`` and ``violations.parquet`` from current scans.

    Every dashboard query can then take ``output_dir`` as its data folder. Returns the rows of
    both tables, told apart by ``table_name``.
    """
    audit = audit_current_scans(spark, data_dir, policy)
    objects = assess_objects(
        audit.git_status,
        audit.downstream_items,
        audit.last_promotions,
        _names_seen_in_dev_or_git(audit),
    )
    tables = split_compliance_tables(materialize(objects))
    files = {f"{name}.parquet": df for name, df in tables.items()}
    written_tables = replace_tables(
        resolve_output_folder(spark, output_dir), files
    ).values()
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(tables, written_tables)
    )
