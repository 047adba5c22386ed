"""Write each owner's open violations to a table for a downstream notifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewarden.operators.ownership import owned_violations, build_worklists
from stagewarden.plans.audit import DEFAULT_POLICY, Policy, audit_current_scans
from stagewarden.storage.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from stagewarden.storage.tables import StoredTable


def assign_violation_owners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign an owner to each violation in the current scans and overwrite the ``worklists`` table.

    The owner is the item's editor in the affected stage, falling back to the last committer for
    that item name and then to ``Unknown``. ``priority`` orders each owner's rows across all
    triplets. Resolved violations are removed on the next run. This job sends no notifications.
    """
    table = StoredTable(resolve_output_folder(spark, output_dir) / "worklists")
    with scratch_scope():
        audit = audit_current_scans(spark, data_dir, policy)
        commits = materialize(audit.last_commits)
        table.replace(
            build_worklists(owned_violations(audit.findings_with(commits), commits))
        )
    return table.read()
