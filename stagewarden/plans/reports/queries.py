"""The seven report views for each triplet's current scan, computed without publishing first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from stagewarden.plans.audit import DEFAULT_POLICY, Audit, Policy, audit_current_scans


def _get_violations_with_last_deployments(
    audit: Audit, last_deployments_dir: str | None
) -> DataFrame:
    violations = audit.findings.where("is_violation")
    if last_deployments_dir is None:
        return audit.traced(violations)
    stored_deployments = violations.sparkSession.read.parquet(last_deployments_dir)
    return audit.with_last_deployments(violations, stored_deployments)
