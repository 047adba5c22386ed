"""Maintain the findings history for all usable scans, with one version per policy."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.jobs.incremental import append_usable_scans, start_with_usable_scans
from stagewarden.jobs.landing_index import LandingIndex
from stagewarden.operators.history import compare_findings
from stagewarden.plans.audit import DEFAULT_POLICY, Policy
from stagewarden.storage.folders import Folder
from stagewarden.storage.ledger import TransactionLog
from stagewarden.storage.scratch import resolve_output_folder
from stagewarden.storage.tables import AppendOnlyTable

HISTORY = "findings_history"


def history_versions(output: Folder) -> dict[str, Policy]:
    """Map the name of each complete version in ``output`` to the policy used to build it."""
    names = output.names(f"{HISTORY}*")
    return {
        name: Policy(**TransactionLog(output / name).state["policy"]) for name in names
    }


def _resolve_history_table(output: Folder, policy: Policy) -> AppendOnlyTable:
    """Return ``findings_history`` for the first policy, or a hash-suffixed table for later ones."""
    baseline_table = AppendOnlyTable(output / HISTORY)
    settings = policy.settings()
    if baseline_table.ledger.state.get("policy", settings) == settings:
        return baseline_table
    return _versioned_history_table(output, policy)


def _versioned_history_table(output: Folder, policy: Policy) -> AppendOnlyTable:
    digest = hashlib.sha256(
        json.dumps(policy.settings(), sort_keys=True).encode()
    ).hexdigest()[:12]
    return AppendOnlyTable(output / f"{HISTORY}_{digest}")


def _update_history(index: LandingIndex, policy: Policy) -> DataFrame:
    history = _resolve_history_table(index.output, policy)
    return append_usable_scans(
        history, index, policy, lambda audit: audit.findings
    ).read()


def append_findings_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Atomically append findings for usable scans that are not yet in the policy's history.

    Returns the number of stored findings per scan and severity.
    """
    return (
        _update_history(
            LandingIndex(data_dir, resolve_output_folder(spark, output_dir)), policy
        )
        .groupBy("scan_id", "severity", "triplet_name", "scan_timestamp")
        .agg(F.count("*").alias("findings"))
    )


def backfill_findings_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Audit all usable scans under a new policy and compare the results with the baseline history.

    The new version becomes visible only once complete. The baseline is the first version: it is
    left unchanged if it exists and built under the default policy otherwise. Returns the highest
    severity and the finding count in both versions, per scan and item name.
    """
    index = LandingIndex(data_dir, resolve_output_folder(spark, output_dir))
    baseline_table = AppendOnlyTable(index.output / HISTORY)
    if not baseline_table.exists and policy.settings() != DEFAULT_POLICY.settings():
        backfill_table = _versioned_history_table(index.output, policy)
        if not backfill_table.exists:
            versions = {baseline_table: DEFAULT_POLICY, backfill_table: policy}
            start_with_usable_scans(versions, index, lambda audit: audit.findings)
            return compare_findings(baseline_table.read(), backfill_table.read())
    baseline_findings = (
        baseline_table.read()
        if baseline_table.exists
        else _update_history(index, DEFAULT_POLICY)
    )
    return compare_findings(baseline_findings, _update_history(index, policy))
