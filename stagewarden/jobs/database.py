"""Publish the current scans to a relational database for reporting tools.

The JDBC URL comes from ``url`` or the ``spark.stagewarden.jdbc.url`` setting. If neither is set, a
local session performs a trial run against an embedded database.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import union_by_name
from stagewarden.jobs.publishing import listed_facts
from stagewarden.operators.publication import scan_figures
from stagewarden.operators.report_views import REPORT_VIEWS
from stagewarden.plans.audit import DEFAULT_POLICY, Policy, audit_current_scans
from stagewarden.sinks.database import Database, embedded_database
from stagewarden.sinks.database_views import DatabaseViews
from stagewarden.sinks.schemas import (
    DEPLOYMENT_STEPS,
    FACT_SCHEMAS,
    FINDINGS,
    PUBLISHED_ROWS,
    PUBLISHED_SCANS,
    VIEW_INPUTS,
)
from stagewarden.storage.scratch import materialize, materialize_all

logger = logging.getLogger(__name__)

URL_SETTING = "spark.stagewarden.jdbc.url"

# Output columns for the union of all report views.
_VIEW_OVERVIEW = (
    *(
        "view_name",
        "triplet_name",
        "item_name",
        "item_type",
        "severity",
        "drift_window",
    ),
    *("affected_stage", "context", "waiting_since", "bigint(total_items_tracked)"),
    *("double(git_sync_rate_pct)", "stage", "developer", "bigint(total_violations)"),
    *("bigint(critical)", "operation_id", "was_dirty_at_promotion", "current_severity"),
    *("bigint(violation_count)", "last_scan_at"),
)


def _run_with_database(
    spark: SparkSession, url: str | None, job: Callable[[str], DataFrame]
) -> DataFrame:
    if url := url or spark.conf.get(URL_SETTING, None):
        return job(url)
    with embedded_database(spark) as embedded_url:
        return materialize(job(embedded_url))


def _reload_fact_tables(database: Database, data_dir: str, policy: Policy) -> None:
    """Reload the fact tables that have new rows and the scan metadata that marks current rows."""
    audit = audit_current_scans(database.spark, data_dir, policy)
    facts = listed_facts(audit)
    projected = (df.selectExpr(*FACT_SCHEMAS[name].names) for name, df in facts.items())
    tables = dict(zip(facts, materialize_all(*projected)))
    findings = audit.traced(audit.with_stored_steps(tables[DEPLOYMENT_STEPS]).findings)
    tables[FINDINGS] = materialize(findings.selectExpr(*FACT_SCHEMAS[FINDINGS].names))
    tables[PUBLISHED_SCANS] = materialize(scan_figures(audit.scans, tables))
    database.create_schema()
    # Index scan_id: it is the views' join key and the partition column for parallel reads.
    counts = database.reload(tables, keep_if_empty=FACT_SCHEMAS, indexed=["scan_id"])
    for name, row_count in counts.items():
        if row_count or name == PUBLISHED_SCANS:
            logger.info("%s: loaded %d rows.", name, row_count)
        else:
            logger.warning("%s: nothing to load; the old rows stay.", name)


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    schema_name: str = "release_audit",
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reload the four fact tables in a database and return the findings read back from it."""

    def publish(target_url: str) -> DataFrame:
        database = Database(
            spark, target_url, schema_name, properties or {}, connections
        )
        _reload_fact_tables(database, data_dir, policy)
        timestamp_cols = (
            "scan_timestamp",
            "v4_last_deployed_test",
            "v4_last_deployed_prod",
        )
        detail_cols = [
            c
            for c in FACT_SCHEMAS[FINDINGS].names
            if c not in ("scan_id", *timestamp_cols)
        ]
        return database.read(FINDINGS, split_by="scan_id").select(
            *detail_cols, *timestamp_cols
        )

    return _run_with_database(spark, url, publish)


def _view_inputs(database: Database) -> dict[str, str]:
    """Build subqueries that exclude stale rows left in tables whose reload was skipped."""
    scans = database.subquery(PUBLISHED_SCANS)
    facts = {input_name: f"""(
          SELECT fact.* FROM {database.subquery(name)} fact
          JOIN {scans} published ON published.scan_id = fact.scan_id
          WHERE published.{PUBLISHED_ROWS[name]} > 0
        )""" for input_name, name in VIEW_INPUTS.items()}
    return {"scans": scans, **facts}


def publish_database_views(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    schema_name: str = "release_audit",
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
    report_time: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load a database, create the seven report views and return the union of their rows.

    The views reflect later loads, and any client can query them by name. Waiting hours are measured
    up to ``report_time``, which defaults to query time. Each view is read over one connection.
    """

    def publish(target_url: str) -> DataFrame:
        database = Database(
            spark, target_url, schema_name, properties or {}, connections
        )
        _reload_fact_tables(database, data_dir, policy)
        views = DatabaseViews(
            database.dialect, **_view_inputs(database), report_time=report_time
        )
        database.replace_views({name: getattr(views, name)() for name in REPORT_VIEWS})
        view_dfs = (
            database.read(name).withColumn("view_name", F.lit(name))
            for name in REPORT_VIEWS
        )
        return union_by_name(view_dfs).selectExpr(*_VIEW_OVERVIEW)

    return _run_with_database(spark, url, publish)
