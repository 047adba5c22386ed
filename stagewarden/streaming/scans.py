"""Streaming jobs that consume scan manifests.

A manifest is written after its scan's responses, so they are complete by the time it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from stagewarden.jobs.landing_index import LandingIndex
from stagewarden.jobs.logs import known_promotions
from stagewarden.jobs.publishing import (
    publish,
    published_summaries,
    write_current_summaries,
)
from stagewarden.operators.publication import due_on_arrival
from stagewarden.operators.scans import (
    compute_detailed_verdicts,
    filter_newer_scans,
    get_latest_scans,
    filter_by_scans,
    filter_usable_scans,
)
from stagewarden.operators.summaries import critical_alerts
from stagewarden.plans.audit import DEFAULT_POLICY, Audit, Policy
from stagewarden.sinks.schemas import PUBLISHED_SCANS
from stagewarden.sinks.warehouse import Warehouse
from stagewarden.sources.landing import Landing, stream_table
from stagewarden.sources.schemas import TEXT, TIME, record
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import AppendOnlyTable
from stagewarden.streaming.runner import run_stream

ALERT_SCHEMA = record(
    scan_id=LongType(),
    triplet_name=TEXT,
    as_of=TIME,
    critical_violations=LongType(),
    critical_names=LongType(),
    total_violations=LongType(),
)


def refresh_on_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    schema_name: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Audit scans as manifests arrive and refresh the fact tables from the latest usable scan.

    Processes the available data once, or runs on a schedule such as ``every="30 minutes"``. A scan
    that arrives after a newer one is ignored. Returns each triplet's published scan and its counts.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output_dir), schema_name)

    def refresh_tables(manifests: DataFrame, _batch_id: int) -> None:
        index = LandingIndex(data_dir, warehouse.folder)
        with known_promotions(index, policy) as get_promotions:
            batch_scans = materialize(manifests, spark)
            usable_scans = filter_usable_scans(
                compute_detailed_verdicts(
                    batch_scans, filter_by_scans(index.outline, batch_scans)
                )
            )
            newer_scans = filter_newer_scans(
                get_latest_scans(usable_scans), warehouse.read(PUBLISHED_SCANS)
            )
            publish(
                warehouse, index, due_on_arrival(newer_scans), get_promotions, policy
            )
        write_current_summaries(warehouse)

    manifests = stream_table(spark, data_dir, "scan_runs", files_per_batch)
    run_stream(manifests, refresh_tables, warehouse.folder, "refresh", every)
    return published_summaries(warehouse).selectExpr(
        "triplet_name",
        "scan_id",
        "scan_timestamp AS as_of",
        "findings",
        "total_violations",
        "critical_violations",
    )


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append one alert to ``alert_outbox`` for each incoming scan with critical findings.

    Delivery is handled by a separate notifier that reads the outbox. Returns the full outbox.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    outbox = AppendOnlyTable(output_folder / "alert_outbox").create(ALERT_SCHEMA)

    def append_alerts(manifests: DataFrame, _batch_id: int) -> None:
        landing = Landing.at(spark, data_dir)
        new_scans = outbox.unseen(materialize(manifests, spark).distinct(), "scan_id")
        audit = Audit.of_usable_scans(landing, policy, among=new_scans)
        if not audit.scans.isEmpty():
            outbox.append(critical_alerts(audit.findings))

    manifests = stream_table(spark, data_dir, "scan_runs", files_per_batch)
    run_stream(manifests, append_alerts, output_folder, "critical_alerts", every)
    return outbox.read()
