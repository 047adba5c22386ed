"""Jobs that ingest raw JSON responses from the services."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stagewarden.algorithms.joins import union_by_name
from stagewarden.jobs.incremental import take_in_scans
from stagewarden.jobs.landing_index import LandingIndex
from stagewarden.jobs.publishing import publish_in_order
from stagewarden.jobs.validation import report_verdicts
from stagewarden.operators.scans import (
    build_scan_range_filter,
    exclude_scans,
    filter_usable_scans,
)
from stagewarden.plans.audit import DEFAULT_POLICY, Policy
from stagewarden.session import run_concurrently
from stagewarden.sinks.warehouse import Warehouse
from stagewarden.sources import raw
from stagewarden.sources.files import FILE_KEY, list_files, escape_glob_paths
from stagewarden.sources.landing import QUARANTINE, read_table
from stagewarden.sources.schemas import RESPONSE_KINDS
from stagewarden.storage.folders import Folder
from stagewarden.storage.scratch import materialize, resolve_output_folder
from stagewarden.storage.tables import AppendOnlyTable, BucketedTable

logger = logging.getLogger(__name__)


def _read_json_lines(files: Sequence[str], output: Folder) -> DataFrame:
    """Read responses from JSON Lines files, appending invalid lines to ``unreadable_lines``."""
    responses, invalid_lines = raw.read_landed_json(
        output.spark, escape_glob_paths(files)
    )
    unreadable_table = AppendOnlyTable(output / "unreadable_lines")
    invalid_lines = materialize(unreadable_table.unseen(invalid_lines, "file", "line"))
    unreadable_table.append(invalid_lines)
    if count := invalid_lines.count():
        logger.warning(
            "%d lines are not responses; see %s.", count, unreadable_table.folder.path
        )
    return materialize(responses)


def _append_new_responses(
    responses: DataFrame, tables: Mapping[str, AppendOnlyTable]
) -> None:
    """Parse and append responses not yet in the tables. Duplicates only occur within a scan."""
    existing_dfs = [table.read() for table in tables.values() if table.exists]
    if existing_dfs:
        in_scan_range = build_scan_range_filter(responses)
        existing_ids = union_by_name(
            df.where(in_scan_range).select("response_id") for df in existing_dfs
        )
        responses = responses.join(existing_ids, "response_id", "left_anti")
    new_by_table = raw.split_by_kind(materialize(raw.deduplicate_and_parse(responses)))
    run_concurrently(
        responses.sparkSession,
        lambda name: tables[name].append(new_by_table[name]),
        tables,
    )


def _ingest(
    data_dir: str, json_lines: bool, output: Folder
) -> dict[str, AppendOnlyTable]:
    """Ingest landing files not yet recorded in ``ingested_files`` and return the tables by name.

    Files are identified by path, size and modification time, so late-arriving or rewritten files
    are ingested regardless of age. A file is recorded only after all of its responses are stored.
    """
    spark = output.spark
    table_names = (*(kind.table for kind in RESPONSE_KINDS), QUARANTINE)
    tables = {name: AppendOnlyTable(output / name) for name in table_names}
    ingested_files = AppendOnlyTable(output / "ingested_files")
    landing_folder = Folder(spark, data_dir) / (
        "" if json_lines else "raw_responses.parquet"
    )
    new_files = ingested_files.unseen(list_files(landing_folder), FILE_KEY)
    files = [path for (path,) in new_files.select("path").collect()]
    if files or not ingested_files.exists:
        if json_lines and files:
            _append_new_responses(_read_json_lines(files, output), tables)
        else:
            _append_new_responses(
                read_table(spark, data_dir, "raw_responses", files), tables
            )
        ingested_files.append(new_files)
    return tables


def ingest_raw_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Parse raw responses into one typed table per kind and quarantine invalid ones.

    Reads the ``raw_responses`` table, or a folder of JSON Lines files if ``json_lines`` is set,
    skipping files ingested by earlier runs. Responses are deduplicated within and across runs. Any
    batch query on scans can then use ``output_dir`` as its data folder. Returns the verdict for
    each stored response.
    """
    tables = _ingest(data_dir, json_lines, resolve_output_folder(spark, output_dir))
    summaries = [
        raw.summarize_responses(tables[kind.table].read(), kind)
        for kind in RESPONSE_KINDS
    ]
    return union_by_name([*summaries, tables[QUARANTINE].read()]).select(
        *summaries[0].columns
    )


def scan_raw_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_lines: bool = False,
    schema_name: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the end-to-end audit on raw JSON responses and return findings for all usable scans.

    Ingests the ``raw_responses`` table, or a folder of JSON Lines files if ``json_lines`` is set,
    as in :func:`ingest_raw_responses`, and audits only scans with new responses. Writes aborted
    scans to ``scan_verdicts``, all findings to ``findings``, and each triplet's latest state to the
    four fact tables. Late-arriving responses update these as if they had arrived on time.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output_dir), schema_name)
    output = warehouse.folder
    _ingest(data_dir, json_lines, output)
    index = LandingIndex(output.path, output)
    verdicts = report_verdicts(index)
    findings = take_in_scans(
        BucketedTable(output / "findings", "scan_id"),
        verdicts,
        policy,
        lambda scans: index.audit(filter_usable_scans(scans), policy).findings,
        lambda existing, incoming, scans: exclude_scans(existing, scans).union(
            incoming
        ),
    ).read()
    publish_in_order(warehouse, index, verdicts, policy, findings)
    return findings.select(
        "scan_id",
        "triplet_name",
        "name_key",
        "item_display_name",
        "item_type",
        "git_sync_state",
        "last_commit_at",
        "last_promoted_at",
        "promoted_by",
        "v1_uncommitted_in_dev",
        "v2_promoted_while_dirty",
        "v3_modified_after_commit",
        "v4_direct_edit_test",
        "v4_direct_edit_prod",
        "pending_promotion",
        "is_violation",
        "severity",
        "scan_timestamp",
    )
