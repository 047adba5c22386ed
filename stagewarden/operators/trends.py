"""Track changes in findings and items across a triplet's consecutive usable scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join
from stagewarden.algorithms.ordering import consecutive_runs, with_running_aggregates
from stagewarden.functions.grading import severity_name, severity_order
from stagewarden.functions.times import hours_between, utc_date
from stagewarden.operators.scans import scan_sort_key
from stagewarden.vocabulary import NONE, SCAN_ITEM_KEY, SEVERITIES, TRIPLET_ITEM_KEY

_CLEAN_LEVEL = SEVERITIES.index(NONE) + 1
_SCAN_SEQUENCE_KEY = ["triplet_name", "scan_number"]
_SCAN_RANGE_AGGS = {"first_scan": F.min, "last_scan": F.max}


def number_scans(scans: DataFrame) -> DataFrame:
    """Add ``scan_number``, a 1-based sequence number within each triplet."""
    prepared_scans = scans.withColumns(
        {"micros": F.unix_micros("as_of"), "scan_number": F.lit(1)}
    )
    numbered = with_running_aggregates(
        prepared_scans, ["triplet_name"], "micros", {"scan_number": F.sum}, ["scan_id"]
    )
    return numbered.drop("micros")


def build_scan_sequence(scans: DataFrame) -> DataFrame:
    """Number each triplet's scans from 1 and add ``next_scan_id`` and ``next_as_of``."""
    numbered = number_scans(scans)
    next_scans = numbered.selectExpr(
        "triplet_name",
        "scan_number - 1 AS scan_number",
        "scan_id AS next_scan_id",
        "as_of AS next_as_of",
    )
    return numbered.join(next_scans, _SCAN_SEQUENCE_KEY, "left")


def _join_scan_sequence(df: DataFrame, scan_sequence: DataFrame) -> DataFrame:
    """Join rows to the scan sequence, initializing ``first_scan`` and ``last_scan`` to each row's scan."""
    scan_struct = F.struct("scan_number", "scan_id", "as_of", "next_as_of")
    joined = skew_join(df, scan_sequence, ["scan_id"], "inner")
    return joined.withColumns(dict.fromkeys(_SCAN_RANGE_AGGS, scan_struct))


def _get_violation_levels(findings: DataFrame, scan_sequence: DataFrame) -> DataFrame:
    """Return the rank of the worst severity as ``level``, per scan and violating name."""
    levels = (
        findings.where("is_violation")
        .groupBy(*SCAN_ITEM_KEY)
        .agg(F.min(severity_order("severity")).alias("level"))
    )
    return _join_scan_sequence(levels, scan_sequence)


def finding_transitions(findings: DataFrame, scan_sequence: DataFrame) -> DataFrame:
    """Return the item names whose worst severity changes between consecutive scans."""
    # Each level is compared with the previous and next scan; each pair is keyed by its earlier scan number.
    comparisons = _get_violation_levels(findings, scan_sequence).selectExpr(
        *TRIPLET_ITEM_KEY,
        f"stack(2, scan_number, level, {_CLEAN_LEVEL}, scan_number - 1, {_CLEAN_LEVEL}, level)"
        " AS (scan_number, before, after)",
    )
    changes = (
        comparisons.groupBy(*_SCAN_SEQUENCE_KEY, "name_key")
        .agg(F.min("before").alias("before"), F.min("after").alias("after"))
        .where("before != after")
    )
    transition = (
        F.when(F.col("before") == _CLEAN_LEVEL, "opened")
        .when(F.col("after") == _CLEAN_LEVEL, "resolved")
        .when(F.col("after") < F.col("before"), "escalated")
        .otherwise("eased")
    )
    return skew_join(
        changes,
        scan_sequence.where("next_scan_id IS NOT NULL"),
        _SCAN_SEQUENCE_KEY,
        "inner",
    ).select(
        F.col("next_scan_id").alias("scan_id"),
        "name_key",
        "triplet_name",
        F.col("scan_id").alias("previous_scan_id"),
        F.col("next_as_of").alias("as_of"),
        severity_name("before").alias("previous_severity"),
        severity_name("after").alias("severity"),
        transition.alias("transition"),
    )


def violation_episodes(findings: DataFrame, scan_sequence: DataFrame) -> DataFrame:
    """Return one row per run of consecutive scans in which an item name is in violation."""
    episodes = consecutive_runs(
        _get_violation_levels(findings, scan_sequence),
        TRIPLET_ITEM_KEY,
        "scan_number",
        {**_SCAN_RANGE_AGGS, "level": F.min},
    )
    episode_window = Window.partitionBy(*TRIPLET_ITEM_KEY).orderBy("run_start")
    open_until = F.coalesce("last_scan.next_as_of", "last_scan.as_of")
    return episodes.select(
        *TRIPLET_ITEM_KEY,
        F.row_number().over(episode_window).alias("episode"),
        F.col("first_scan.as_of").alias("opened_at"),
        F.col("last_scan.next_as_of").alias("resolved_at"),
        (F.col("run_end") - F.col("run_start") + 1).alias("scans"),
        severity_name("level").alias("worst_severity"),
        hours_between("first_scan.as_of", open_until).alias("hours_open"),
    )


def downstream_item_versions(
    downstream: DataFrame, scan_sequence: DataFrame
) -> DataFrame:
    """Build SCD Type 2 history: one row per item id and run of consecutive scans with the same name and type."""
    item_keys = ["item_id", "triplet_name", "stage"]
    tracked_columns = ["item_display_name", "item_type"]
    item_snapshots = (
        downstream.where("item_id IS NOT NULL")
        .groupBy("item_id", "scan_id", "stage")
        .agg(
            F.min(F.struct("response_id", "entry_pos", *tracked_columns)).alias(
                "listing"
            )
        )
        .select("item_id", "scan_id", "stage", "listing.*")
    )
    versions = consecutive_runs(
        _join_scan_sequence(item_snapshots, scan_sequence),
        item_keys,
        "scan_number",
        _SCAN_RANGE_AGGS,
        tracked_columns,
    )
    next_start = F.lead("run_start").over(
        Window.partitionBy(*item_keys).orderBy("run_start")
    )
    end_reason = F.when(next_start == F.col("run_end") + 1, "changed").when(
        F.isnotnull("last_scan.next_as_of"), "removed"
    )
    return versions.select(
        "triplet_name",
        "stage",
        "item_id",
        F.col("first_scan.scan_id").alias("first_scan_id"),
        *tracked_columns,
        F.col("first_scan.as_of").alias("valid_from"),
        F.col("last_scan.next_as_of").alias("valid_to"),
        end_reason.alias("end_reason"),
    )


def get_last_scans_per_day(scans: DataFrame) -> DataFrame:
    """Return the latest scan for each triplet and UTC date."""
    latest = scans.groupBy("triplet_name", utc_date("as_of")).agg(
        F.max(scan_sort_key()).alias("last")
    )
    return latest.select("last.scan_id", "triplet_name", "last.as_of")


def compute_violation_trend(daily_summaries: DataFrame) -> DataFrame:
    """Compute daily totals across all triplets, forward-filling each from its latest scan.

    The input has at most one summary per triplet and date. Each triplet contributes only the delta
    since its previous scan, which avoids a cross join of triplets and dates. Both windows hold at
    most one row per calendar day.
    """
    metrics = ("triplets", "findings", "total_violations", "critical_violations")
    triplet_window = Window.partitionBy("triplet_name").orderBy("scan_date")
    global_window = Window.orderBy("scan_date")
    daily_deltas = (
        daily_summaries.withColumns(
            {"scan_date": utc_date("scan_timestamp"), "triplets": F.lit(1)}
        )
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(triplet_window)
                for name in metrics
            }
        )
        .groupBy("scan_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    has_previous_day = F.row_number().over(global_window) > 1
    return daily_deltas.select(
        "scan_date",
        *(F.sum(name).over(global_window).alias(name) for name in metrics),
        F.when(has_previous_day, daily_deltas["total_violations"]).alias(
            "violations_change"
        ),
    )
