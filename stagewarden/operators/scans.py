"""Validate scan completeness and identify each triplet's current scan.

Rule v4 fires on the *absence* of a deployment, so auditing a scan with an incomplete list
would produce false positives. Such scans are rejected entirely.
"""

from __future__ import annotations

from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.functions.measures import is_true
from stagewarden.functions.snippets import alias_expressions
from stagewarden.functions.times import hours_between, plus_days
from stagewarden.operators.responses import is_successful_response
from stagewarden.sources.landing import Landing
from stagewarden.vocabulary import DOWNSTREAM_STAGES

UNFINISHED = "unfinished"
ABORTED = "aborted"
USABLE = "usable"
HTTP_UNAUTHORIZED = 401

REQUIRED_TABLES = ("git_status_pages", "item_pages", "operation_pages", "commit_pages")
OPTIONAL_TABLES = ("role_pages", "stage_lists", "operation_details", "commit_changes")
RESPONSE_TABLES = REQUIRED_TABLES + OPTIONAL_TABLES
REQUIRED_LISTS = (
    "git_status_pages",
    *(f"item_pages_{stage}" for stage in DOWNSTREAM_STAGES),
    "operation_pages",
    "commit_pages",
)
SCAN_COLUMNS = ("scan_id", "triplet_name", "as_of")

# The response tables that each log is derived from.
DEPLOYMENT_SOURCES = ("operation_pages", "stage_lists")
COMMIT_SOURCES = ("commit_pages", "commit_changes")
PROMOTION_SOURCES = (*DEPLOYMENT_SOURCES, "operation_details", "role_pages")

# A scan's derived results stay valid until its revision (a hash of its manifest and files) changes.
SCAN_STATE = ("scan_id", "revision")
_FILES_CHECKSUM_EXPR = "sum(hash(file_key))"
_REVISION_EXPR = "xxhash64(triplet_name, as_of, isnull(landed_at), files) AS revision"

# Maximum number of id ranges in a pushdown filter, and the number of bins used to find them.
_ID_RANGES, _ID_CELLS = 64, 1024


def _evaluate_scans(
    manifests: DataFrame, responses: DataFrame, *extra_exprs: str, **extra_aggs: str
) -> DataFrame:
    """Compute scan verdicts, plus ``extra_exprs`` derived from ``extra_aggs`` over each scan's responses.

    ``responses`` needs ``scan_id``, ``table_name``, ``stage`` and ``http_status``. Each required list
    is first reduced to a flag: true if complete, false if a page failed, and null if it has no pages.
    """

    def build_list_names_sql(flag_value: str) -> str:
        name_exprs = (
            f"if({name} IS {flag_value}, '{name}', NULL)" for name in REQUIRED_LISTS
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    list_name_sql = "if(table_name = 'item_pages', 'item_pages_' || stage, table_name)"
    completeness_aggs = {
        name: f"bool_and(answered) FILTER (WHERE list = '{name}')"
        for name in REQUIRED_LISTS
    }
    unauthorized_sql = f"bool_or(http_status = {HTTP_UNAUTHORIZED} AND table_name IN {REQUIRED_TABLES})"
    scan_stats = (
        responses.withColumns(
            {"list": F.expr(list_name_sql), "answered": is_successful_response()}
        )
        .groupBy("scan_id")
        .agg(
            *alias_expressions(
                **completeness_aggs, unauthorized=unauthorized_sql, **extra_aggs
            )
        )
    )
    bad_list_count_sql = " + ".join(
        f"int({name} IS NOT TRUE)" for name in REQUIRED_LISTS
    )
    return manifests.join(scan_stats, "scan_id", "left").selectExpr(
        *SCAN_COLUMNS,
        f"""CASE WHEN landed_at IS NULL THEN '{UNFINISHED}'
                 WHEN {bad_list_count_sql} > 0 THEN '{ABORTED}'
                 ELSE '{USABLE}' END AS verdict""",
        f"{bad_list_count_sql} AS bad_lists",
        f"{build_list_names_sql('FALSE')} AS failed_lists",
        f"{build_list_names_sql('NULL')} AS missing_lists",
        "unauthorized IS TRUE AS unauthorized",
        *extra_exprs,
    )


def compute_scan_verdicts(
    landing: Landing, selected_manifests: DataFrame | None = None
) -> DataFrame:
    """Return each scan's ``verdict`` and the required lists that failed or are missing.

    Evaluates ``selected_manifests`` if given, otherwise all landed manifests.
    """
    manifests = landing["scan_runs"]
    if selected_manifests is not None:
        manifests, landing = selected_manifests, prune_landing_to_scans(
            landing, selected_manifests
        )

    def select_response_statuses(table: str) -> DataFrame:
        stage_sql = "stage" if table == "item_pages" else "string(NULL) AS stage"
        return landing[table].selectExpr(
            "scan_id", f"'{table}' AS table_name", stage_sql, "http_status"
        )

    return _evaluate_scans(
        manifests, union_by_name(map(select_response_statuses, REQUIRED_TABLES))
    )


def compute_detailed_verdicts(
    manifests: DataFrame, file_summary: DataFrame
) -> DataFrame:
    """Like :func:`compute_scan_verdicts`, but use the landed file summary instead of reading responses.

    Adds each scan's ``revision`` and its non-fatal errors: failed optional responses and a
    missing stage list.
    """
    optional_table_sql = f"if(table_name IN {OPTIONAL_TABLES}, table_name, NULL)"
    return _evaluate_scans(
        manifests,
        file_summary,
        "coalesce(skipped, 0) AS skipped_responses",
        "staged IS NOT TRUE AS stages_missing",
        _REVISION_EXPR,
        skipped=f"count(DISTINCT {optional_table_sql}, failed_id)",
        staged="bool_or(answered AND table_name = 'stage_lists')",
        files=f"{_FILES_CHECKSUM_EXPR} FILTER (WHERE table_name IS NOT NULL)",
    )


def with_revision(manifests: DataFrame, file_summary: DataFrame) -> DataFrame:
    """Return each scan with a ``revision`` hash of its manifest and its files in ``file_summary``."""
    checksums = file_summary.groupBy("scan_id").agg(
        *alias_expressions(files=_FILES_CHECKSUM_EXPR)
    )
    return manifests.join(checksums, "scan_id", "left").selectExpr(
        *SCAN_COLUMNS, _REVISION_EXPR
    )


def filter_usable_scans(verdicts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the scans that are complete enough to audit."""
    return verdicts.where(f"verdict = '{USABLE}'").selectExpr(
        *SCAN_COLUMNS, *extra_columns
    )


def scan_sort_key() -> Column:
    """Return the sort key for a triplet's scans: timestamp, then id as a tiebreaker."""
    return F.struct("as_of", "scan_id")


def get_latest_scans(scans: DataFrame) -> DataFrame:
    """Return the latest scan for each triplet."""
    latest = scans.groupBy("triplet_name").agg(F.max(scan_sort_key()).alias("newest"))
    return latest.select("newest.scan_id", "triplet_name", "newest.as_of")


def filter_newer_scans(scans: DataFrame, published: DataFrame) -> DataFrame:
    """Keep scans newer than their triplet's ``published`` scan, or all its scans if none is published."""
    high_water_marks = published.select(
        "triplet_name", scan_sort_key().alias("published")
    )
    return (
        skew_join(scans, high_water_marks, ["triplet_name"])
        .where(F.isnull("published") | (scan_sort_key() > F.col("published")))
        .select(*scans.columns)
    )


def mark_current(verdicts: DataFrame) -> DataFrame:
    """Add ``is_current``, true for the latest usable scan of each triplet."""
    current = get_latest_scans(filter_usable_scans(verdicts)).selectExpr(
        "scan_id", "true AS is_current"
    )
    return verdicts.join(current, "scan_id", "left").withColumn(
        "is_current", is_true("is_current")
    )


def filter_by_scans(df: DataFrame, scans: DataFrame) -> DataFrame:
    """Keep rows whose ``scan_id`` appears in ``scans``."""
    return skew_join(df, scans.select("scan_id"), ["scan_id"], "left_semi").selectExpr(
        *df.columns
    )


def exclude_scans(df: DataFrame, scans: DataFrame) -> DataFrame:
    """Drop rows whose ``scan_id`` appears in ``scans``."""
    return skew_join(df, scans.select("scan_id"), ["scan_id"], "left_anti").selectExpr(
        *df.columns
    )


def filter_by_triplets(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep rows whose ``triplet_name`` appears in ``reference_df``."""
    triplets = reference_df.select("triplet_name").distinct()
    return skew_join(df, triplets, ["triplet_name"], "left_semi").selectExpr(
        *df.columns
    )


def exclude_triplets(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Drop rows whose ``triplet_name`` appears in ``reference_df``."""
    triplets = reference_df.select("triplet_name").distinct()
    return skew_join(df, triplets, ["triplet_name"], "left_anti").selectExpr(
        *df.columns
    )


def build_scan_range_filter(scans: DataFrame) -> Column:
    """Build a pushdown filter covering the id range of ``scans``, excluding large gaps.

    Ids are not ordered by time, so a few new scans may be far apart. Only the min and max id of
    a fixed number of bins are collected to the driver, regardless of the number of scans.
    """
    bin_width = scans.selectExpr(
        f"(double(max(scan_id)) - min(scan_id)) / {_ID_CELLS} + 1"
    ).scalar()
    bins = scans.withColumn("cell", F.floor(F.col("scan_id") / bin_width)).groupBy(
        "cell"
    )
    id_ranges = sorted(
        bins.agg(F.min("scan_id"), F.max("scan_id")).drop("cell").collect()
    )
    if not id_ranges:
        return F.lit(False)
    min_id, max_id = id_ranges[0][0], id_ranges[-1][1]
    gap_threshold = (max_id - min_id) // _ID_RANGES + 1
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(id_ranges)
        if start - end > gap_threshold
    ]
    bounds = [min_id, *chain.from_iterable(gaps), max_id]
    return F.expr(
        " OR ".join(
            f"scan_id >= {lower} AND scan_id <= {upper}"
            for lower, upper in batched(bounds, 2)
        )
    )


def restrict_landing_to_scans(landing: Landing, scans: DataFrame) -> Landing:
    """Return the landing tables with the optional response tables filtered to ``scans``.

    The required tables are not filtered here, because the later join to their manifests drops
    rows from other scans.
    """
    return Landing(
        lambda name: (
            filter_by_scans(landing[name], scans)
            if name in OPTIONAL_TABLES
            else landing[name]
        )
    )


def prune_landing_to_scans(landing: Landing, scans: DataFrame) -> Landing:
    """Apply :func:`restrict_landing_to_scans`, skipping files whose id range contains none of ``scans``."""
    return restrict_landing_to_scans(
        landing.where(build_scan_range_filter(scans)), scans
    )


def find_expired_scans(verdicts: DataFrame, retention_days: int) -> DataFrame:
    """Return the ids of scans that precede their triplet's current scan and are past retention.

    Retention is measured back from the latest scan across all triplets.
    """
    latest = get_latest_scans(filter_usable_scans(verdicts))
    current = latest.select("triplet_name", scan_sort_key().alias("current"))
    cutoff = verdicts.agg(plus_days(F.max("as_of"), -retention_days)).scalar()
    return (
        skew_join(verdicts, current, ["triplet_name"], "inner")
        .where((scan_sort_key() < F.col("current")) & (F.col("as_of") < cutoff))
        .select("scan_id")
    )


def scan_coverage(verdicts: DataFrame) -> DataFrame:
    """Report the staleness of each triplet's current scan and the failures since that scan."""
    is_usable = F.col("verdict") == USABLE
    current_scans = verdicts.groupBy("triplet_name").agg(
        F.max(F.when(is_usable, scan_sort_key())).alias("current")
    )
    is_after_current = F.col("current").isNull() | (scan_sort_key() > F.col("current"))
    coverage = (
        skew_join(verdicts, current_scans, ["triplet_name"])
        .groupBy("triplet_name")
        .agg(
            F.count("*").alias("scans"),
            F.count_if(is_usable).alias("usable_scans"),
            F.max("current.as_of").alias("last_usable_at"),
            F.count_if(is_after_current).alias("failed_since"),
            F.max_by("unauthorized", scan_sort_key()).alias("token_expired"),
        )
    )
    latest_scan_at = verdicts.agg(F.max("as_of")).scalar()
    return coverage.select(
        "triplet_name",
        "scans",
        "usable_scans",
        "last_usable_at",
        hours_between("last_usable_at", latest_scan_at).alias("hours_stale"),
        "failed_since",
        "token_expired",
    )
