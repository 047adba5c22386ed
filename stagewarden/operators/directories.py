"""Lookups that resolve the user and stage ids in deployments to readable names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.lanes import skew_bucket_columns
from stagewarden.functions.snippets import alias_expressions
from stagewarden.functions.text import empty_to_null
from stagewarden.operators.responses import EntryList
from stagewarden.vocabulary import STAGES, UNKNOWN

MEMBERS = EntryList(
    "entries",
    {
        "user_id": "principal.id",
        "principal_name": "principal.user_principal_name",
        "display_name": "principal.display_name",
    },
)

STAGE_DEFINITIONS = EntryList(
    "stages", {"stage_id": "id", "display_name": "display_name"}
)

_STAGE_NAMES = f"array{STAGES}"


def build_user_directory(role_pages: DataFrame) -> DataFrame:
    """Return the first observed name per scan and user id, in stage order from Dev to Prod."""
    stage_position_sql = f"array_position({_STAGE_NAMES}, stage)"
    sort_key_sql = f"struct({stage_position_sql} = 0, {stage_position_sql}, response_id, entry_pos)"
    name_sql = "coalesce(nullif(principal_name, ''), nullif(display_name, ''), user_id)"
    user_key = ["scan_id", "user_id", *skew_bucket_columns(role_pages)]
    return (
        MEMBERS.entries(role_pages, distinct=False)
        .where("user_id != ''")
        .selectExpr(*user_key, f"{name_sql} AS name", f"{sort_key_sql} AS sighting")
        .groupBy(*user_key)
        .agg(*alias_expressions(user_name="min_by(name, sighting)"))
    )


def _explode_stage_entries(
    stage_lists: DataFrame, aliases: Mapping[str, str] | None
) -> DataFrame:
    """Return ``scan_id`` and a ``sighting`` struct per listed stage. The struct sorts in list order."""
    positional_name_sql = (
        f"coalesce(get({_STAGE_NAMES}, entry_pos), 'Stage' || string(entry_pos))"
    )
    stages = (
        STAGE_DEFINITIONS.entries(stage_lists, distinct=False)
        .where("stage_id IS NOT NULL")
        .withColumn(
            "stage_name",
            F.coalesce(empty_to_null("display_name"), F.expr(positional_name_sql)),
        )
    )
    if aliases:
        stages = stages.replace(dict(aliases), subset=["stage_name"])
    return stages.selectExpr(
        "scan_id", "struct(response_id, entry_pos, stage_id, stage_name) AS sighting"
    )


def build_stage_directory(
    stage_lists: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the last observed name per scan and stage id. Unnamed stages are named by position.

    The rules only recognize the names Test and Prod. Use ``aliases`` to map other names to them,
    e.g. ``{"Production": "Prod"}``.
    """
    return (
        _explode_stage_entries(stage_lists, aliases)
        .groupBy("scan_id", F.col("sighting.stage_id").alias("stage_id"))
        .agg(F.max("sighting").alias("last"))
        .selectExpr(
            "scan_id", "stage_id", "last.entry_pos AS stage_pos", "last.stage_name"
        )
    )


def with_stage_names(
    scans: DataFrame, stage_lists: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each manifest with its :func:`build_stage_directory` lookup as a ``stage_names`` map.

    Pages are joined to their manifest anyway and a pipeline has few stages, so this saves a join.
    """
    manifests = scans.select("scan_id", "triplet_name", "as_of")
    ids_sql = "array_distinct(last_first.stage_id)"
    names_sql = f"transform({ids_sql}, id -> filter(last_first, seen -> seen.stage_id = id)[0].stage_name)"
    aggregations = alias_expressions(
        triplet_name="max(triplet_name)",
        as_of="max(as_of)",
        last_first="sort_array(collect_set(sighting), false)",
    )
    return (
        union_by_name([manifests, _explode_stage_entries(stage_lists, aliases)])
        .groupBy("scan_id")
        .agg(*aggregations)
        .where("as_of IS NOT NULL")
        .selectExpr(
            *manifests.columns,
            f"map_from_arrays({ids_sql}, {names_sql}) AS stage_names",
        )
    )


def resolve_stages(operations: DataFrame) -> DataFrame:
    """Replace ``stage_names`` with ``source_stage`` and ``target_stage``; unmatched ids are Unknown."""
    stage_exprs = (
        f"coalesce(try_element_at(stage_names, {column}_id), '{UNKNOWN}') AS {column}"
        for column in ("source_stage", "target_stage")
    )
    return operations.selectExpr("*", *stage_exprs).drop("stage_names")


def resolve_users(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``triggered_by``: the performer's name, falling back to their id for non-members."""
    user_lookup = users.withColumnRenamed("user_id", "performer_id")
    return skew_join(operations, user_lookup, ["scan_id", "performer_id"]).selectExpr(
        *operations.columns, "coalesce(user_name, performer_id) AS triggered_by"
    )
