"""Relationships between the dashboard's ``inventory`` and ``violations`` tables.

There are two relationships. In both, name matching is case-insensitive but whitespace-sensitive:

* An *object* is identified by name and triplet. Row-level flags like ``has_violation`` join on it.
* Slicers and KPI cards join the tables on *name only*, across triplets. Filters propagate in one
  direction: from the inventory to the violations, never the reverse.

Neither table has a unique key, so the lookup side is always reduced to one row per join key first.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join

# Selected values per column. A row must match one of the values in every listed column.
SlicerSelections = Mapping[str, Collection[str]]

OBJECT_JOIN_KEYS = ("object_key", "triplet_name")
NAME_JOIN_KEYS = ("object_key",)

SLICERS = {
    "inventory": ("triplet_name", "workspace", "object_type", "has_violation"),
    "violations": ("triplet_name", "workspace", "object_type", "violation_type"),
}


def with_object_key(df: DataFrame) -> DataFrame:
    """Add ``object_key``, the lowercased object name used as the dashboard's join key."""
    return df.withColumn("object_key", F.lower("object_name"))


def _semi_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``lookup_df``."""
    distinct_keys = with_object_key(lookup_df).select(*join_keys).distinct()
    return skew_join(with_object_key(df), distinct_keys, join_keys, "left_semi").select(
        *df.columns
    )


def _with_object_aggregates(
    df: DataFrame, lookup_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``lookup_df`` per object and join the result to ``df``."""
    per_object = with_object_key(lookup_df).groupBy(*OBJECT_JOIN_KEYS).agg(*agg_exprs)
    return skew_join(with_object_key(df), per_object, OBJECT_JOIN_KEYS)


def has_violation(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Add ``has_violation``: Yes if the object has a violation in any workspace, otherwise No."""
    joined = _with_object_aggregates(inventory, violations, F.lit("Yes").alias("mark"))
    return joined.select(
        *inventory.columns, F.coalesce("mark", F.lit("No")).alias("has_violation")
    )


def violation_flag(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Add ``violation_flag``: the object's lexicographically first violation type, or Clean."""
    joined = _with_object_aggregates(
        inventory, violations, F.min("violation_type").alias("first_type")
    )
    flag = F.coalesce("first_type", F.lit("Clean"))
    return joined.select(*inventory.columns, flag.alias("violation_flag"))


def with_presence_flags(violations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add check or cross marks showing whether the inventory has the object in Dev and in Git."""
    presence_cols = ("exists_in_dev", "exists_in_git")
    joined = _with_object_aggregates(
        violations, inventory, *(F.bool_or(name).alias(name) for name in presence_cols)
    )
    flags = [
        F.when(F.col(name), "✓").otherwise("✗").alias(name) for name in presence_cols
    ]
    return joined.select(*violations.columns, *flags)


def apply_slicers(df: DataFrame, table: str, selections: SlicerSelections) -> DataFrame:
    """Filter ``df`` by the slicer selections for ``table``. An empty selection applies no filter."""
    for column, values in selections.items():
        if column not in SLICERS[table]:
            raise ValueError(
                f"{table} has no slicer {column!r}; it has {SLICERS[table]}."
            )
        if isinstance(values, str):
            raise TypeError(f"The choice for {column!r} must be a list of values.")
        if values:
            df = df.where(F.col(column).isin(*values))
    return df


def apply_filters(
    inventory: DataFrame,
    violations: DataFrame,
    inventory_selections: SlicerSelections,
    violation_selections: SlicerSelections,
) -> tuple[DataFrame, DataFrame]:
    """Return the inventory (with ``has_violation``) and violations after applying the slicers."""
    filtered_inventory = apply_slicers(
        has_violation(inventory, violations), "inventory", inventory_selections
    )
    filtered_violations = apply_slicers(violations, "violations", violation_selections)
    if any(inventory_selections.values()):
        filtered_violations = _semi_join(
            filtered_violations, filtered_inventory, NAME_JOIN_KEYS
        )
    return filtered_inventory, filtered_violations


def drill_through(inventory: DataFrame, selected_violations: DataFrame) -> DataFrame:
    """Return the inventory rows for the objects referenced by the selected violations."""
    return _semi_join(inventory, selected_violations, OBJECT_JOIN_KEYS)


def filter_values(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the distinct values for each of the eight slicers, including null."""

    def unpivot_slicers(df: DataFrame, table: str) -> DataFrame:
        unpivoted = df.unpivot([], SLICERS[table], "column_name", "filter_value")
        return unpivoted.select(F.lit(table).alias("table_name"), "*")

    flagged_inventory = has_violation(inventory, violations)
    return (
        unpivot_slicers(flagged_inventory, "inventory")
        .union(unpivot_slicers(violations, "violations"))
        .distinct()
    )


def _sort_by_triplet(df: DataFrame) -> DataFrame:
    """Sort by triplet, then by the other columns so a large triplet can span many partitions."""
    return df.orderBy(
        "triplet_name", *(name for name in df.columns if name != "triplet_name")
    )


def build_violations_detail(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Return distinct violation records with Dev and Git presence flags, sorted by triplet."""
    records = violations.select(
        "triplet_name",
        "workspace",
        "object_name",
        "object_type",
        "violation_type",
        "sync_state",
    )
    return _sort_by_triplet(with_presence_flags(records.distinct(), inventory))


def build_inventory_detail(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Return distinct inventory rows with their violation flag, sorted by triplet."""
    return _sort_by_triplet(violation_flag(inventory.distinct(), violations))
