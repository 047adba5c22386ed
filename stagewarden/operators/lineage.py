"""Item lineage: rename groups, release bundles and promotion chains to Prod."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.graphs import find_chain_roots, connected_components
from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.ordering import AsOfEvents, as_of_join
from stagewarden.operators.controls import filter_promotions_to_stages
from stagewarden.storage.scratch import materialize
from stagewarden.vocabulary import DEV, PROD, TRIPLET_ITEM_KEY


def _group_connected_names(
    memberships: DataFrame, link_column: str, label_column: str, *aggregations: Column
) -> DataFrame:
    """Label each name with the first name in its connected component and add component aggregates."""
    component_key = ["triplet_name", label_column]
    members = connected_components(
        materialize(memberships), ["triplet_name"], "name_key", link_column
    ).withColumnRenamed("component", label_column)
    names = members.select(*TRIPLET_ITEM_KEY, label_column).distinct()
    component_stats = members.groupBy(*component_key).agg(*aggregations)
    return skew_join(names, component_stats, component_key).select(
        *names.columns, *component_stats.drop(*component_key).columns
    )


def item_rename_groups(git_status: DataFrame, downstream_items: DataFrame) -> DataFrame:
    """Group names that share an item id, directly or through a chain of renames."""
    observations = union_by_name([git_status, downstream_items]).where(
        "name_key != '' AND item_id != ''"
    )
    return _group_connected_names(
        observations.select(*TRIPLET_ITEM_KEY, "item_id").distinct(),
        "item_id",
        "group_key",
        F.count_distinct("name_key").alias("group_size"),
    )


def release_bundles(promotion_history: DataFrame) -> DataFrame:
    """Group names that share a Prod deployment, directly or transitively."""
    return _group_connected_names(
        filter_promotions_to_stages(promotion_history, PROD).select(
            *TRIPLET_ITEM_KEY, "operation_id"
        ),
        "operation_id",
        "bundle_key",
        F.count_distinct("name_key").alias("bundle_items"),
        F.count_distinct("operation_id").alias("bundle_operations"),
    )


def promotion_chains(promotion_history: DataFrame) -> DataFrame:
    """Trace each Prod promotion back to the first promotion in its chain.

    A promotion's parent is the latest earlier promotion of the same item to its source stage.
    """
    node_columns = ("completed_at", "operation_id", "source_stage")
    outbound_promotions = promotion_history.withColumn("stage", F.col("source_stage"))
    inbound_promotions = promotion_history.selectExpr(
        *TRIPLET_ITEM_KEY, "target_stage AS stage", *node_columns
    )
    edges = as_of_join(
        outbound_promotions,
        [*TRIPLET_ITEM_KEY, "stage"],
        "completed_at",
        parent=AsOfEvents(inbound_promotions, "completed_at", strict=True),
    ).select(
        *TRIPLET_ITEM_KEY,
        "target_stage",
        F.struct(*node_columns).alias("node"),
        "parent",
    )
    return filter_promotions_to_stages(
        find_chain_roots(edges, TRIPLET_ITEM_KEY), PROD
    ).select(
        "triplet_name",
        "node.operation_id",
        "name_key",
        (F.col("distance") + 1).alias("hops"),
        F.col("origin.operation_id").alias("origin_operation_id"),
        F.col("origin.source_stage").alias("origin_stage"),
        F.col("origin.completed_at").alias("origin_at"),
        (F.col("origin.source_stage") == DEV).alias("from_dev"),
    )
