"""Iterative graph algorithms for graphs of unknown depth, using O(log depth) iterations.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
Nodes are only compared within their ``scope``, so one job can process many independent graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import (
    KEY_HASH,
    skew_join,
    union_by_name,
    with_key_hash,
)
from stagewarden.algorithms.screening import bloom_prefilter
from stagewarden.storage.scratch import materialize


def _contract_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Run one contraction step over edges ``high > low``, preserving connected components.

    A node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and any other edge to the parents of both endpoints. This is the connect, shortcut
    and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019). At convergence, each component is a star centred on its smallest node.
    """
    parents = edges.groupBy(*scope, "high").agg(F.min("low").alias("parent"))
    low_parents = parents.withColumnsRenamed({"high": "low", "parent": "low_parent"})
    joined = skew_join(
        skew_join(edges, parents, [*scope, "high"]), low_parents, [*scope, "low"]
    )
    src_expr = "IF(low = parent, high, parent)"
    dst_expr = "coalesce(low_parent, low)"
    return (
        joined.where(f"{src_expr} != {dst_expr}")
        .selectExpr(
            *scope,
            f"greatest({src_expr}, {dst_expr}) AS high",
            f"least({src_expr}, {dst_expr}) AS low",
            "low != parent OR low_parent IS NOT NULL AS moved",
        )
        .groupBy(*scope, "high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def connected_components(
    memberships: DataFrame, scope: Sequence[str], node_col: str, link_col: str
) -> DataFrame:
    """Add ``component``: the smallest node reachable through shared links.

    ``memberships`` has one row per node and link, without nulls, and is read several times. Each
    member of a link is connected only to the link's smallest member, so even a large link produces
    no more edges than it has members.
    """
    min_nodes = memberships.groupBy(*scope, link_col).agg(F.min(node_col).alias("low"))
    edges = materialize(
        skew_join(memberships, min_nodes, [*scope, link_col], "inner")
        .where(F.col(node_col) != F.col("low"))
        .select(*scope, F.col(node_col).alias("high"), "low")
        .distinct()
    )
    while True:
        edges = materialize(_contract_edges(edges, scope))
        if edges.where("moved").isEmpty():
            break
    roots = edges.select(
        *scope, F.col("high").alias(node_col), F.col("low").alias("component")
    )
    labelled = skew_join(memberships, roots, [*scope, node_col])
    return labelled.withColumn("component", F.coalesce("component", node_col))


def find_chain_roots(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow ``parent`` pointers to add each ``node``'s root (``origin``) and ``distance`` to it.

    A node without a parent is its own root. The links must be acyclic. Uses pointer jumping: each
    iteration doubles the distance covered by unresolved nodes, and resolved nodes are not
    rewritten. A Bloom filter drops most nodes that no unresolved node points to before the shuffle.
    """
    passthrough_cols = [name for name in links.columns if name != "parent"]
    current = materialize(
        links.selectExpr(
            *passthrough_cols,
            "coalesce(parent, node) AS origin",
            "IF(parent IS NULL, 0, 1) AS distance",
            "parent IS NULL AS arrived",
        )
    )
    resolved: list[DataFrame] = []
    while not current.where("NOT arrived").isEmpty():
        next_hops = union_by_name([*resolved, current]).select(
            *scope,
            F.col("node").alias("origin"),
            F.struct("origin", "distance", "arrived").alias("onward"),
        )
        resolved.append(current.where("arrived"))
        keys = [*scope, "origin"]
        unresolved = with_key_hash(current.where("NOT arrived"), keys)
        next_hops = bloom_prefilter(
            with_key_hash(next_hops, keys), unresolved, KEY_HASH
        )
        current = materialize(
            skew_join(unresolved, next_hops, keys, "inner").selectExpr(
                *passthrough_cols,
                "onward.origin",
                "distance + onward.distance AS distance",
                "onward.arrived",
            )
        )
    return union_by_name([*resolved, current]).drop("arrived")
