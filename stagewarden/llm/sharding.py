"""Sharding by balanced label propagation, in built-in functions only.

Documents start in even, random shards. In each round every linked document finds the shard that
holds most of its neighbours, and quotas decide how many may move between each two shards, best
gain first. Documents without links then fill the room that is left. The scheme is that of
Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013), with
swaps and shares of free room in place of their linear program.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.joins import skew_join, union_by_name
from stagewarden.algorithms.ordering import with_running_aggregates
from stagewarden.llm.columns import nested_literal, row_struct
from stagewarden.session import get_shuffle_partitions
from stagewarden.storage.scratch import materialize, materialize_result

# Quotas are worked out in one place from a count per pair of shards, which this bounds.
MAX_SHARDS = 1024

# Moves from one shard to another.
Route = tuple[int, int]


def _with_rank(
    rows: DataFrame, keys: Sequence[str], order: Column, span: int, tie_break: str
) -> DataFrame:
    """Add ``rank``, gapless from 0 within ``keys``. ``order`` spreads over ``span`` values."""
    slice_width = span // (4 * get_shuffle_partitions(rows.sparkSession)) + 1
    counted = rows.withColumns({"order": order, "rank": F.lit(1).cast("long")})
    ranked = with_running_aggregates(
        counted, keys, "order", {"rank": F.sum}, [tie_break], slice_width
    )
    return ranked.withColumn("rank", F.col("rank") - 1).drop("order")


def _with_node_ids(docs: DataFrame, link_keys: Column) -> DataFrame:
    """Give the rows a ``node`` number from 0, in a fixed random order."""
    keys = F.transform(F.array_compact(link_keys), lambda key: F.xxhash64(key))
    contents = F.xxhash64(F.col("row").cast("string"))
    rows = materialize(
        docs.select(row_struct(), keys.alias("keys"))
        .withColumn("ticket", F.xxhash64("row.doc_id", "keys"))
        .withColumn("arrival", F.struct(contents, F.monotonically_increasing_id()))
    )
    ranked = _with_rank(rows, [], F.shiftrightunsigned("ticket", 2), 1 << 62, "arrival")
    return ranked.select("row", "keys", F.col("rank").alias("node"))


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Both directions of a star per key, so that a key has no more edges than holders."""
    holders = nodes.select("node", F.explode("keys").alias("key"))
    hubs = (
        holders.groupBy("key")
        .agg(F.min("node").alias("hub"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        skew_join(holders, hubs, ["key"], "inner")
        .where("node != hub")
        .selectExpr("stack(2, node, hub, hub, node) AS (node, neighbour)")
    )


def _propose_moves(edges: DataFrame, placed: DataFrame) -> DataFrame:
    """Per linked node: its ``shard`` and ``cut`` edges, the shard ``wanted`` and its ``gain``.

    A node ``leads`` if most of its neighbours have higher numbers. Leaders and followers move in
    different rounds, or the two ends of an edge would swap places for ever.
    """
    votes = (
        skew_join(
            edges, placed.withColumnRenamed("node", "neighbour"), ["neighbour"], "inner"
        )
        .selectExpr("node", "shard", "1 AS vote", "IF(neighbour > node, 1, -1) AS lead")
        .unionByName(
            placed.withColumn("at_home", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("node", "shard")
        .agg(
            F.count("vote").alias("votes"),
            F.sum("lead").alias("lead"),
            F.bool_or("at_home").alias("at_home"),
        )
    )
    preference = F.struct("votes", F.xxhash64("node", "shard"))
    return votes.groupBy("node").agg(
        F.expr("max(shard) FILTER (WHERE at_home)").alias("shard"),
        F.max_by("shard", preference).alias("wanted"),
        F.expr("max(votes) - max(votes) FILTER (WHERE at_home)").alias("gain"),
        F.expr("sum(if(at_home, 0, votes))").alias("cut"),
        (F.sum("lead") > 0).alias("leads"),
    )


def move_quotas(demand: Mapping[Route, int], room: Sequence[int]) -> dict[Route, int]:
    """How many documents may take each route without any shard growing by more than its room.

    Opposite moves cancel and are always allowed. The others share the room of their target.
    """
    swaps = {
        route: min(count, demand.get(route[::-1], 0)) for route, count in demand.items()
    }
    waiting, room, quotas = Counter(), list(room), {}
    for route, count in demand.items():
        waiting[route[1]] += count - swaps[route]
    for route in sorted(demand):
        target = route[1]
        unmatched = demand[route] - swaps[route]
        admitted = min(unmatched, room[target] * unmatched // max(waiting[target], 1))
        room[target] -= admitted
        waiting[target] -= unmatched
        quotas[route] = swaps[route] + admitted
    return quotas


def _apply_moves(
    wishes: DataFrame,
    leaders: bool,
    quotas: Mapping[Route, int],
    shards: int,
    total: int,
) -> DataFrame:
    """The shard of every linked node after the leaders, or the followers, have used the quotas."""
    table = [
        [quotas.get((home, other), 0) for other in range(shards)]
        for home in range(shards)
    ]
    quota = nested_literal(table, "array<array<bigint>>")[F.col("shard")][
        F.col("wanted")
    ]
    applies = (F.col("gain") > 0) & (F.col("leads") == leaders)
    # Gains are told apart to within a fifth, which keeps the order inside 64 bits.
    best_first = F.col("node") - F.floor(4 * F.log2("gain")) * total
    queue = _with_rank(
        wishes.where(applies), ["shard", "wanted"], best_first, total, "node"
    )
    outcome = F.when(F.col("rank") < quota, F.col("wanted")).otherwise(F.col("shard"))
    staying = wishes.where(~applies).select("node", "shard")
    return union_by_name([staying, queue.select("node", outcome.alias("shard"))])


def _propagate_labels(
    edges: DataFrame, capacities: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """The shard of every linked node, and the room that this leaves in each shard."""
    shards, total = len(capacities), sum(capacities)
    placed = edges.select(
        "node", (F.col("node") % shards).cast("int").alias("shard")
    ).distinct()
    least_cut, best = math.inf, None
    while True:
        wishes = materialize(_propose_moves(edges, placed))
        routes = wishes.groupBy("leads", "shard", F.expr("IF(gain > 0, wanted, NULL)"))
        flows = routes.agg(F.count("*"), F.sum("cut")).collect()
        if (cut := sum(flow[-1] for flow in flows)) >= least_cut:
            return best
        room, demand = list(capacities), {False: {}, True: {}}
        for leads, shard, wanted, count, _ in flows:
            room[shard] -= count
            if wanted is not None:
                demand[leads][shard, wanted] = count
        least_cut = cut
        best = (wishes.select("node", "shard"), room)
        quotas = {leads: move_quotas(asked, room) for leads, asked in demand.items()}
        leaders = max(quotas, key=lambda leads: sum(quotas[leads].values()))
        if not any(quotas[leaders].values()):
            return best
        placed = materialize(
            _apply_moves(wishes, leaders, quotas[leaders], shards, total)
        )


def _assign_slots(
    nodes: DataFrame, placed: DataFrame, capacities: Sequence[int], room: Sequence[int]
) -> DataFrame:
    """Number the linked nodes within their shards, and deal the others into the free slots."""
    rows = materialize(nodes.drop("keys").join(placed, "node", "left"))
    rows = _with_rank(rows, ["shard"], F.col("node"), sum(capacities), "node")
    room_before = nested_literal([0, *accumulate(room[:-1])], "array<bigint>")
    taken = nested_literal(
        [size - free for size, free in zip(capacities, room)], "array<bigint>"
    )
    # A binary search for the shard in whose room the rank falls.
    spare = F.col("spare")
    rows = rows.withColumn("spare", F.lit(0))
    for power in reversed(range(len(room).bit_length())):
        further = spare + (1 << power)
        reached = F.get(room_before, further) <= F.col("rank")
        rows = rows.withColumn("spare", F.when(reached, further).otherwise(spare))
    shift = F.when(F.isnull("shard"), taken[spare] - room_before[spare]).otherwise(0)
    return rows.select(
        "row",
        F.coalesce("shard", spare).alias("shard"),
        (F.col("rank") + shift).alias("slot"),
    )


def assign_shards(docs: DataFrame, link_keys: Column, shards: int) -> DataFrame:
    """Per input row: the struct ``row``, its ``shard`` and its ``slot`` there, gapless from 0.

    ``link_keys`` is an array of values such as a text hash, a thread or a cited address. Each
    document is linked to the first holder of each of its keys. The row counts of the shards
    differ by at most one, so a group that outgrows a shard is split. Propagation ends when the
    quotas allow no move or the cut no longer falls, and the smallest cut is kept.

    Null keys link nothing. Repeated rows and null ids each get a slot, and no rows give no rows.
    Rows of equal id and keys are ordered by their other columns, so partitions make no difference.
    All columns of ``docs`` travel through three shuffles, so leave out those that are not needed.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}, not {shards}.")

    def assignment() -> DataFrame:
        nodes = materialize(_with_node_ids(docs, link_keys))
        even, extra = divmod(nodes.count(), shards)
        capacities = [even + (shard < extra) for shard in range(shards)]
        placed, room = _propagate_labels(
            materialize(_build_star_edges(nodes)), capacities
        )
        return _assign_slots(nodes, placed, capacities, room)

    return materialize_result(assignment)
