"""An exact Jaccard similarity self-join of word shingle sets, using prefix trees.

Each text is lowercased (ASCII only) and represented by its set of ``n``-word shingles; a shorter
text is a single shingle. Two documents are linked if their Jaccard similarity is at least
``percent``.

1. :mod:`shingles` orders the shingles of all sets globally, from rare to frequent.
2. :mod:`jaccard_blocks` assigns sets with enough shared shingles to bounded-size tiles.
3. Each tile indexes one side in a :mod:`prefix_tree` and probes it with the other.
4. Each tile emits one row per set, not per pair, and these are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.graphs import connected_components
from stagewarden.algorithms.joins import skew_join
from stagewarden.llm.arrays import from_list_array
from stagewarden.llm.columns import null_to_empty
from stagewarden.llm.dropping import drop_documents
from stagewarden.llm.jaccard_blocks import (
    BLOCK_KEYS,
    TILE_KEYS,
    find_core_sets,
    assign_primary_groups,
    prefix_blocks,
    assign_block_tiles,
)
from stagewarden.llm.prefix_tree import lowest_bit, ordered_sets, similar_sets
from stagewarden.llm.shingles import describe_sets, hot_shingles, shared_tokens
from stagewarden.llm.tiles import group_by_tile
from stagewarden.session import setting
from stagewarden.storage.scratch import materialize, materialize_result

# A linked set, any set in the same component, and its number of linked documents in other sets.
_EDGE_COLUMNS = ("set_key", "anchor", "links")

# Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
_EARLY_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def _search_tile(
    seats: pa.StructArray,
    token: int | None,
    build_part: int,
    probe_part: int,
    percent: int,
) -> list[tuple[int, int, int]]:
    """Return a tile's edges. ``seats`` is sorted by part; ``token`` is None for a primary group."""
    keys, primary_groups, parts, sizes, copies = (
        seats.field(name).to_numpy().tolist()
        for name in ("set_key", "home", "part", "size", "copies")
    )
    tokens, offsets = from_list_array(seats.field("tokens"))
    vocabulary, ranks = np.unique(tokens, return_inverse=True)
    sets = ordered_sets(ranks, offsets, sizes)
    token_bit = None if token is None else 1 << int(np.searchsorted(vocabulary, token))
    link_counts = [0] * len(sets)
    components = np.arange(len(sets))
    build_sets, probe_sets = (
        [member for member in sets if parts[member.number] == part]
        for part in (build_part, probe_part)
    )
    for (left, left_bits, _), (right, right_bits, _) in similar_sets(
        build_sets, probe_sets, percent
    ):
        if token_bit and (
            primary_groups[left] == primary_groups[right]
            or lowest_bit(left_bits & right_bits) != token_bit
        ):
            continue
        link_counts[left] += copies[right]
        link_counts[right] += copies[left]
        if components[left] != components[right]:
            components[components == components[right]] = components[left]
    return [
        (key, keys[root], count)
        for key, root, count in zip(keys, components, link_counts)
        if count
    ]


def _search_tiles(seats: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            tiles = zip(*(batch[name].to_pylist() for name in TILE_KEYS))
            for (by_token, block, *parts), members in zip(tiles, batch["seats"]):
                edges += _search_tile(
                    members.values, block if by_token else None, *parts, percent
                )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 3).T), names=_EDGE_COLUMNS
            )

    member_struct = F.struct("part", "set_key", "home", "size", "copies", "tokens")
    return (
        group_by_tile(seats.join(candidates, "set_key"), BLOCK_KEYS)
        .agg(F.sort_array(F.collect_list(member_struct)).alias("seats"))
        .mapInArrow(search_batches, ", ".join(f"{name} long" for name in _EDGE_COLUMNS))
    )


def _find_similarity_edges(
    candidates: DataFrame, percent: int, part_weight: int
) -> DataFrame:
    members = materialize(prefix_blocks(candidates, percent))
    primary_groups = assign_primary_groups(members)
    core = materialize(find_core_sets(primary_groups, candidates, percent, part_weight))
    totals = core.groupBy("home").agg(
        F.min("set_key").alias("anchor"), F.sum("copies").alias("documents")
    )
    core_edges = skew_join(core, totals, ["home"], "inner").selectExpr(
        "set_key", "anchor", "documents - copies"
    )
    assignments = assign_block_tiles(members, primary_groups, core, part_weight)
    return materialize(
        _search_tiles(assignments, candidates, percent).union(core_edges)
    )


def _compute_components(
    docs: DataFrame,
    n: int,
    percent: int,
    hot_holders: int,
    part_weight: int,
    waves: int,
) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").cast("long"), _row_key(), null_to_empty("text").alias("text")
    )
    doc_sets = materialize(describe_sets(rows, n))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    sets = materialize(
        doc_sets.where("size > 0")
        .groupBy("set_key", "size")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    total_shingles = doc_sets.agg(F.sum("size")).first()[0] or 0
    tokens = shared_tokens(
        rows, n, hot_shingles(doc_sets, hot_holders), total_shingles, waves
    )
    has_min_overlap = 100 * F.size("tokens").cast("long") >= percent * F.col("size")
    candidates = materialize(
        tokens.join(sets.drop("first"), "set_key").where(has_min_overlap)
    )

    edges = _find_similarity_edges(candidates, percent, part_weight)
    components = (
        connected_components(edges, [], "set_key", "anchor")
        .groupBy("set_key")
        .agg(F.min("component").alias("component"), F.sum("links").alias("links"))
    )
    canonical_rows = (
        components.join(sets, "set_key")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    with_canonical = sets.drop("size").join(
        skew_join(components, canonical_rows, ["component"]), "set_key", "left"
    )
    canonical = F.coalesce("leader", "first", sort_key)
    return skew_join(doc_sets, with_canonical, ["set_key"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        canonical["doc_id"].alias("component_id"),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        "row_key",
        (canonical["row_key"] == F.col("row_key")).alias("leads"),
    )


def _materialize_components(
    docs: DataFrame,
    n: int = 5,
    percent: int = 75,
    hot_holders: int = 1000,
    part_weight: int = 1 << 17,
    waves: int = 2,
) -> DataFrame:
    if n < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must be from 1 to 100."
        )
    if waves < 1:
        raise ValueError(f"waves must be at least 1, not {waves}.")
    compute = partial(
        _compute_components, docs, n, percent, hot_holders, part_weight, waves
    )
    with setting(docs.sparkSession, _EARLY_SHUFFLE_CLEANUP, "true"):
        return materialize_result(compute)


def jaccard_components(
    docs: DataFrame, n: int = 5, percent: int = 75, **tuning: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    ``n_links`` is the number of other rows directly linked to it. No link is missed, regardless of
    text length. Null texts and texts without words have no links. Duplicate rows link to each
    other, ``component_id`` is null only if every id in the component is null, other columns are
    ignored, and empty input gives empty output. Texts are never split, so worker memory scales
    with the longest text.

    ``tuning`` affects only performance: ``hot_holders`` is the document frequency at which a
    shingle is salted, each side of a tile holds about ``part_weight`` tokens, and shingles are
    shuffled in ``waves`` passes. More passes reduce peak disk usage, but each re-reads the texts.
    """
    return _materialize_components(docs, n, percent, **tuning).drop("row_key", "leads")


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 75, **tuning: int
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`jaccard_components`.

    Columns are unchanged. Among rows with the same id and text, only one is kept. No text is
    shuffled; see :func:`drop_documents`.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        duplicate_keys = (
            _materialize_components(df, n, percent, **tuning)
            .groupBy("row_key")
            .agg(F.bool_or("leads").alias("leads"), F.count("*").alias("repeats"))
            .where("NOT leads OR repeats > 1")
        )
        matched = materialize(
            skew_join(
                df.select(_row_key(), "place"), duplicate_keys, ["row_key"], "inner"
            )
        )
        canonical_rows = (
            matched.where("leads").groupBy("row_key").agg(F.min("place").alias("place"))
        )
        return matched.join(canonical_rows, "place", "left_anti")

    return drop_documents(docs, find_duplicates)
