"""Near-duplicate detection with MinHash and an LSH forest, verified against full shingle sets.

1. A first pass over the texts computes a signature per set. Identical sets are deduplicated.
2. :mod:`lsh_forest` finds candidate pairs and the members of leaves too dense to expand into pairs.
3. Dense leaves that share a set form a *dense group*, whose members are paired only with its centre.
4. A second pass loads the full sets of these candidates only, and :mod:`set_links` verifies the
   pairs. Members that do not match their centre are compared with their whole group.
5. The verified pairs are the edges of a graph, which is split into connected components.

There are no false positives. A match is missed only if its sets never collide in the forest. The
probability is at most ``miss`` at the threshold, and far lower for more similar sets or outside
dense regions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewarden.algorithms.graphs import connected_components
from stagewarden.algorithms.joins import skew_join
from stagewarden.algorithms.screening import bloom_prefilter
from stagewarden.llm.arrays import to_binary_array, to_list_array
from stagewarden.llm.lsh_forest import (
    may_meet_threshold,
    search_forest,
    tree_keys,
    required_num_trees,
)
from stagewarden.llm.set_links import verify_dense_groups, verify_candidate_pairs
from stagewarden.llm.shingles import shingle_sets
from stagewarden.llm.tasks import Columns, frugal_tasks, map_chunks
from stagewarden.storage.scratch import materialize, materialize_result


def _compute_signatures(n: int, trees: int, docs: pa.RecordBatch) -> Columns:
    shingles, offsets, set_keys = shingle_sets(docs["text"], n)
    keys = tree_keys(shingles, offsets, trees)
    return {
        "doc_id": docs["doc_id"],
        "row_key": docs["row_key"],
        "set_key": pa.array(set_keys, mask=np.diff(offsets) == 0),
        "size": np.diff(offsets),
        "keys": to_list_array(keys.ravel(), np.arange(len(offsets)) * trees),
    }


def _compute_shingles(n: int, docs: pa.RecordBatch) -> Columns:
    shingles, offsets, set_keys = shingle_sets(docs["text"], n)
    return {"set_key": set_keys, "shingles": to_binary_array(shingles, offsets)}


def _filter_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, percent: int, trees: int
) -> DataFrame:
    """Keep candidate pairs that could meet the threshold given their set sizes and full signatures."""
    partners = signatures.selectExpr(
        "set_key AS partner", "size AS other_size", "keys AS other_keys"
    )
    return (
        pairs.join(signatures, "set_key")
        .join(partners, "partner")
        .where(
            f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
        )
        .where(may_meet_threshold("keys", "other_keys", percent, trees))
        .select("set_key", "partner")
    )


def _assign_dense_groups(dense_entries: DataFrame) -> DataFrame:
    """Assign each set a dense group id (``crowd``): the key of the member with the most collisions."""
    leaf_sizes = dense_entries.groupBy("leaf").agg(F.count("*").alias("company"))
    members = materialize(
        skew_join(
            connected_components(dense_entries, [], "set_key", "leaf"),
            leaf_sizes,
            ["leaf"],
        )
        .groupBy("set_key", "component")
        .agg(F.sum("company").alias("company"))
    )
    centre = F.max(F.struct("company", "set_key"))["set_key"].alias("crowd")
    centres = members.groupBy("component").agg(centre)
    return skew_join(members, centres, ["component"]).select("set_key", "crowd")


def _load_shingle_sets(docs: DataFrame, row_keys: DataFrame, n: int) -> DataFrame:
    """Compute shingles for the documents in ``row_keys``, deduplicated by ``set_key``."""
    texts = bloom_prefilter(docs, row_keys, "row_key").join(
        row_keys, "row_key", "left_semi"
    )
    sets = map_chunks(
        texts.select("text"),
        partial(_compute_shingles, n),
        "set_key long, shingles binary",
    )
    return sets.dropDuplicates(["set_key"])


def _find_similarity_edges(
    docs: DataFrame,
    signatures: DataFrame,
    n: int,
    percent: int,
    trees: int,
    region_size: int,
    part_weight: int,
) -> DataFrame:
    candidates, dense_entries = search_forest(signatures, region_size)
    groups = materialize(
        _assign_dense_groups(dense_entries).join(
            signatures.select("set_key", "size"), "set_key"
        )
    )
    centre_pairs = groups.selectExpr("set_key", "crowd AS partner")
    pairs = materialize(
        _filter_candidate_pairs(candidates, signatures, percent, trees)
        .union(centre_pairs)
        .distinct()
    )
    candidate_keys = pairs.selectExpr(
        "stack(2, set_key, partner) AS set_key"
    ).distinct()
    row_keys = materialize(signatures.join(candidate_keys, "set_key").select("row_key"))
    full_sets = materialize(_load_shingle_sets(docs, row_keys, n))
    edges = materialize(verify_candidate_pairs(pairs, full_sets, percent))
    centre_matches = edges.selectExpr("set_key", "partner AS crowd", "true AS core")
    members = groups.join(centre_matches, ["set_key", "crowd"], "left").fillna(
        {"core": False}
    )
    return edges.union(
        materialize(verify_dense_groups(members, full_sets, percent, part_weight))
    )


def _component_ids(signatures: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``set_key`` to the smallest document id in its connected component."""
    endpoints = edges.selectExpr("stack(2, set_key, partner) AS set_key", "partner")
    components = (
        connected_components(endpoints, [], "set_key", "partner")
        .drop("partner")
        .distinct()
    )
    min_doc_ids = (
        components.join(signatures, "set_key")
        .groupBy("component")
        .agg(F.min("doc_id").alias("leader"))
    )
    return signatures.join(
        skew_join(components, min_doc_ids, ["component"]), "set_key", "left"
    ).select("set_key", F.coalesce("leader", "doc_id").alias("component_id"))


def minhash_components(
    docs: DataFrame,
    n: int = 5,
    percent: int = 75,
    miss: float = 1e-4,
    region_size: int = 8,
    part_weight: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each text is ASCII-lowercased and converted to its set of word ``n``-grams; a shorter text is a
    single shingle. Documents match at a Jaccard similarity of at least ``percent``. ``component_id``
    is the smallest document id in the connected component, and rows with that id are kept.

    Texts that are null or have no words match nothing and are kept. Identical sets always match, so
    duplicate rows are all returned with the same result. ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input gives empty output. Texts
    are never split, so a worker needs memory of about 20 times the size of the longest one.

    ``miss`` is the maximum false negative probability at the threshold. Lowering it or ``percent``
    raises the number of trees and the cost: 29 trees at 85 percent and 88 at 75. ``region_size``
    limits the pairs per set, and ``part_weight`` limits the sets per task.
    """
    if n < 1 or not 50 <= percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must be from 50 to 100."
        )
    if not 0 < miss < 1 or region_size < 2:
        raise ValueError(
            "miss must be between 0 and 1, and a region must hold at least two sets."
        )
    trees = required_num_trees(percent, miss)
    doc_id = F.col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id, F.xxhash64(doc_id, "text").alias("row_key"), "text"
    )

    def compute_components() -> DataFrame:
        schema = "doc_id long, row_key long, set_key long, size long, keys array<long>"
        doc_signatures = materialize(
            map_chunks(keyed_docs, partial(_compute_signatures, n, trees), schema)
        )
        set_signatures = materialize(
            doc_signatures.where("size > 0")
            .groupBy("set_key", "size", "keys")
            .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"))
        )
        edges = _find_similarity_edges(
            keyed_docs, set_signatures, n, percent, trees, region_size, part_weight
        )
        component_id = F.coalesce("component_id", "doc_id")
        return skew_join(
            doc_signatures, _component_ids(set_signatures, edges), ["set_key"]
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    with frugal_tasks(docs.sparkSession):
        return materialize_result(compute_components)
