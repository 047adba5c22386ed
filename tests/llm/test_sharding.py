"""Tests for shard assignment by balanced label propagation."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagewarden.llm import queries, sharding
from stagewarden.llm.sharding import assign_shards, move_quotas
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support.landing import create_df
from tests.support.results import collect_sorted_tuples


def assert_balanced_and_contiguous(assigned_df, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(assigned_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_colocates_duplicate_texts_in_sample_data(spark, sample_dir):
    assigned_df = queries.document_shards(spark, sample_dir)
    assert_balanced_and_contiguous(assigned_df, 40)
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(assigned_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert len(set(collect_sorted_tuples(assigned_df, "text_crc32", "shard"))) == len(
        {text for _, text in texts}
    )


def test_oversized_group_fills_one_shard_and_overflows(spark):
    docs_df = make_documents_df(
        spark, [(n, "same" if n % 3 == 0 else f"text {n}") for n in range(603)]
    )
    assigned_df = assign_shards(docs_df, F.array("text"), 6)
    assert_balanced_and_contiguous(assigned_df, 6)
    assert (
        max(
            Counter(
                collect_sorted_tuples(assigned_df.where("row.text = 'same'"), "shard")
            ).values()
        )
        >= 100
    )


def test_hot_key_does_not_split_duplicate_pairs(spark):
    texts = ["same"] * 2000 + [f"pair {n // 2}" for n in range(500)]
    texts += [f"text {n}" for n in range(3500)]
    assigned_df = assign_shards(
        make_documents_df(spark, list(enumerate(texts))), F.array("text"), 40
    )
    assert_balanced_and_contiguous(assigned_df, 40)
    pairs = set(
        collect_sorted_tuples(
            assigned_df.where("row.text LIKE 'pair%'"), "row.text", "shard"
        )
    )
    assert len(pairs) == 250


def test_swaps_reduce_edge_cut_when_every_document_is_linked(spark):
    rng = random.Random(1)
    keys_by_doc = defaultdict(list)
    edges = [
        (n, n // 12 * 12 + rng.randrange(12)) for n in range(480) for _ in range(3)
    ]
    for edge_id, endpoints in enumerate(edges):
        for doc_id in endpoints:
            keys_by_doc[doc_id].append(edge_id)
    docs_df = create_df(spark, "doc_id long, links array<int>", keys_by_doc.items())
    assigned_df = assign_shards(docs_df, F.col("links"), 4)
    assert_balanced_and_contiguous(assigned_df, 4)
    shard_by_doc = dict(collect_sorted_tuples(assigned_df, "row.doc_id", "shard"))
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.25 * len(edges)


def test_move_proposals_match_neighbour_counts(spark):
    rng = random.Random(2)
    pairs = [rng.sample(range(40), 2) for _ in range(120)]
    edges = pairs + [pair[::-1] for pair in pairs]
    shard_by_node = {node: rng.randrange(3) for node, _ in edges}
    proposals = sharding._propose_moves(
        create_df(spark, "node long, neighbour long", edges),
        create_df(spark, "node long, shard int", shard_by_node.items()),
    ).collect()
    assert {proposal.node: proposal.shard for proposal in proposals} == shard_by_node
    for proposal in proposals:
        counts = Counter(
            shard_by_node[neighbour]
            for node, neighbour in edges
            if node == proposal.node
        )
        assert (
            counts[proposal.wanted]
            == max(counts.values())
            == counts[proposal.shard] + proposal.gain
        )
        assert proposal.cut == counts.total() - counts[proposal.shard]


def test_propagation_continues_while_edge_cut_decreases(spark, monkeypatch):
    def allow_one_move_per_round(demand, capacity):
        return dict.fromkeys(sorted(demand)[:1], 1)

    monkeypatch.setattr(sharding, "move_quotas", allow_one_move_per_round)
    edges_df = create_df(
        spark, "node long, neighbour long", [(n, n ^ 1) for n in range(28)]
    )
    shard_by_node = dict(
        collect_sorted_tuples(sharding._propagate_labels(edges_df, [28, 28])[0])
    )
    assert [shard_by_node[n] == shard_by_node[n + 1] for n in range(0, 28, 2)] == [
        True
    ] * 14


def test_assignment_of_duplicate_ids_and_keys_is_independent_of_partitioning(spark):
    rows = [(7, None, f"source {n}") for n in range(12)]
    first, second = (
        collect_sorted_tuples(
            assign_shards(docs_df, F.array("text"), 3), "row.source", "shard", "slot"
        )
        for docs_df in (
            make_documents_df(spark, rows, 1),
            make_documents_df(spark, rows[::-1], 5),
        )
    )
    assert first == second


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_handles_edge_cases_and_empty_input_with_more_shards_than_rows(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assigned_df = assign_shards(docs_df, F.array("text"), 40)
    assert_balanced_and_contiguous(assigned_df, 40)
    assert collect_sorted_tuples(assigned_df.select("row.*")) == collect_sorted_tuples(
        docs_df
    )


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda p: (p[0], p[1])), st.integers(1, 20)
    ),
    st.lists(st.integers(0, 15), min_size=4, max_size=4),
)
def test_quotas_use_free_capacity_without_exceeding_it(demand, capacity):
    quotas = move_quotas(demand, capacity)
    assert all(0 <= quotas[route] <= count for route, count in demand.items())
    for shard, free_slots in enumerate(capacity):
        inbound = [route for route in demand if route[1] == shard]
        n_swaps = sum(
            min(demand[route], demand.get(route[::-1], 0)) for route in inbound
        )
        assert sum(map(quotas.get, inbound)) == min(
            sum(map(demand.get, inbound)), n_swaps + free_slots
        )
