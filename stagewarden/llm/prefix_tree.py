"""A trie over sets with a global token order, for batched Jaccard similarity search.

Each set is an integer bitmask with the rarest tokens in the lowest bits. A trie edge can therefore
represent a whole sequence of tokens, and its overlap with a set takes a single popcount.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import and_, or_
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    number: int
    bits: int
    # Includes tokens unique to this set, which need no bit in the mask.
    size: int


@dataclass(slots=True)
class _Node:
    edge: int = 0
    # Pruning bounds over this subtree: minimum set number, minimum size, maximum remaining tokens.
    first: int = 0
    smallest: int = 0
    longest_rest: int = 0
    ending: list[OrderedSet] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


def lowest_bit(bits: int) -> int:
    return bits & -bits


def ordered_sets(
    ranks: np.ndarray, offsets: np.ndarray, sizes: Sequence[int]
) -> list[OrderedSet]:
    """Build numbered sets from ascending token ``ranks`` split at ``offsets``. Sets must be non-empty."""
    sets = []
    for (start, end), size in zip(pairwise(offsets), sizes):
        flags = np.zeros(ranks[end - 1] + 1, bool)
        flags[ranks[start:end]] = True
        bits = int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
        sets.append(OrderedSet(len(sets), bits, size))
    return sets


def _build_prefix_tree(sets: Sequence[OrderedSet]) -> _Node:
    root = _Node()
    stack = [(root, [(member.bits, member) for member in sets])]
    while stack:
        parent, entries = stack.pop()
        branches = defaultdict(list)
        for suffix, member in entries:
            branches[lowest_bit(suffix).bit_length()].append((suffix, member))
        parent.ending = [member for _, member in branches.pop(0, [])]
        for branch in branches.values():
            suffixes, members = zip(*branch)
            common_bits = reduce(and_, suffixes)
            edge = common_bits & (lowest_bit(reduce(or_, suffixes) ^ common_bits) - 1)
            suffixes = [suffix ^ edge for suffix in suffixes]
            child = _Node(
                edge,
                first=min(member.number for member in members),
                smallest=min(member.size for member in members),
                longest_rest=max(suffix.bit_count() for suffix in suffixes),
            )
            parent.children.append(child)
            stack.append((child, list(zip(suffixes, members))))
    return root


def similar_sets(
    indexed_sets: Sequence[OrderedSet], probes: Sequence[OrderedSet], percent: int
) -> Iterator[tuple[OrderedSet, OrderedSet]]:
    """Yield (indexed set, higher-numbered probe) pairs with Jaccard similarity of at least ``percent``.

    A probe's overlap with a path is computed once for all sets below it. A subtree is pruned for
    that probe as soon as the remaining tokens on either side cannot reach the overlap required by
    even the smallest set in the subtree.
    """
    stack = [(_build_prefix_tree(indexed_sets), [(probe, 0) for probe in probes])]
    while stack:
        node, incoming_probes = stack.pop()
        consumed_bits, active_probes = node.edge.bit_length(), []
        for probe, overlap in incoming_probes:
            if probe.number > node.first:
                overlap += (probe.bits & node.edge).bit_count()
                remaining = (probe.bits >> consumed_bits).bit_count()
                max_overlap = overlap + (
                    min(remaining, node.longest_rest) if consumed_bits else remaining
                )
                if (100 + percent) * max_overlap >= percent * (
                    probe.size + node.smallest
                ):
                    active_probes.append((probe, overlap))
        for member in node.ending:
            for probe, overlap in active_probes:
                meets_threshold = (100 + percent) * overlap >= percent * (
                    probe.size + member.size
                )
                if meets_threshold and probe.number > member.number:
                    yield member, probe
        if active_probes:
            stack += [(child, active_probes) for child in node.children]
