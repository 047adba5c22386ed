"""A HAT-trie for counting sequences of word ids, based on Askitis and Sinha (2007).

A node routes keys to its children by their first word. A child is either a hash container for a
range of words or a deeper node for a single word. A container that exceeds its limit *bursts*: its
range is split or, if it has only one word, that word becomes a node. As a result, frequent prefixes
are stored once, hash tables stay small, and sorting each container in turn sorts the whole trie.

Keys are the rows of a matrix of unsigned 64-bit ids and are inserted in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stagewarden.llm.arrays import GOLDEN_RATIO, run_offsets, mix64

KeyCounts = tuple[np.ndarray, np.ndarray]


def key_hashes(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for ids in keys.T:
        hashes = (hashes + ids) * GOLDEN_RATIO
    return mix64(hashes)


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort keys lexicographically. Presorted runs are only merged."""
    return np.argsort(
        keys.astype(">u8").view(f"S{8 * keys.shape[1]}").ravel(), kind="stable"
    )


class _HashContainer:
    """A hash table with linear probing, whose slots index into dense arrays of keys and counts."""

    def __init__(self, width: int, limit: int):
        self.keys = np.empty((0, width), np.uint64)
        self.counts = np.empty(0, np.int64)
        self._slots = np.full(1 << (2 * limit).bit_length(), -1, np.int32)

    def __len__(self) -> int:
        return len(self.keys)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count up to ``limit`` keys. Probing is vectorized; only one key claims each free slot."""
        num_existing = len(self)
        all_keys = np.concatenate([self.keys, keys])
        slots = key_hashes(keys).view(np.int64) & (len(self._slots) - 1)
        probing = np.arange(len(keys))
        while len(probing):
            free = probing[self._slots[slots[probing]] < 0]
            self._slots[slots[free]] = num_existing + free
            entries = self._slots[slots[probing]]
            collided = entries != num_existing + probing
            probing = probing[collided]
            entries = entries[collided]
            probing = probing[
                (all_keys.take(entries, 0) != keys.take(probing, 0)).any(axis=1)
            ]
            slots[probing] = (slots[probing] + 1) & (len(self._slots) - 1)
        inserted = np.flatnonzero(
            self._slots[slots] == num_existing + np.arange(len(keys))
        )
        self._slots[slots[inserted]] = num_existing + np.arange(len(inserted))
        self.keys = np.concatenate([self.keys, keys.take(inserted, 0)])
        self.counts = np.concatenate([self.counts, np.zeros(len(inserted), np.int64)])
        np.add.at(self.counts, self._slots[slots], counts)

    def in_order(self) -> Iterator[KeyCounts]:
        order = argsort_keys(self.keys)
        yield self.keys.take(order, 0), self.counts[order]


class HatTrie:
    """A trie node whose children each cover the word ids from their start to the next child's."""

    def __init__(self, width: int, limit: int = 15_000):
        self._width, self._limit = width, limit
        self._starts = np.zeros(1, np.uint64)
        self.children: list[_HashContainer | HatTrie] = [_HashContainer(width, limit)]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add each count to its key, in bounded batches, bursting containers that overflow."""
        while len(keys):
            child_indices = np.searchsorted(self._starts, keys[:, 0], side="right") - 1
            order = np.argsort(
                child_indices.astype(np.min_scalar_type(len(self.children))),
                kind="stable",
            )
            pending = []
            # Iterate in reverse so that a burst does not shift the indices of unvisited children.
            for rows in np.split(order, run_offsets(child_indices[order])[1:-1])[::-1]:
                index = child_indices[rows[0]]
                child = self.children[index]
                if isinstance(child, HatTrie):
                    child.add(keys[rows, 1:], counts[rows])
                    continue
                batch, overflow = np.split(rows, [self._limit])
                child.add(keys.take(batch, 0), counts[batch])
                pending.append(overflow)
                if len(child) > self._limit:
                    self._burst(index)
            remaining = np.concatenate([order[:0], *pending])
            keys = keys.take(remaining, 0)
            counts = counts[remaining]

    def _burst(self, index: int) -> None:
        """Split a container at its median word, which becomes a node if most keys start with it."""
        container = self.children[index]
        pivot = np.partition(container.keys[:, 0], len(container) // 2)[
            len(container) // 2
        ]
        is_node = 2 * np.count_nonzero(container.keys[:, 0] == pivot) > len(container)
        boundaries = np.array([0, 1] if is_node else [0], np.uint64) + pivot
        starts = np.union1d(self._starts, boundaries)
        self.children[index : index + 1] = [
            (
                HatTrie(self._width - 1, self._limit)
                if is_node and start == pivot
                else _HashContainer(self._width, self._limit)
            )
            for start in starts[index : index + 1 + len(starts) - len(self._starts)]
        ]
        self._starts = starts
        self.add(container.keys, container.counts)

    def in_order(self) -> Iterator[KeyCounts]:
        """Yield the keys and counts of each subtree, in globally sorted order."""
        for start, child in zip(self._starts, self.children):
            for keys, counts in child.in_order():
                if isinstance(child, HatTrie):
                    keys = np.column_stack([np.full(len(keys), start), keys])
                yield keys, counts

    def spill(self) -> KeyCounts:
        """Drain the trie into one sorted run, keeping its nodes to avoid repeating bursts."""
        keys, counts = map(np.concatenate, zip(*self.in_order()))
        self._empty()
        return keys, counts

    def _empty(self) -> None:
        for index, child in enumerate(self.children):
            if isinstance(child, HatTrie):
                child._empty()
            else:
                self.children[index] = _HashContainer(self._width, self._limit)
