"""Tokenizes a batch of texts and hashes the words, without creating a Python object per word.

Hashes are 64-bit and deterministic across machines. Operators treat equal hashes as equal words;
the collision rate is about one pair in 10^19, except for adversarial input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stagewarden.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
)

ALPHANUMERIC = (ascii_letters + digits).encode()

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 lead byte and sequence length for Latin-1 symbols, general punctuation and symbols, and emoji.
_WIDE_SEPARATORS = ((0xC2, 2), (0xE2, 3), (0xF0, 4))


class TextBatch:
    """A UTF-8 buffer of newline-terminated texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        size = int(self.bounds[-1])
        self.raw = bytes(terminated.buffers()[2] or b"")[:size] + bytes(8)
        self.data = np.frombuffer(self.raw, np.uint8, size)
        # Sliding view of the eight bytes at each offset, as a little-endian uint64.
        self.octets = np.ndarray(size + 1, "<u8", self.raw, strides=(1,))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.raw.translate(lookup_table), bool, len(self.data))

    def starts_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def in_word(self) -> np.ndarray:
        return (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )

    def runs(self, mask: np.ndarray) -> Spans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, edges[0::2].copy(), edges[1::2])

    def words(self) -> Spans:
        """Return the spans delimited by ASCII whitespace."""
        return self.runs(self.in_word())

    def terms(self) -> Spans:
        """Return the spans of letters and digits, that is, words without punctuation."""
        mask = self.among(ALPHANUMERIC) | (self.data >= 0x80)
        for lead_byte, length in _WIDE_SEPARATORS:
            separators = np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(
                length
            )
            mask[np.minimum(separators, len(mask) - 1)] = False
        return self.runs(mask)

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        return self.runs(self.data != ord("\n"))


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a batch."""

    batch: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Per-text offsets: the spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.batch.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        blocks = self.batch.octets
        lengths = self.ends - self.starts
        totals = blocks[self.starts] & _LOW_BYTES.take(lengths, mode="clip")
        totals += lengths.view(np.uint64) * GOLDEN_RATIO
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = blocks[self.starts[span_indices] + offsets] & _LOW_BYTES.take(
            lengths[span_indices] - offsets, mode="clip"
        )
        tail_blocks = mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_RATIO)
        totals[long_spans] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(totals)


def compute_ngram_hashes(words: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and whether it fits within its text."""
    text_indices = offsets_to_row_indices(words.bounds)
    positions = np.arange(len(text_indices))
    padded_positions = positions + text_indices * (n - 1)
    padded = np.zeros(len(text_indices) + len(words.bounds) * (n - 1), np.uint64)
    padded[padded_positions] = words.hashes
    windows = padded[: len(padded) - (n - 1)].copy()
    for shift in range(1, n):
        windows *= GOLDEN_RATIO
        windows += padded[shift : shift + len(windows)]
    return (
        mix64(windows[padded_positions]),
        positions + n <= words.bounds[1:][text_indices],
    )


def min_hash_per_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum hash of each text, or 0 if it has none."""
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros(len(offsets) - 1, np.uint64)
    min_hashes[non_empty] = np.minimum.reduceat(hashes, offsets[non_empty])
    return min_hashes


def count_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hash prefixes (top ``bits``), their counts, and per-text offsets."""
    base_keys = np.arange(len(offsets)) << bits
    keys = np.repeat(base_keys[:-1], np.diff(offsets)) | (hashes >> (64 - bits)).view(
        np.int64
    )
    keys.sort()
    runs = run_offsets(keys)
    unique_keys = keys[runs[:-1]]
    return (
        unique_keys & ((1 << bits) - 1),
        np.diff(runs),
        np.searchsorted(unique_keys, base_keys),
    )


def most_frequent_hash_per_text(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> np.ndarray:
    """Return each text's most frequent hash prefix (top ``bits``), or 0 if it has none.

    Ties go to the smallest value.
    """
    values, counts, offsets = count_hashes_per_text(hashes, offsets, bits)
    sort_keys = (-counts << bits | values).view(np.uint64)
    return min_hash_per_text(sort_keys, offsets) & ((1 << bits) - 1)
