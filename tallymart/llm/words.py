"""Vectorised tokenization, word hashing and minimiser selection over a chunk of texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
Words are compared exactly, without normalisation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymart.llm.tasks import to_utf8_buffer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(_FIRST) + second)


def random_bits(seed: int, *shape: int) -> np.ndarray:
    """Generate random 64-bit integers that are reproducible across machines and numpy versions."""
    counter = np.arange(np.prod(shape), dtype=np.uint64)
    return mix64(mix64(np.full(1, seed, np.uint64)) + counter).reshape(shape)


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate ranges, returning each element's range index and value."""
    lengths = np.maximum(lengths, 0)
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return range_idx, np.arange(len(range_idx)) + shifts[range_idx]


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes, using O(log size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def find_minimisers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``size`` hashes, leftmost on ties."""
    position_mask = np.uint64(2**32 - 1)
    packed_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        width = width + step
    return (packed_keys & position_mask).astype(np.int64)


def find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows with equal ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - 1


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` begin at ``firsts[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fillers: int = 0) -> TokenizedTexts:
        """Tokenize ``texts``, padding each with ``fillers`` tokens that cannot occur in UTF-8."""
        data, offsets = to_utf8_buffer(texts, b" \xff" * fillers + b" " * 8)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_bounds[::2].copy()
        ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(starts, offsets)
        return cls(data, starts, ends, text_bounds[:-1], np.diff(text_bounds) - fillers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(self._load(self.starts, lengths)) + lengths.astype(np.uint64)
        )
        word_idx, block_idx = expand_ranges(1, (lengths - 1) // 8)
        tail_blocks = self._load(
            self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
        )
        np.add.at(
            hashes,
            word_idx,
            combine_hashes(block_idx.astype(np.uint64), mix64(tail_blocks)),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        return expand_ranges(self.firsts, self.counts - size + 1)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join the words of each ``[start, end)`` range with spaces. Ranges must be non-empty."""
        keep_mask = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        buffer = self.data.copy()
        keep_mask[self.ends], buffer[self.ends] = True, 0x20
        joined = buffer[keep_mask].tobytes()
        offsets = np.append(0, np.cumsum(self.ends - self.starts + 1))
        return [
            joined[a : b - 1]
            for a, b in zip(offsets[starts].tolist(), offsets[ends].tolist())
        ]

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )
