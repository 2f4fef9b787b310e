"""Vectorised 64-bit hashing, and a hash table keyed by pairs of integers."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64
_EMPTY_SLOT = np.uint64(2**64 - 1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = left * _GOLDEN_RATIO
    mixed += right
    return _mix_bits(mixed)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, vectorised across spans in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_windows[positions] & _LOW_BYTES.take(remaining, mode="clip")

    hashes = combine_hashes(lengths.astype(np.uint64), read_chunks(starts, lengths))
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[active] - offset
        hashes[active] = combine_hashes(
            hashes[active], read_chunks(starts[active] + offset, remaining)
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, sorted by hash, and each input's dense rank.

    Indices are packed into the low bits because NumPy's ``sort`` is much faster than ``argsort``.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = is_first.cumsum(dtype=np.int32) - 1
    return order.compress(is_first), ranks


def group_wide_hashes(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``group_hashes``, for 128-bit hashes given as two rows: upper and lower 64 bits."""
    upper, lower = halves
    first_indices, ranks = group_hashes(upper)
    if (lower.take(first_indices).take(ranks) != lower).any():
        _, first_indices, ranks = np.unique(
            halves, return_index=True, return_inverse=True, axis=1
        )
    return first_indices, ranks.ravel()


class PairTable:
    """Open-addressing hash table keyed by non-negative int32 pairs, with vectorised lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int) -> None:
        self._bits = (3 * len(entries) + 2).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._values = np.full(1 << self._bits, default, np.int32)
        keys, slots = self._home(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        values = np.fromiter(entries.values(), np.int32)
        while keys.size:
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel().view(np.uint64)
        return keys, (keys * _GOLDEN_RATIO >> (64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._home(left, right)
        slot_keys = self._keys.take(slots)
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while probing.size:
            slots[probing] = self._next(slots[probing])
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return self._values.take(slots).reshape(left.shape)
