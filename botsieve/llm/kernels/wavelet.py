"""Wavelet matrix: an integer sequence stored as bit planes, supporting access, rank and select.

See Claude, Navarro and Ordóñez, "The Wavelet Matrix" (Information Systems, 2015). Plane 0 holds
each value's most significant bit. Each subsequent plane holds the next bit, after the values have
been stably partitioned by the previous bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from botsieve.llm.kernels.ragged import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_CHUNK = 1 << 15
_LOW_BITS = np.array([2**count - 1 for count in range(65)], np.uint64)


class BitPlane:
    """Packed bit vector with a rank directory of cumulative popcounts per 512-bit block."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed, self._size = packed, size

    @cached_property
    def zeros(self) -> int:
        return self._size - int(self._ones_before[-1])

    @cached_property
    def _blocks(self) -> np.ndarray:
        blocks = np.zeros((self._size // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        blocks.ravel().view(np.uint8)[: len(self.packed)] = np.frombuffer(
            self.packed, np.uint8
        )
        return blocks

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    def rank(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS.take(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), mode="clip"
        )
        ones_in_block = np.bitwise_count(self._blocks[blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[blocks] + ones_in_block
        return ones if bit else positions - ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[blocks] if bit else ~self._blocks[blocks]
        popcounts = np.bitwise_count(words).astype(np.int64)
        ranks = ranks - block_ranks[blocks]
        skipped = popcounts.cumsum(axis=1) <= ranks[:, None]
        word_index = skipped.sum(axis=1)
        ranks = ranks - (popcounts * skipped).sum(axis=1)
        word = words[np.arange(len(ranks)), word_index]
        bits = np.unpackbits(word.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_index = (bits.cumsum(axis=1, dtype=np.uint8) <= ranks[:, None]).sum(axis=1)
        return _BLOCK_BITS * blocks + 64 * word_index + bit_index

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the stable partition as cache-sized (chunk, indices in chunk, target) steps."""
        packed = np.frombuffer(self.packed, np.uint8)
        write_offsets = [0, self.zeros]
        for start in range(0, self._size, _CHUNK):
            size = min(_CHUNK, self._size - start)
            is_set = np.unpackbits(
                packed[start // 8 :], count=size, bitorder="little"
            ).view(bool)
            for bit, indices in enumerate(
                ((~is_set).nonzero()[0], is_set.nonzero()[0])
            ):
                target = slice(write_offsets[bit], write_offsets[bit] + len(indices))
                write_offsets[bit] = target.stop
                yield slice(start, start + size), indices, target


class WaveletMatrix:
    def __init__(self, planes: Iterable[bytes], size: int) -> None:
        self.planes = [BitPlane(packed, size) for packed in planes]
        self.size = size

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative values, with one plane per bit of the maximum."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        buffer = np.empty_like(values)
        for shift in reversed(range(max_value.bit_length())):
            bits = np.bitwise_and(values, 1 << shift, out=buffer).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            if shift:
                for chunk, indices, target in BitPlane(planes[-1], len(values)).moves():
                    values[chunk].take(indices, out=buffer[target], mode="clip")
                values, buffer = buffer, values
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions, starting from the last plane."""
        values, buffer = np.zeros(
            (2, self.size), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            values, buffer = buffer, values
            buffer[plane.zeros :] |= 1 << shift
            for chunk, indices, target in plane.moves():
                values[chunk][indices] = buffer[target]
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ones = plane.rank(1, positions)
            bits = plane.rank(1, positions + 1) - ones
            values = values << 1 | bits
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return values

    def _path(self, value: int) -> list[tuple[BitPlane, int]]:
        """Pair each plane with the corresponding bit of ``value``."""
        msb = len(self.planes) - 1
        return [
            (plane, value >> (msb - level) & 1)
            for level, plane in enumerate(self.planes)
        ]

    def _final_range(self, value: int) -> range:
        """Return the contiguous range that ``value`` occupies after the last partition."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.size])
        for plane, bit in self._path(value):
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return range(*bounds.tolist())

    def count(self, value: int) -> int:
        return len(self._final_range(value))

    def positions(self, value: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``value`` in ascending order, in bounded chunks."""
        match_range = self._final_range(value)
        for start in match_range[::_CHUNK]:
            positions = np.arange(start, min(start + _CHUNK, match_range.stop))
            for plane, bit in reversed(self._path(value)):
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions
