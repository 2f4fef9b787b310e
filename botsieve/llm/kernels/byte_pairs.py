"""Byte-level BPE, vectorised over all pieces of a batch using padded matrices."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import regex

from botsieve.llm.kernels.hashing import PairTable
from botsieve.llm.kernels.ragged import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from botsieve.llm.kernels.words import WordCache, dictionary_encode, is_whitespace

# Pre-tokenization pattern for GPT-2-style rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECES = regex.compile(SPLIT_PATTERN)
_WIDTHS = (0, 4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_CELLS_PER_MATRIX = 1 << 17
_NONE = 2**31 - 1


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts where whitespace follows non-whitespace, a boundary no pattern match crosses.

    The byte-level check only recognises non-whitespace in ASCII and U+00C0 to U+07FF. After any
    other character, splitting is left to ``SPLIT_PATTERN``.
    """
    data, offsets = unpack_bytes(texts)
    is_space = is_whitespace(data)
    ends_non_space = ~is_space & (data < 0x80)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & ~is_space[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & is_space[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode(data, boundaries), np.searchsorted(boundaries, offsets)


class BytePairCodec:
    """BPE encoder and decoder. The rank table must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._merges = PairTable(merges, _NONE)
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pack_lists(
            *self._memo.token_ids(*_split_into_chunks(texts), self._encode_chunks)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_lists(token_ids)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        data, token_offsets = unpack_bytes(tokens)
        return pack_bytes(data, token_offsets[offsets])

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        pieces = [
            piece.encode("utf-8", "surrogateescape")
            for chunk in chunks
            for piece in _PIECES.findall(chunk.decode("utf-8", "surrogateescape"))
        ]
        slots = self._merge_pieces(pieces)
        used = np.flatnonzero(slots != _NONE)
        offsets = np.searchsorted(
            used, lengths_to_offsets(np.fromiter(map(len, chunks), np.int64))
        )
        return pack_bytes(slots[used], offsets).to_numpy(zero_copy_only=False).tolist()

    def _merge_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Return one slot per input byte: each piece's token ids, right-padded with ``_NONE``."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        slots = np.full(len(byte_ids), _NONE, np.int32)
        slots[starts] = np.fromiter(
            map(self._ranks.get, pieces, repeat(_NONE)), np.int32
        )
        needs_merge = slots[starts] == _NONE

        for prev_width, width in pairwise(_WIDTHS):
            bucket = np.flatnonzero(
                needs_merge & (lengths > prev_width) & (lengths <= width)
            )
            columns = np.arange(-1, width + 1)
            batch_size = _CELLS_PER_MATRIX // width
            for batch_start in range(0, len(bucket), batch_size):
                rows = bucket[batch_start : batch_start + batch_size]
                mask = (columns >= 0) & (columns < lengths[rows, None])
                positions = (starts[rows, None] + columns)[mask]
                matrix = np.full(mask.shape, _NONE, np.int32)
                matrix[mask] = byte_ids[positions]
                slots[positions] = self._merge_matrix(matrix)[mask]

        for row in np.flatnonzero(needs_merge & (lengths > _WIDTHS[-1])):
            ids = self._merge_long(pieces[row])
            slots[starts[row] : starts[row] + len(ids)] = ids
        return slots

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row's leftmost lowest-ranked pair until no merges remain.

        The first and last columns are padding. Each iteration drops one column and any finished
        rows, and looks up only the two new pairs per row.
        """
        result = np.full_like(ids, _NONE)
        ranks = self._merges.get(ids[:, :-1], ids[:, 1:])
        source_rows = np.arange(len(ids))
        while source_rows.size:
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            done = merged == _NONE
            if done.any():
                result[source_rows[done], : ids.shape[1]] = ids[done]
                active = np.flatnonzero(~done)
                source_rows = source_rows[active]
                merge_pos = merge_pos[active]
                merged = merged[active]
                ids = ids.take(active, axis=0)
                ranks = ranks.take(active, axis=0)
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._merges.get(
                ids[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._merges.get(merged, ids[rows, merge_pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge in the same order as ``_merge_matrix``, using a heap to avoid quadratic time."""
        size = len(piece)
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if start >= 0 and end <= size and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = end_of[start]
            if middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                push_candidate(start_of[start], end)
                push_candidate(start, end_of[end])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(end_of[:size])
            if end
        ]
