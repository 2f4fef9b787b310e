"""Log-space forward-backward algorithm over all segmentations of words into vocabulary pieces.

See Kudo, "Subword Regularization" (ACL 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from botsieve.llm.kernels.hashing import PairTable
from botsieve.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_bytes,
)
from botsieve.llm.vocabularies import WORD_START

_BYTES_PER_LATTICE = 1 << 16
_END_SENTINEL = 256


class PieceTrie:
    """Trie of vocabulary pieces. These must include every byte so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        edges: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault((node, byte), len(edges) + 1)
            terminal_nodes.append(node)
        self._children = PairTable(edges, -1)
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(starts, ends, piece_ids)`` for all matches, in order of piece length."""
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int32)
        for length in count(1):
            nodes = self._children.get(nodes, symbols[length - 1 :].take(starts))
            active = np.flatnonzero(nodes >= 0)
            if not active.size:
                return
            starts = starts.take(active)
            nodes = nodes.take(active)
            piece_ids = self._piece_at.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            yield starts.take(matched), starts.take(matched) + length, piece_ids.take(
                matched
            )

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield consecutive slices of the words, each with its bounded-size lattice."""
        data, offsets = unpack_bytes(words)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _BYTES_PER_LATTICE, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(words)]):
            bounds = offsets[start : end + 1]
            yield slice(start, end), Lattice(
                self, data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )


class Lattice:
    """Segmentation lattice with one state per byte boundary and one arc per matching piece.

    The forward and backward passes are vectorised across words, one byte offset at a time.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> None:
        state_offsets = lengths_to_offsets(np.diff(offsets) + 2)
        self._first_states = state_offsets[:-1]
        self._last_states = state_offsets[1:] - 1
        self._word_of = offsets_to_row_indices(state_offsets)
        symbols = np.full(state_offsets[-1], _END_SENTINEL, np.int16)
        symbols[self._first_states] = ord(WORD_START)
        symbols[np.arange(len(data)) + 2 * offsets_to_row_indices(offsets) + 1] = data
        starts, ends, piece_ids = map(
            np.concatenate, zip(*trie.matches(symbols), strict=True)
        )
        depths = (np.arange(len(symbols)) - self._first_states[self._word_of]).take(
            starts
        )
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._steps = lengths_to_offsets(np.bincount(depths))

    def _sweep(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Compute the log total weight of all paths to (forward) or from (backward) each state."""
        log_sums = np.full(len(self._word_of), -np.inf)
        log_sums[self._first_states if forward else self._last_states] = 0
        sources, targets = (
            (self._starts, self._ends) if forward else (self._ends, self._starts)
        )
        depths = range(len(self._steps) - 1)
        for depth in depths if forward else reversed(depths):
            arcs = slice(self._steps[depth], self._steps[depth + 1])
            np.logaddexp.at(
                log_sums, targets[arcs], log_sums.take(sources[arcs]) + weights[arcs]
            )
        return log_sums

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        return self._sweep(log_probs.take(self._pieces), forward=True)[
            self._last_states
        ]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by ``word_counts``."""
        weights = log_probs.take(self._pieces)
        alpha = self._sweep(weights, forward=True)
        beta = self._sweep(weights, forward=False)
        log_scales = (np.log(word_counts) - alpha[self._last_states]).take(
            self._word_of
        )
        arc_counts = np.exp(
            (alpha + log_scales).take(self._starts) + weights + beta.take(self._ends)
        )
        return np.bincount(self._pieces, arc_counts, len(log_probs))
