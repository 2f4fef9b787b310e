"""Vectorized word splitting and hashing for text batches, without per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from botsieve.llm.kernels.hashing import combine_hashes, group_hashes, hash_spans
from botsieve.llm.kernels.ragged import (
    lengths_to_offsets,
    pack_bytes,
    offsets_to_row_indices,
    unpack_bytes,
)

WHITESPACE = b" \t\n\x0b\x0c\r"


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def dictionary_encode(data: np.ndarray, offsets: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode byte strings by hash, falling back to Arrow's encoder on a collision."""
    strings = pack_bytes(data, offsets)
    first_indices, group_ids = group_hashes(
        hash_spans(data, offsets[:-1], np.diff(offsets))
    )
    dictionary = strings.take(first_indices)
    if dictionary.take(group_ids).equals(strings):
        return pa.DictionaryArray.from_arrays(group_ids, dictionary, safe=False)
    return strings.dictionary_encode()


class Words:
    """The whitespace-delimited words of a batch of texts, flattened into one sequence.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices
    ``offsets[t]:offsets[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        self.data, self.byte_offsets = unpack_bytes(
            pc.ascii_lower(texts) if lower else texts
        )
        is_word_byte = ~is_whitespace(self.data)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        self.ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def windows(self, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``length``-word n-gram within a text."""
        hashes = combine_hashes(self.hashes, np.uint64(seed)) if seed else self.hashes
        span = 1
        while span < length:
            step = min(span, length - span)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            span = span + step
        ngram_starts = np.flatnonzero(
            self.text_of[: len(hashes)] == self.text_of[length - 1 :]
        )
        return ngram_starts, hashes.take(ngram_starts)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words using exact byte equality."""
        word_bytes = np.frombuffer(
            self.data.tobytes().translate(None, WHITESPACE), np.uint8
        )
        return dictionary_encode(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        )


class WordCache:
    """Bounded per-worker cache of results for short words.

    Entries are never evicted, since frequent words tend to appear before the cache fills up.
    """

    _CAPACITY = 500_000
    _LONGEST_WORD = 32

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def map(self, words: pa.Array, compute: Callable[[list[bytes]], list]) -> list:
        """Return a result for each of the distinct ``words``, calling ``compute`` on misses."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        if misses:
            for index, result in zip(
                misses, compute([words[i] for i in misses]), strict=True
            ):
                results[index] = result
            cacheable = (i for i in misses if len(words[i]) <= self._LONGEST_WORD)
            free_slots = self._CAPACITY - len(self._known)
            self._known.update(
                (words[i], results[i]) for i in islice(cacheable, free_slots)
            )
        return results

    def token_ids(
        self,
        words: pa.DictionaryArray,
        offsets: np.ndarray,
        encode: Callable[[list[bytes]], list[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. ``encode`` must pack each word's IDs as int32."""
        packed = pa.array(self.map(words.dictionary, encode), pa.large_binary())
        data, word_offsets = unpack_bytes(packed.take(words.indices))
        return data.view(np.int32), word_offsets[offsets] // 4
