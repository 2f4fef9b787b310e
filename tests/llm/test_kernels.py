"""Test the executor-side data structures against plain Python reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from botsieve.llm.kernels.hashing import PairTable, group_hashes, group_wide_hashes
from botsieve.llm.kernels.lattice import PieceTrie
from botsieve.llm.kernels.patricia import TrieNode
from botsieve.llm.kernels.signatures import PrefixScheme
from botsieve.llm.kernels.wavelet import WaveletMatrix
from botsieve.llm.kernels.words import WordCache, Words
from tests.llm.support import EDGE_CASE_TEXTS, split_words


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, ["ab", "cd", "", "ab"], [None], []])
def test_words_split_on_whitespace_and_text_boundaries(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.encoded().to_pylist() == [
        word.encode() for text in expected for word in text
    ]


def test_words_remain_distinct_on_hash_collision(monkeypatch):
    def constant_hash(data, starts, lengths):
        return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr("botsieve.llm.kernels.words.hash_spans", constant_hash)
    assert Words(pa.array(["a b a"])).encoded().to_pylist() == [b"a", b"b", b"a"]


@pytest.mark.parametrize("length", [1, 2, 5, 9, 500])
def test_window_hashes_match_iff_words_match(length):
    rng = random.Random(length)
    vocab = ["a", "a\x00", "x" * 70 + "1", "x" * 70 + "2"]
    texts = [rng.choices(vocab, k=count) for count in (0, 3, 200, 200)]
    _, hashes = Words(pa.array(map(" ".join, texts))).windows(length)
    windows = [
        tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    ]
    pairs = set(zip(windows, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(windows)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("largest", [50, 2**64 - 1])
def test_group_hashes_matches_numpy_unique(largest):
    hashes = (
        np.random.default_rng(0).integers(largest, size=500, dtype=np.uint64).repeat(2)
    )
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    assert [part.tolist() for part in group_hashes(hashes)] == [
        first_indices.tolist(),
        ranks.tolist(),
    ]


@pytest.mark.parametrize(
    "lower, firsts, ranks",
    [([1, 9, 1, 1], [1, 0], [1, 0, 1, 1]), ([2, 9, 1, 2], [1, 2, 0], [2, 0, 1, 2])],
)
def test_wide_hashes_are_grouped_by_both_halves(lower, firsts, ranks):
    halves = np.array([[2**63, 5, 2**63, 2**63], lower], np.uint64)
    assert [part.tolist() for part in group_wide_hashes(halves)] == [firsts, ranks]


def test_pair_table_returns_stored_value_or_default():
    entries = {
        (left, right): left * right for left in range(0, 90, 2) for right in range(90)
    }
    left, right = np.indices((90, 90))
    assert (
        PairTable(entries, -1).get(left, right) == np.where(left % 2, -1, left * right)
    ).all()


def test_full_cache_recomputes_uncached_words(monkeypatch):
    monkeypatch.setattr(WordCache, "_CAPACITY", 1)
    cache, computed = WordCache(), []

    def compute_lengths(words):
        computed.extend(words)
        return list(map(len, words))

    for _ in range(2):
        assert cache.map(pa.array([b"a", b"bb"]), compute_lengths) == [1, 2]
    assert computed == [b"a", b"bb", b"bb"]


def test_trie_terminals_are_stable_across_node_splits():
    rng, trie = random.Random(0), TrieNode()
    keys = [bytes(rng.choices(b"ab\x00", k=rng.randrange(9))) for _ in range(800)]
    terminals = [trie.terminal(key) for key in keys]
    assert terminals == [trie.terminal(key) for key in keys]
    assert len(set(terminals)) == len(set(keys))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (4, 12), (1, 3, 9)])
def test_similar_sets_share_signature_within_size_bounds(threshold, class_limits):
    rng, sets = random.Random(1), []
    universe = [rng.getrandbits(64) for _ in range(600)]
    for size in (1, 2, 3, 4, 7, 8, 15, 17, 30, 33, 60, 70):
        base = rng.sample(universe[:90], size)
        for _ in range(12):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            sets.append(
                {*subset, *rng.sample(universe, rng.randint(0, (size + 1) // 4))}
            )
    frequency = Counter(token for tokens in sets for token in tokens)

    def get_signatures(tokens):
        arrays = np.array(list(tokens), np.uint64), np.array(
            [frequency[t] for t in tokens]
        )
        return dict(sorted(PrefixScheme(threshold, class_limits).signatures(*arrays)))

    similar_pairs = [
        (len(left), left_sigs, len(right), right_sigs)
        for (left, left_sigs), (right, right_sigs) in combinations(
            zip(sets, map(get_signatures, sets)), 2
        )
        if len(left & right) >= threshold * len(left | right)
    ]
    assert similar_pairs
    for size, sigs, other_size, other_sigs in similar_pairs:
        shared = sigs.keys() & other_sigs.keys()
        assert any(
            sigs[key] >= other_size and other_sigs[key] >= size for key in shared
        )


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" ab"]
    probs = np.array([0.1, 0.2, 0.1, 0.15, 0.2, 0.05, 0.1, 0.1])

    def list_segmentations(suffix):
        if not suffix:
            return [[]]
        prefix_ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if suffix.startswith(piece)
        ]
        return [
            [n, *tail]
            for n in prefix_ids
            for tail in list_segmentations(suffix[len(pieces[n]) :])
        ]

    words = [b"a", b"abab", b"bbb", b"ababaaba"]
    counts = np.array([3, 1, 2, 5])
    marginals = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        paths = list_segmentations(b" " + word)
        marginals.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, count * probs[path].prod() / marginals[-1])
    [(_, lattice)] = PieceTrie(pieces).lattices(pa.array(words))
    assert lattice.log_marginals(np.log(probs)) == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(np.log(probs), counts) == pytest.approx(
        expected_counts
    )


def test_lattice_does_not_underflow_on_long_word():
    [(_, lattice)] = PieceTrie([b" ", b"a"]).lattices(pa.array([b"a" * 4_999]))
    assert lattice.log_marginals(np.log([0.5, 0.5])) == pytest.approx(
        [5_000 * math.log(0.5)]
    )


@pytest.mark.parametrize(
    "size, largest", [(1, 0), (512, 1), (70_001, 49_407), (1_500, 200_000)]
)
def test_wavelet_matrix_queries_match_source_array(size, largest):
    rng = np.random.default_rng(size)
    values = rng.integers(largest + 1, size=size) * (rng.random(size) < 0.4)
    original = WaveletMatrix.build(values)
    matrix = WaveletMatrix([plane.packed for plane in original.planes], size)
    assert (matrix.values() == values).all()
    assert (matrix.access(np.arange(0, size, 7)) == values[::7]).all()
    for value in (0, 1, int(values.max()), largest + 1, 2**40, -1):
        expected = np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == len(expected)
        assert [
            position for chunk in matrix.positions(value) for position in chunk
        ] == expected
