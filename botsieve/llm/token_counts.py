"""Count greedy longest-match subword tokens in linear time, without materializing them.

See Song et al., "Fast WordPiece Tokenization" (EMNLP 2021).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.kernels.ragged import row_sums
from botsieve.llm.kernels.words import WordCache, Words
from botsieve.llm.runtime import make_model_udf
from botsieve.llm.vocabularies import WORD_START

_COUNTS = ("n_words", "n_tokens", "n_unknown_words")
_ROOT, _DEAD = 0, -1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links, for longest-match tokenization without backtracking.

    When a node has no edge for the next byte, greedy matching would pop pieces from the start of
    its prefix until the remaining suffix is in the trie. Each node stores a failure link to that
    suffix and the number of pieces popped.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = set(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        node_ids = {b"": _ROOT}
        self._edges: dict[int, int] = {}
        self._failures, self._pops = [_DEAD], [0]
        self._memo = WordCache()
        for prefix in sorted(prefixes, key=len):
            parent, byte = node_ids[prefix[:-1]], prefix[-1]
            failure_link, n_pops = (
                (_ROOT, 1) if prefix in pieces else self._recover(parent, byte)
            )
            node_ids[prefix] = self._edges[parent << 8 | byte] = len(node_ids)
            self._failures.append(failure_link)
            self._pops.append(n_pops)

    def _recover(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and the pop count."""
        n_pops = 0
        while self._failures[node] != _DEAD:
            n_pops += self._pops[node]
            node = self._failures[node]
            if child := self._edges.get(node << 8 | byte):
                return child, n_pops
        return _DEAD, 0

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        node = _ROOT
        n_pieces = 0
        get_child = self._edges.get
        for byte in WORD_START + word:
            if child := get_child(node << 8 | byte):
                node = child
            else:
                node, n_pops = self._recover(node, byte)
                if node == _DEAD:
                    return 0
                n_pieces += n_pops
        while node > _ROOT:
            node, n_pieces = self._failures[node], n_pieces + self._pops[node]
        return n_pieces if node == _ROOT else 0

    def count_texts(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        encoded = words.encoded()
        piece_counts = self._memo.map(
            encoded.dictionary, lambda misses: list(map(self.count, misses))
        )
        tokens_per_word = np.array(piece_counts, np.int64).take(
            encoded.indices.to_numpy()
        )
        n_unknown = row_sums(tokens_per_word == 0, words.offsets)
        columns = [
            words.counts,
            row_sums(tokens_per_word, words.offsets) + n_unknown,
            n_unknown,
        ]
        return pa.StructArray.from_arrays(columns, _COUNTS)


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` for each row's full ``text``.

    Word-initial pieces must start with a space, as returned by ``read_pieces``. A word that can't
    be tokenized counts as one unknown token, and there is no maximum word length. Null and empty
    texts have zero counts. Rows are counted independently, without a shuffle, and existing columns
    with the output names are replaced.
    """
    count_udf = make_model_udf(
        docs.sparkSession,
        LongestMatchAutomaton(pieces),
        LongestMatchAutomaton.count_texts,
        ", ".join(f"{name} bigint" for name in _COUNTS),
    )
    counts = count_udf(F.col("text").cast("string"))
    return docs.withColumns({name: counts[name] for name in _COUNTS})
