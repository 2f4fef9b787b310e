"""Encode batches of texts with a ``tokenizers`` file, without truncation or special tokens."""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from botsieve.llm.kernels.words import WordCache, Words

_END_OF_LATIN = 0x250
_CLOSING_MARKS = '.,;:!?)]}"#$%&*+-/=@^_~'


class TextEncoder:
    """General-purpose encoder that supports any tokenizer."""

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            np.array(self._ids(text.decode(errors="replace")), np.int32)
            for text in raw_texts
        ]


class WordEncoder(TextEncoder):
    """Faster encoder for tokenizers that drop whitespace and encode each word independently.

    Produces the same ids as ``TextEncoder``. Frequent words are cached. For rare words,
    normalization and pre-tokenization dominate the cost, so their output is precomputed for each
    Latin letter and words made of those letters are passed directly to the model.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__(tokenizer_path)
        self._memo = WordCache()

    def _prepared(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, list[str]]:
        """Return the fast-path regex and the character normalization table.

        The regex splits a space-terminated word into a stem and a suffix. Fast-path words are a
        stem of letters plus optional trailing punctuation. Other words match with an empty stem.
        """
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        char_map = ["".join(self._prepared(chr(code))) for code in range(_END_OF_LATIN)]
        letters = "".join(
            letter
            for letter, normalized in zip(
                map(chr, range(_END_OF_LATIN)), char_map, strict=True
            )
            if letter.isalpha() and self._prepared(f"a{letter}a") == [f"a{normalized}a"]
        )
        punctuation = "".join(
            char for char in _CLOSING_MARKS if self._prepared(f"a{char}") == ["a", char]
        )
        stem_pattern = f"[{letters}]++(?=[{re.escape(punctuation)}]*+ )"
        if (
            not letters
            or not punctuation
            or any(set(token) <= {*letters, *punctuation} for token in added_tokens)
        ):
            # Disable the fast path, since an added token could occur inside a matching word.
            stem_pattern = "(?!)"
        char_map[ord(" ")] = " "
        return re.compile(f"({stem_pattern}|)([^ ]*+) "), char_map

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        (pattern, char_map), tokenize = (
            self._plain_words,
            self._tokenizer.model.tokenize,
        )
        parts = pattern.split(b" ".join([*words, b""]).decode(errors="replace"))
        stems = " ".join(parts[1::3]).translate(char_map).split(" ")
        suffixes = parts[2::3]
        suffix_ids = {
            suffix: array("i", self._ids(suffix)).tobytes() for suffix in set(suffixes)
        }
        return [
            array("i", [token.id for token in tokenize(stem)]).tobytes()
            + suffix_ids[suffix]
            for stem, suffix in zip(stems, suffixes, strict=True)
        ]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words(texts)
        ids, offsets = self._memo.token_ids(
            words.encoded(), words.offsets, self._encode_words
        )
        return [ids[start:end] for start, end in pairwise(offsets)]
