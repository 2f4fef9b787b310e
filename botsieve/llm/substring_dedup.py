"""Deduplicate substrings by searching for repeated word windows of doubling length.

A long window can only repeat if all shorter windows within it do. Each pass therefore counts
windows of one length and keeps only the candidate spans in which every window repeats. The next
pass counts windows twice as long within those spans, until the target length is reached or no
candidates remain. Only the first pass scans the whole corpus, using four bytes per window.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.exchange import (
    FingerprintCounts,
    WideFingerprintCounts,
    run_corpus_lookup,
)
from botsieve.llm.kernels.words import Words
from botsieve.llm.rows import select_keyed_rows, select_keyed_texts
from botsieve.llm.runtime import checkpoint_and_free_shuffles
from botsieve.operators.joins import join_lookup

# Shorter windows repeat by chance so often that counting them prunes few candidates.
_MIN_WINDOW_LENGTH = 8
_WORD_WITH_SPACING = re.compile(rb"\S+\s*")


def _get_window_lengths(window: int) -> list[int]:
    """Return window lengths that roughly double up to ``window``, e.g. 9, 18 and 35."""
    half = (window + 1) // 2
    return (
        [*_get_window_lengths(half), window] if half >= _MIN_WINDOW_LENGTH else [window]
    )


class _CandidateSpanLookup(FingerprintCounts):
    """Find spans of at least ``window`` words in which every window of ``length`` words repeats.

    Overcounting only leaves extra candidates for the next pass, so only the last must be exact.
    """

    result_schema = (
        "row_key string, doc_id bigint, first_word bigint, n_words bigint, text string"
    )

    def __init__(self, length: int, window: int) -> None:
        self._length, self._window = length, window

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        return words.windows(self._length)

    def fingerprints(self, block: pa.Table) -> np.ndarray:
        return self._windows(Words(block["text"]))[1]

    def finish(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        words = Words(block["text"])
        window_starts, fingerprints = self._windows(words)
        repeated_starts = window_starts[self.totals(fingerprints, lookup_results) > 1]
        # Offset by the row index so that consecutive runs can't cross text boundaries.
        positions = repeated_starts + words.text_of[repeated_starts]
        starts = repeated_starts[np.diff(positions, prepend=-2) != 1]
        ends = repeated_starts[np.diff(positions, append=-2) != 1] + self._length
        meets_min_length = ends - starts >= self._window
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        rows = words.text_of[starts]
        bounds = zip(words.starts[starts], words.ends[ends - 1], strict=True)
        texts = pa.array(
            [words.data[start:end].tobytes() for start, end in bounds], pa.binary()
        )
        return pa.table(
            {
                "row_key": block["row_key"].take(rows),
                "doc_id": block["doc_id"].take(rows),
                "first_word": block["first_word"].to_numpy()[rows]
                + starts
                - words.offsets[rows],
                "n_words": ends - starts,
                "text": texts.view(pa.string()),
            }
        )


class _RepeatedSpanLookup(_CandidateSpanLookup, WideFingerprintCounts):
    """Final pass, which counts 128-bit fingerprints to determine the spans to remove."""

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        window_starts, high_bits = words.windows(self._length)
        return window_starts, np.stack(
            [high_bits, words.windows(self._length, seed=1)[1]]
        )


def _compute_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs a word")
    candidates = select_keyed_texts(docs).withColumn(
        "first_word", F.lit(0).cast("long")
    )
    for length in _get_window_lengths(window)[:-1]:
        candidates = checkpoint_and_free_shuffles(
            run_corpus_lookup(candidates, _CandidateSpanLookup(length, window))
        )
        if candidates.isEmpty():
            return candidates.drop("text")
    return run_corpus_lookup(candidates, _RepeatedSpanLookup(window, window)).drop(
        "text"
    )


def find_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return one row for each maximal run of repeated windows.

    The columns are ``doc_id``, ``first_word`` (zero-based) and ``n_words``. Spans within a document
    may overlap. See ``remove_repeated_passages`` for the matching rules.
    """
    return _compute_spans(docs, window).drop("row_key")


def _remove_spans(
    text: bytes, spans: list[int], keep_layout: bool
) -> tuple[bytes, int, int]:
    """Return the text without the spans, the original word count and the removed word count.

    Each span packs its first word index into the high 32 bits and its length into the low 32 bits.
    """
    words = _WORD_WITH_SPACING.findall(text) if keep_layout and spans else text.split()
    kept_words = words
    if spans:
        keep_mask = np.ones(len(words), bool)
        for span in spans:
            start, length = divmod(span, 2**32)
            keep_mask[start : start + length] = False
        kept_words = list(compress(words, keep_mask.tolist()))
    if not keep_layout:
        text = b" ".join(kept_words)
    elif spans:
        text = text[: len(text) - len(text.lstrip())] + b"".join(kept_words)
    return text, len(words), len(words) - len(kept_words)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, keep_layout: bool = True
) -> DataFrame:
    """Remove duplicate passages, adding or replacing ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if it belongs to a sequence of ``window`` words that also occurs at another
    position, in the same text or another, regardless of text length. Words must match byte for
    byte; windows are compared by 128-bit fingerprints. Every occurrence is removed, so no
    tie-breaking is needed and duplicate rows all lose their words. Texts shorter than a window
    keep all their words, and a null text becomes empty.

    A removed word's trailing whitespace is removed too. If ``keep_layout`` is false, the remaining
    words are joined with single spaces instead.
    """

    def remove_spans_batch(texts, spans):
        rows = zip(texts.fill_null(b"").to_pylist(), spans.to_pylist(), strict=True)
        fields = {
            "kept_text": pa.binary(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
        }
        return pa.array(
            [_remove_spans(*row, keep_layout) for row in rows], pa.struct(fields)
        )

    spans_by_row = (
        _compute_spans(docs, window)
        .groupBy("row_key")
        .agg(F.expr("collect_set(shiftleft(first_word, 32) + n_words) AS spans"))
    )
    remove_udf = F.arrow_udf(
        remove_spans_batch, "kept_text binary, n_words bigint, n_removed bigint"
    )
    result = remove_udf(F.col("row.text").cast("binary"), "spans")
    updated_row = (
        F.col("row")
        .withField("kept_text", result["kept_text"].cast("string"))
        .withField("n_words", result["n_words"])
        .withField("n_removed", result["n_removed"])
    )
    joined_df = join_lookup(select_keyed_rows(docs), spans_by_row, ["row_key"], "left")
    return joined_df.select(updated_row.alias("row")).select("row.*")
