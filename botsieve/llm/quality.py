"""Score document quality by the n-gram likelihood ratio between trusted text and the raw corpus.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
A single threshold replaces the resampling step, which makes filtering deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.kernels.hashing import combine_hashes, group_hashes
from botsieve.llm.kernels.ragged import row_sums
from botsieve.llm.kernels.words import Words
from botsieve.llm.runtime import make_model_udf, prepare_workers

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_COPY_WINDOW = 5
_COPY_HASHES = 4
_CELLS_PER_HASH = 2**15
_OVERLOAD_FACTOR = 8
# Weights quantized to this step sum exactly in any order, so partitioning can't affect the model.
_WEIGHT_STEP = 2**-12
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "log_ratio": "double",
}


def _hash_features(words: Words, n_buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hash bucket indices and per-text offsets for unigrams and for bigrams."""
    return [
        ((hashes % n_buckets).view(np.int64), np.searchsorted(starts, words.offsets))
        for starts, hashes in (words.windows(1), words.windows(2))
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, hashes = words.windows(_REPEAT_WINDOW)
    _, group_ids = group_hashes(
        combine_hashes(hashes, words.text_of[starts].astype(np.uint64))
    )
    repeated_starts = starts[np.bincount(group_ids).take(group_ids) > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return row_sums(is_repeated, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_minhash_cells(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of texts with a shingle, and their sketch cells (one row per MinHash).

    Exact duplicates collide in every cell; near duplicates almost always collide in at least one.
    """
    shingle_starts, hashes = words.windows(_COPY_WINDOW)
    text_indices = np.flatnonzero(words.counts >= _COPY_WINDOW)
    offsets = np.searchsorted(shingle_starts, words.offsets[text_indices])
    cells = np.empty((_COPY_HASHES, len(text_indices)), np.int64)
    for hash_index in range(_COPY_HASHES):
        minhashes = np.minimum.reduceat(
            combine_hashes(hashes, np.uint64(hash_index)), offsets
        )
        cells[hash_index] = minhashes % _CELLS_PER_HASH + hash_index * _CELLS_PER_HASH
    return text_indices, cells


def _compute_cell_weights(docs: DataFrame) -> np.ndarray:
    """Return each cell's per-text weight, which is 1 unless its load is far above the mean.

    Texts in an overloaded cell are downweighted so their total weight matches the load limit.
    """
    n_cells = _COPY_HASHES * _CELLS_PER_HASH

    def count_cells(batches):
        loads = np.zeros(n_cells, np.int64)
        for batch in batches:
            loads += np.bincount(
                _compute_minhash_cells(Words(batch["text"]))[1].ravel(),
                minlength=n_cells,
            )
        nonzero = np.flatnonzero(loads)
        yield pa.record_batch({"cell": nonzero, "load": loads[nonzero]})

    counts = (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(count_cells, "cell bigint, load bigint")
        .groupBy("cell")
        .sum("load")
        .toArrow()
    )
    cells, loads = (column.to_numpy() for column in counts.columns)
    load_limit = _OVERLOAD_FACTOR * (1 + loads.sum() / n_cells)
    weights = np.ones(n_cells)
    weights[cells] = (
        np.ceil(np.minimum(load_limit / loads, 1) / _WEIGHT_STEP) * _WEIGHT_STEP
    )
    return weights


def _compute_text_weights(words: Words, cell_weights: np.ndarray) -> np.ndarray:
    text_indices, cells = _compute_minhash_cells(words)
    weights = np.ones(len(words.counts))
    weights[text_indices] = cell_weights.take(cells).min(axis=0)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Log ratios, ln(trusted probability / raw probability), for hashed unigrams and bigrams.

    A text passes if the mean log ratio of its unigrams and bigrams is at least ``threshold``.
    """

    log_ratios: np.ndarray
    threshold: float

    def measure(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        features = _hash_features(words, len(self.log_ratios))
        total = sum(
            row_sums(self.log_ratios.take(buckets), offsets)
            for buckets, offsets in features
        )
        utf8_continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
        word_bytes = row_sums(words.ends - words.starts, words.offsets)
        columns = [
            words.counts,
            word_bytes
            - np.diff(np.searchsorted(utf8_continuations, words.byte_offsets)),
            np.array(
                [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw],
                np.int64,
            ),
            np.fromiter(map(_count_duplicate_lines, raw), np.int64),
            _count_repeated_words(words),
            total / np.maximum(2 * words.counts - 1, 1),
        ]
        return pa.StructArray.from_arrays(columns, list(_METRIC_TYPES))


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    tolerance: float = 0.1,
    n_buckets: int = 2**16,
    max_trusted: int = 500_000,
    prior_per_bucket: float = 4.0,
) -> QualityModel:
    """Fit a model from the n-gram counts of all documents and of those with a trusted ``doc_id``.

    At most ``max_trusted`` IDs are sampled by hash to bound the broadcast size. The trusted
    distribution is smoothed with an average of ``prior_per_bucket`` pseudocounts per bucket,
    distributed like the raw corpus. A small trusted set therefore barely moves the log ratios, and
    an empty one leaves them at 0. Duplicate, null and unknown IDs are ignored.

    Duplicate documents are counted separately. However, thousands of copies would make their
    n-grams look untrusted regardless of quality, so a first pass detects large clusters of exact or
    near duplicates with a fixed-size sketch and downweights them in both distributions.

    Typical corpus text scores near 0, and the threshold is ``tolerance`` below that. A small
    trusted sample overfits, so the threshold is lowered further if the mean leave-one-out score of
    the trusted n-grams is negative.
    """

    def count_features(batches):
        raw, trusted = np.zeros((2, n_buckets))
        for batch in batches:
            words = Words(batch["text"])
            text_weights = _compute_text_weights(words, cell_weights.value)
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
            for bucket_ids, offsets in _hash_features(words, n_buckets):
                weights = np.repeat(text_weights, np.diff(offsets))
                trusted_mask = np.repeat(is_trusted, np.diff(offsets))
                raw += np.bincount(bucket_ids, weights, n_buckets)
                trusted += np.bincount(
                    bucket_ids[trusted_mask], weights[trusted_mask], n_buckets
                )
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "trusted": trusted[nonzero]}
        )

    prepare_workers(docs.sparkSession)
    cell_weights = docs.sparkSession.sparkContext.broadcast(_compute_cell_weights(docs))
    trusted_sample = (
        trusted_ids.select("doc_id", F.lit(True).alias("listed"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    counts = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(trusted_sample), "doc_id", "left")
        .selectExpr("text", "listed IS NOT NULL AS is_trusted")
        .mapInArrow(count_features, "bucket bigint, raw double, trusted double")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    buckets, raw, trusted = (
        column.to_numpy() for column in counts.sort_by("bucket").columns
    )
    prior = prior_per_bucket * n_buckets

    def compute_log_ratios(trusted_counts: np.ndarray) -> np.ndarray:
        return np.log(
            (trusted_counts * (raw.sum() / raw) + prior) / (trusted.sum() + prior)
        )

    log_ratios = np.zeros(n_buckets)
    log_ratios[buckets] = compute_log_ratios(trusted)
    loo_score = (
        compute_log_ratios(np.maximum(trusted - 1, 0)) @ trusted / max(trusted.sum(), 1)
    )
    return QualityModel(log_ratios, min(float(loo_score), 0.0) - tolerance)


def _compute_verdict_columns(docs: DataFrame, model: QualityModel) -> dict:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics_udf = make_model_udf(docs.sparkSession, model, QualityModel.measure, schema)
    metrics = metrics_udf(F.col("text").cast("string"))
    base_failed = (metrics["n_words"] < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    passed = ~base_failed & (metrics["log_ratio"] >= model.threshold)
    return {name: metrics[name] for name in _METRIC_TYPES} | {
        "base_failed": base_failed,
        "kept": passed,
    }


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace these quality metric and flag columns, computed over the full ``text``.

    - ``n_words`` and ``word_chars``: number of words and total code points in those words.
    - ``n_symbols``: number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by trigrams repeated within the text.
    - ``log_ratio``: mean log ratio over unigrams and bigrams, or 0 if there are no words.
    - ``base_failed``: fewer than 50 words (including null text), or more than half are repeated.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at or above the model's threshold.

    Rows are evaluated independently, without a shuffle.
    """
    return docs.withColumns(_compute_verdict_columns(docs, model))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving the input schema."""
    return docs.filter(_compute_verdict_columns(docs, model)["kept"])
