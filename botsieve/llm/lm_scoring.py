"""Score documents with a unigram subword model, marginalizing over all segmentations.

Pieces and their initial scores come from an existing vocabulary. Pieces never cross word
boundaries, so a document's lattice factors into word lattices and each distinct word in the corpus
is scored once. The word table grows with the corpus, so it is never collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.exchange import CorpusLookup, run_corpus_lookup
from botsieve.llm.kernels.hashing import hash_spans
from botsieve.llm.kernels.lattice import PieceTrie
from botsieve.llm.kernels.ragged import row_sums, unpack_bytes
from botsieve.llm.kernels.words import Words, dictionary_encode
from botsieve.llm.runtime import prepare_workers, checkpoint_and_free_shuffles


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model with natural-log probabilities for each trie piece, then end-of-text."""

    trie: PieceTrie
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> SubwordModel:
        """Build a model by normalizing vocabulary scores.

        Missing bytes and the end-of-text token get the minimum score. Unigram vocabulary scores
        are log probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        min_score = min(scores.values())
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        weights = np.array([*scores.values(), min_score], np.float64)
        if np.all(weights == weights.round()):
            weights = -np.log1p(np.unique(-weights, return_inverse=True)[1])
        return cls(PieceTrie(list(scores)), weights - np.logaddexp.reduce(weights))

    def log10_words(self, words: pa.Array) -> np.ndarray:
        scores = np.empty(len(words))
        for rows, lattice in self.trie.lattices(words):
            scores[rows] = lattice.log_marginals(self.log_probs)
        return scores / math.log(10)

    @property
    def log10_end(self) -> float:
        return self.log_probs[-1] / math.log(10)


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``word``. The empty word represents the end-of-text token."""

    def count_words(batches):
        for batch in batches:
            words = Words(batch["text"], lower=True).encoded()
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch({"word": words.dictionary, "count": counts})
            yield pa.record_batch({"word": [b""], "count": [batch.num_rows]})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _run_em_step(
    model: SubwordModel, prior: SubwordModel, word_counts: DataFrame
) -> SubwordModel:
    """Run one expectation-maximization step. The prior averages one pseudocount per piece."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches):
        trie = broadcast_model.value.trie
        log_probs = broadcast_model.value.log_probs
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            is_end = pc.equal(batch["word"], b"")
            piece_counts[-1] += batch["count"].filter(is_end).to_numpy().sum()
            words, counts = batch.filter(pc.invert(is_end)).columns
            for rows, lattice in trie.lattices(words):
                piece_counts += lattice.expected_uses(
                    log_probs, counts.to_numpy()[rows]
                )
        nonzero = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": nonzero, "uses": piece_counts[nonzero]})

    partials = word_counts.mapInArrow(run_e_step, "piece bigint, uses double")
    # Round away floating-point differences caused by the order of partial sums.
    piece_ids, totals = (
        partials.groupBy("piece").agg(F.round(F.sum("uses"), 3)).toArrow().columns
    )
    weights = np.exp(prior.log_probs) * len(prior.log_probs)
    weights[piece_ids.to_numpy()] += totals.to_numpy()
    return replace(model, log_probs=np.log(weights / weights.sum()))


class _WordScoreLookup(CorpusLookup):
    """Look up each word's training count and lattice score, and aggregate both per document."""

    question_types = {"word": "binary", "count": "int"}
    answer_types = {"total": "bigint", "score": "double"}
    result_schema = """doc_id bigint, held_out boolean, n_words bigint, n_known bigint,
        log_counts double, word_scores double"""

    def __init__(self, broadcast_model) -> None:
        self._model = broadcast_model

    @staticmethod
    def _vocabulary(words: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return sorted hashes, the matching distinct words and each word's index into them."""
        encoded = words.encoded()
        data, offsets = unpack_bytes(encoded.dictionary)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        vocab = encoded.dictionary.take(order)
        return hashes[order], vocab, ranks.take(encoded.indices.to_numpy())

    def ask(self, block: pa.Table) -> tuple[np.ndarray, pa.Table]:
        words = Words(block["text"], lower=True)
        hashes, vocab, word_ids = self._vocabulary(words)
        is_training = np.repeat(~block["held_out"].to_numpy(), words.counts)
        counts = np.bincount(word_ids[is_training], minlength=len(vocab))
        return hashes, pa.table({"word": vocab, "count": counts.astype(np.int32)})

    def answer(self, requests: pa.Table) -> pa.Table:
        words = dictionary_encode(*unpack_bytes(requests["word"]))
        word_ids = words.indices.to_numpy()
        totals = np.bincount(word_ids, requests["count"].to_numpy()).astype(np.int64)
        scores = self._model.value.log10_words(words.dictionary)
        return pa.table(
            {"total": totals.take(word_ids), "score": scores.take(word_ids)}
        )

    def finish(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(block["text"], lower=True)
        _, _, word_ids = self._vocabulary(words)
        totals = responses["total"].to_numpy()

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return row_sums(values.take(word_ids), words.offsets)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_words": words.counts,
                "n_known": sum_per_document(totals > 0),
                "log_counts": sum_per_document(np.log10(totals + 1)),
                "word_scores": sum_per_document(responses["score"].to_numpy()),
            }
        )


def score_documents(
    docs: DataFrame,
    piece_scores: Mapping[bytes, float],
    held_out: Column,
    em_steps: int = 1,
) -> DataFrame:
    """Train on rows that are not ``held_out``, then score every row's full ASCII-lowercased text.

    Tokens are words plus one end-of-text token, so null or empty text has one. Output columns:

    - ``doc_id``, ``held_out`` (null is treated as false) and ``n_tokens``.
    - ``n_known``: number of the document's tokens that occur in the training set.
    - ``train_tokens``: total number of tokens in the training set.
    - ``base_score``: log10 probability under a word-level baseline with add-one smoothing.
    - ``score``: log10 probability under the subword model, marginalized over all segmentations.

    Piece weights are fitted to the training set for ``em_steps`` iterations; 0 uses the vocabulary
    scores without fitting. The set of pieces is fixed. Duplicate rows are counted and scored
    separately. Segmentation probabilities are summed, so no tie-breaking is needed. Other input
    columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    word_counts = checkpoint_and_free_shuffles(
        _count_words(texts.filter("NOT held_out"))
    )
    n_train_tokens, vocab_size, n_train_docs = word_counts.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        "coalesce(sum(count) FILTER (WHERE word = X''), 0)",
    ).first()
    model = prior = SubwordModel.from_scores(piece_scores)
    for _ in range(em_steps):
        model = _run_em_step(model, prior, word_counts)

    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + math.log10(n_train_docs + 1)
    return run_corpus_lookup(
        texts, _WordScoreLookup(spark.sparkContext.broadcast(model))
    ).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(n_train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (F.col("word_scores") + float(model.log10_end)).alias("score"),
    )
