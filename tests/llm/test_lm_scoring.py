import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.lm_scoring import SubwordModel, score_documents
from botsieve.llm.tables import read_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import make_df, rows

SCORES = {
    b" ": -2.5,
    b" a": -1.5,
    b"a": -1.2,
    b"b": -2.0,
    b"ab": -2.2,
    b"aa": -2.2,
    b"x": -6.5,
}


def expected_base_columns(data):
    """Yield the expected columns preceding ``score`` for each (doc_id, text, held_out) row."""
    tokenized = [[*split_words(text, lower=True), None] for _, text, _ in data]
    counts = Counter(
        token for row, tokens in zip(data, tokenized) if not row[2] for token in tokens
    )
    total = counts.total()
    for (doc_id, _, held_out), tokens in zip(data, tokenized):
        n_known = sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, bool(held_out), len(tokens), n_known, total, pytest.approx(
            base_score
        )


def compute_marginal(text):
    """Compute a text's log10 marginal with the forward algorithm, using ``SCORES`` without EM."""
    min_score = min(SCORES.values())
    scores = {bytes([byte]): min_score for byte in range(256)} | SCORES
    log_norm = np.logaddexp.reduce([*scores.values(), min_score])
    data = "".join(f" {word}" for word in split_words(text, lower=True)).encode()
    alpha = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(end - 2, 0), end) if data[start:end] in scores
        ]
        alpha.append(
            np.logaddexp.reduce(
                [alpha[s] + scores[data[s:end]] - log_norm for s in starts]
            )
        )
    return (alpha[-1] + min_score - log_norm) / math.log(10)


def test_scores_edge_case_long_and_duplicate_rows_with_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "AB ab aab", generate_text(5_000, 1)]
    data = [(doc_id, text, doc_id % 3 == 1) for doc_id, text in enumerate(texts)]
    data += [(50, "ab x", False), (50, "ab x", False), (None, "x unseen", None)]
    docs_df = make_df(spark, "doc_id bigint, text string, score boolean", data)
    scored_df = score_documents(
        docs_df.withColumn("block", F.lit(1)), SCORES, F.col("score"), em_steps=0
    )
    assert rows(scored_df) == [
        (*base, pytest.approx(compute_marginal(row[1])))
        for base, row in zip(expected_base_columns(data), data)
    ]


@pytest.mark.parametrize("data", [[], [(1, "a b")]])
def test_empty_training_set_uses_initial_scores(spark, data):
    scored_df = score_documents(documents(spark, data), SCORES, F.lit(True))
    assert rows(scored_df) == [
        (1, True, 3, 0, 0, 0.0, pytest.approx(compute_marginal(t))) for _, t in data
    ]


def test_vocabulary_ranks_convert_to_probability_distribution(pieces):
    probabilities = np.exp(SubwordModel.from_scores(pieces).log_probs)
    assert probabilities.sum() == pytest.approx(1) and probabilities.min() > 1e-7


def test_query_scores_all_documents_and_training_improves_held_out_scores(
    spark, query_rows, corpus, corpus_dir, pieces
):
    data = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, text in corpus
    ]
    scored_rows = query_rows(queries.lattice_scores)
    assert [row[:-1] for row in scored_rows] == list(expected_base_columns(data))

    baseline_df = score_documents(
        read_documents(spark, corpus_dir), pieces, F.lit(True), em_steps=0
    )
    gains = [
        new[-1] - old[-1] for new, old in zip(scored_rows, rows(baseline_df)) if new[1]
    ]
    assert np.mean(np.array(gains) > 0) > 0.9
