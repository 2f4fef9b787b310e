import random
from collections import Counter

import pyarrow as pa
import pytest

from botsieve.llm import queries, substring_dedup
from botsieve.llm.kernels.words import Words
from botsieve.llm.substring_dedup import remove_repeated_passages, find_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import make_df, rows


def expected_removals(data, window):
    tokenized = [split_words(text) for _, text in data]
    ngrams_by_doc = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(data, tokenized, ngrams_by_doc):
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, kept_text, len(words), len(removed_indices)


@pytest.mark.parametrize("window", [3, 35])
def test_removals_match_brute_force_ngram_counting(spark, window):
    rng = random.Random(0)
    passage = generate_words(60, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 35,
        "y " * 36,
        f"{generate_text(40, 2)} between\n{generate_text(40, 2)}",
    ]
    texts += [
        f"{side} {generate_text(size, size)} {side}"
        for size in (34, 35, 36)
        for side in "LR"
    ]
    # Both halves of the first text are duplicated, but no 35-word window is.
    texts += [" ".join(words) for words in (passage[:50], passage[:34], passage[16:50])]
    texts += [
        generate_text(40, 3),
        generate_text(40, 3).upper(),
        f"{generate_text(30_000, 4)} {generate_text(36, 36)}",
    ]
    phrases = [generate_text(7, seed) for seed in (5, 6, 7)]
    texts += [" ".join(rng.choices(phrases, k=9)) for _ in range(40)]
    data = [
        *enumerate(texts),
        (None, generate_text(50, 8)),
        (-1, generate_text(45, 8)),
        *[(-2, generate_text(35, 9))] * 2,
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, data), window, keep_layout=False
    )
    assert Counter(rows(cleaned_df.drop("text"))) == Counter(
        expected_removals(data, window)
    )


def test_passages_remain_distinct_when_first_64_hash_bits_collide(monkeypatch):
    original_windows = Words.windows

    def colliding_windows(words, length, seed=0):
        starts, hashes = original_windows(words, length, seed)
        return starts, hashes * seed

    monkeypatch.setattr(Words, "windows", colliding_windows)
    texts = ["a b c", "a b d", "a b c"]
    block = pa.table(
        {"row_key": texts, "doc_id": [1, 2, 3], "first_word": [0] * 3, "text": texts}
    )
    lookup = substring_dedup._RepeatedSpanLookup(3, 3)
    spans = lookup.finish(block, lookup.answer(lookup.ask(block)[1]))
    assert spans["doc_id"].to_pylist() == [1, 3]


def test_preserves_whitespace_and_handles_conflicting_columns(spark, configure):
    configure("spark.botsieve.broadcastLimitBytes", "0")
    schema = "doc_id bigint, text string, spans string, n_words string"
    data = [(1, "  One\ta b c\nTwo\n\nEnd", "x", "old")]
    data += [(2, "a  b c", None, ""), (3, " y ", "", "")]
    cleaned_df = remove_repeated_passages(make_df(spark, schema, data), window=3)
    assert rows(cleaned_df, "doc_id", "spans", "kept_text", "n_words", "n_removed") == [
        (1, "x", "  One\tTwo\n\nEnd", 6, 3),
        (2, None, "", 3, 3),
        (3, "", " y ", 1, 0),
    ]


def test_spans_report_word_offset_and_length(spark):
    docs_df = documents(spark, [(1, "x a b c d y"), (2, "a b c d")])
    assert rows(find_repeated_spans(docs_df, window=3)) == [(1, 1, 4), (2, 0, 4)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_reference_sql(query_rows, corpus_sql):
    assert query_rows(queries.repeated_passages) == corpus_sql(
        queries.SUBSTRING_DEDUP_SQL
    )
