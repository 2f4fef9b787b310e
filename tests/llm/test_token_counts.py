import random
from itertools import product

import pytest

from botsieve.llm import queries
from botsieve.llm.token_counts import LongestMatchAutomaton, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import make_df, get_physical_plan, rows

MAX_PIECE_LENGTH = 64


def count_tokens_greedy(word, pieces):
    remaining, count = b" " + word, 0
    while remaining:
        sizes = range(min(len(remaining), MAX_PIECE_LENGTH), 0, -1)
        size = next((size for size in sizes if remaining[:size] in pieces), None)
        if size is None:
            return 0
        remaining, count = remaining[size:], count + 1
    return count


def expected_counts(text, pieces):
    counts = [count_tokens_greedy(word.encode(), pieces) for word in split_words(text)]
    return len(counts), sum(counts) + counts.count(0), counts.count(0)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_greedy_counts_on_incomplete_vocabularies(seed):
    words = [
        bytes(letters) for size in range(8) for letters in product(b"ab", repeat=size)
    ]
    candidates = [
        prefix + word for prefix in (b" ", b"") for word in words[:31] if prefix + word
    ]
    pieces = set(random.Random(seed).sample(candidates, 12 + seed))
    automaton = LongestMatchAutomaton(pieces)
    assert list(map(automaton.count, words)) == [
        count_tokens_greedy(word, pieces) for word in words
    ]


def test_untokenizable_word_counts_as_one_unknown_token(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "unable able un?")]), [b" un", b"able", b"a"]
    )
    assert rows(counts_df, "n_words", "n_tokens", "n_unknown_words") == [(3, 4, 2)]
    assert get_physical_plan(counts_df).count("count_texts(") == 1


def test_counts_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark, pieces
):
    data = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)]),
        (99, "a"),
        (99, "a"),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, n_words string", [(*r, "old") for r in data]
    )
    assert count_tokens(docs_df, pieces).collect() == [
        (doc_id, text, *expected_counts(text, pieces)) for doc_id, text in data
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(count_tokens(documents(spark, []), [])) == []


def test_query_counts_tokens_for_all_documents(query_rows, corpus, pieces):
    expected = [(doc_id, *expected_counts(text, pieces)) for doc_id, text in corpus]
    assert query_rows(queries.word_piece_counts) == expected
