import random

import pytest

from botsieve.llm import jaccard_join, queries
from botsieve.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    expected_similarity_groups,
)
from tests.support import make_df, rows


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


def test_groups_match_brute_force_comparison(spark):
    rng = random.Random(3)
    base = generate_words(200, 1)
    long_words = generate_words(20_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "one two",
        "ONE\ttwo",
        "one two three",
        "É a",
        "é a",
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 5/7 is just below it.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10 11",
    ]
    # A chain where only adjacent texts match, and clusters above and below the threshold.
    texts += [" ".join(base[start : start + 60]) for start in range(0, 70, 7)]
    texts += [
        apply_random_edits(base[-size:], n % 4, rng)
        for size in (34, 40, 70)
        for n in range(40)
    ]
    texts += [" ".join(long_words), apply_random_edits(long_words, 100, rng)]
    data = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    groups_df = JaccardJoin(class_limits=(3, 30)).groups(documents(spark, data))
    assert rows(groups_df) == expected_similarity_groups(data)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of distinct candidate pairs verified in each join step."""
    verify, pair_counts = jaccard_join._verify, []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("entry", "other").distinct().count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return pair_counts


def test_large_cluster_avoids_all_pairs_verification(spark, verified):
    rng = random.Random(0)
    base = generate_words(120, 1)
    cluster = [(doc_id, apply_random_edits(base, 1, rng)) for doc_id in range(600)]
    # These share 80% of their shingles, which leaves their similarity below the threshold.
    templated = [
        (doc_id, f"{generate_text(84, 2)} {generate_text(20, doc_id)}")
        for doc_id in range(600, 900)
    ]
    groups_df = JaccardJoin().groups(documents(spark, cluster + templated))
    assert rows(groups_df, "component_id") == [(0,)] * 600 + [
        (doc_id,) for doc_id, _ in templated
    ]
    assert sum(verified) < 10 * 900


def test_cluster_with_dissimilar_first_pivot_avoids_all_pairs_verification(
    spark, verified
):
    first = generate_text(70, 1)
    second = generate_text(50, 2)
    texts = [f"{first} {n}" for n in range(200)] + [f"{second} {n}" for n in range(250)]
    # The combined text has a superset of the first cluster's signatures but matches neither cluster.
    data = list(enumerate([*texts, f"{first} {second}"]))
    groups_df = JaccardJoin().groups(documents(spark, data))
    assert rows(groups_df, "component_id") == [(0,)] * 200 + [(200,)] * 250 + [(450,)]
    assert sum(verified) < 10 * len(data)


def test_duplicates_of_below_threshold_texts_add_no_comparisons(spark, verified):
    core, (x, y, z) = generate_text(50, 1), (
        generate_text(25, seed) for seed in (2, 3, 4)
    )
    texts = [f"{x} {core} {y}", f"{x} {core} {z}", f"{z} {core} {y}"]
    data = list(enumerate([*texts, *(f" {text.upper()}\n" for text in texts)] * 50))
    groups_df = JaccardJoin().groups(documents(spark, data))
    assert rows(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 3) for doc_id, _ in data
    ]
    assert 0 < max(verified) <= len(texts) * (len(texts) - 1)


def test_dedup_preserves_conflicting_columns_and_keeps_one_of_identical_rows(spark):
    schema = "doc_id bigint, text string, component_id string, entry int"
    data = [(1, "a b", "x", None), (1, "a b", "x", None), (2, "A  B", "y", 2)]
    data += [(3, None, None, 3), (4, None, "", 4), (None, "a b", "z", 5)]
    deduped_df = JaccardJoin().drop_near_copies(make_df(spark, schema, data))
    assert deduped_df.columns == ["doc_id", "text", "component_id", "entry"]
    assert rows(deduped_df) == [data[0], *data[3:]]


def test_empty_input_returns_no_rows(spark):
    assert rows(JaccardJoin().groups(documents(spark, []))) == []


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JaccardJoin(**settings)


def test_query_matches_reference_sql(query_rows, corpus_sql):
    assert query_rows(queries.near_copy_groups) == corpus_sql(
        queries.SIMILARITY_COMPONENTS_SQL
    )
