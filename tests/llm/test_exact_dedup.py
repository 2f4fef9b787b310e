import pytest

from botsieve.llm import exact_dedup, queries
from botsieve.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import documents, generate_text, sha256
from tests.support import make_df, rows


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    long_text = generate_text(40_000, 1)
    data = [
        (1, "a b"),
        (2, "a\t\nb"),
        (3, " ab "),
        (None, "a  b"),
        (4, "a b"),
        (5, "AB"),
    ]
    data += [(6, None), (7, ""), (8, "\x0b"), (9, "x"), (9, "x")]
    data += [(10, long_text + "a"), (11, long_text + "b")]
    assert rows(find_exact_duplicates(documents(spark, data))) == [
        (1, 2, 4, False, sha256("ab")),
        (2, 2, 4, True, sha256("ab")),
        (3, 2, 4, False, sha256("ab")),
        (4, 4, 1, True, sha256("a b")),
        (5, 5, 1, True, sha256("AB")),
        (6, 8, 3, False, sha256("")),
        (7, 8, 3, False, sha256("")),
        (8, 8, 3, True, sha256("")),
        (9, 9, 2, False, sha256("x")),
        (9, 9, 2, True, sha256("x")),
        (10, 10, 1, True, sha256(long_text.replace(" ", "") + "a")),
        (11, 11, 1, True, sha256(long_text.replace(" ", "") + "b")),
        (None, 2, 4, False, sha256("ab")),
    ]


def test_split_skewed_group_has_one_canonical_document(spark):
    duplicates = [
        (doc_id, "same text" + " " * (doc_id in (400, 700))) for doc_id in range(900)
    ]
    unique_docs = [(doc_id, str(doc_id)) for doc_id in range(900, 1_500)]
    result_df = find_exact_duplicates(documents(spark, duplicates + unique_docs)).drop(
        "text_sha256"
    )
    assert rows(result_df) == [
        *((doc_id, 400, 900, doc_id == 400) for doc_id, _ in duplicates),
        *((doc_id, doc_id, 1, True) for doc_id, _ in unique_docs),
    ]


def test_skewed_group_with_identical_ids_is_split(spark, monkeypatch):
    original_fn = exact_dedup._judge
    max_trie_sizes = []

    def record_max_trie_size(entries, trie_key):
        max_trie_sizes.append(
            entries.groupBy(trie_key).count().agg({"count": "max"}).first()[0]
        )
        return original_fn(entries, trie_key)

    monkeypatch.setattr(exact_dedup, "_judge", record_max_trie_size)
    duplicates_df = spark.range(0, 900, numPartitions=9).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    result_df = find_exact_duplicates(duplicates_df).drop("text_sha256")
    assert rows(result_df) == [(7, 7, 900, False)] * 899 + [(7, 7, 900, True)]
    assert max(max_trie_sizes) < 900 / 2


@pytest.mark.parametrize("tasks", [2, 200, 100_000])
def test_trie_size_is_bounded_regardless_of_corpus_size(tasks):
    for n_rows in (10**6, 10**11):
        n_subtrees, rows_per_split = exact_dedup._plan_subtrees(n_rows, tasks)
        assert (
            n_rows / n_subtrees <= 1_000
            and 2 * n_rows / n_subtrees < rows_per_split <= 50_000
        )


def test_drops_duplicate_rows_and_preserves_colliding_columns(spark):
    schema = "doc_id bigint, text string, kept string, row_key int, row int"
    data = [(1, "a", "no", 1, None), (2, "a ", None, 2, 2), *[(3, "b", "", 3, 3)] * 2]
    deduped_df = drop_exact_duplicates(
        make_df(spark, schema, [*data, (None, "c", "", 4, 4)])
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "row_key", "row"]
    assert rows(deduped_df) == [data[1], data[2], (None, "c", "", 4, 4)]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(query_rows, corpus_sql):
    assert query_rows(queries.exact_copies) == corpus_sql(queries.EXACT_DEDUP_SQL)
