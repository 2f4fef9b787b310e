from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.mixing import (
    MixTarget,
    mix_sources,
    resample_sources,
    count_word_tokens,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, rows

SIZES = np.array([100, 900, 9_000])
N_SOURCES = np.array([2, 1, 1])
DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def expected_weights(exponent):
    powers = np.repeat(SIZES, N_SOURCES) ** exponent
    return powers / powers.sum()


def test_bisection_converges_to_target_entropy():
    weights = expected_weights(
        MixTarget(entropy_bits=1.5, max_epochs=100).exponent(SIZES, N_SOURCES)
    )
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.5)


def test_max_epochs_overrides_target_entropy():
    exponent = MixTarget(entropy_bits=1.9, max_epochs=3).exponent(SIZES, N_SOURCES)
    assert expected_weights(exponent)[0] * 10_100 == pytest.approx(3 * 100)


@pytest.mark.parametrize("entropy, exponent", [(0.1, 1), (5, 0)])
def test_exponent_is_clamped_between_proportional_and_uniform_weights(
    entropy, exponent
):
    assert (
        MixTarget(entropy_bits=entropy, max_epochs=100).exponent(SIZES, N_SOURCES)
        == exponent
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(budget=50_000).exponent(SIZES, N_SOURCES)


def test_source_quotas_are_filled_by_epoch_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + [None] * 80 + [""] * 20
    docs_df = make_df(spark, "doc_id bigint, source string", list(enumerate(sources)))
    target = MixTarget(budget=3_000, entropy_bits=2, max_epochs=5)
    sampled_rows = rows(mix_sources(docs_df, F.lit(10), target))
    assert Counter((source, epoch) for _, source, epoch, _ in sampled_rows) == {
        ("hot", 0): 100,
        (None, 0): 80,
        (None, 1): 20,
        **{("", epoch): 20 for epoch in range(5)},
    }
    assert len({(doc_id, epoch) for doc_id, _, epoch, _ in sampled_rows}) == 300
    first_decile = Counter(
        source for _, source, _, position in sampled_rows if position < 0.1
    )
    assert first_decile == {"hot": 10, None: 10, "": 10}
    assert rows(mix_sources(docs_df.repartition(5), F.lit(10), target)) == sampled_rows
    assert rows(mix_sources(docs_df, F.lit(10), target, seed=1)) != sampled_rows


def test_proportional_sampling_preserves_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 1)]
    data = [(doc_id, text, "ab"[doc_id % 2], 7) for doc_id, text in enumerate(texts)]
    data += [(50, "x", None, None), (50, "x", None, None), (None, "y", "a", 7)]
    docs_df = make_df(spark, f"{DOCUMENT_SCHEMA}, epoch int", data)
    proportional = MixTarget(entropy_bits=0)
    assert (
        rows(resample_sources(docs_df, count_word_tokens(spark, "text"), proportional))
        == data
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(mix_sources(make_df(spark, DOCUMENT_SCHEMA, []), F.lit(1))) == []


def test_query_rebalances_sources_within_budget(query_rows, corpus_sql):
    count_expr = r"len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) + 1"
    source_stats = corpus_sql(
        f"SELECT source, sum({count_expr}), max({count_expr}) FROM documents GROUP BY 1"
    )
    sizes = np.array([size for _, size, _ in source_stats])
    exponent = MixTarget().exponent(sizes, np.ones_like(sizes))
    quotas = sizes.sum() * sizes**exponent / (sizes**exponent).sum()
    sampled_tokens = Counter()
    for source, n_tokens in query_rows(queries.temperature_mix, "source", "n_tokens"):
        sampled_tokens[source] += n_tokens
    assert 0 < exponent < 1
    for (source, _, max_doc_tokens), quota in zip(source_stats, quotas):
        assert quota - max_doc_tokens < sampled_tokens[source] <= quota
