import random
import string
import struct
import zlib
from itertools import accumulate, chain, product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from botsieve.llm import queries
from botsieve.llm.kernels.text_encoder import TextEncoder, WordEncoder
from botsieve.llm.token_shards import TokenShards, write_token_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.WORD_TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def expected_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("kind", [TextEncoder, WordEncoder])
def test_encoder_ids_match_reference_tokenizer(kind, tokenizer_path, expected_ids):
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[2:-1]) + "abcdEFG.,;:!?" * 6
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(f"{c} a{c}b, {c}{c}." for c in map(chr, range(0x300))),
    ]
    texts += [
        f"Café{a}{b} it{a}{b}s {a}{b}" for a, b in product(string.punctuation, repeat=2)
    ]
    actual_ids = kind(tokenizer_path).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual_ids] == list(map(expected_ids, texts))


def test_shards_round_trip_and_support_token_lookups(
    spark, tmp_path, tokenizer_path, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(60, seed) for seed in range(1, 30)),
    ]
    data = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    docs_df = make_df(
        spark, "doc_id bigint, text string, part int", [(*row, 7) for row in data[::-1]]
    )
    shard_dir = tmp_path / "shards"
    write_token_shards(
        docs_df, str(shard_dir), WordEncoder(tokenizer_path), 1, shard_tokens=1_000
    )
    assert len(list(shard_dir.glob("*.parquet"))) > 4

    shards = TokenShards(spark, str(shard_dir))
    encoded = [[*expected_ids(text), 1] for _, text in data]
    starts = list(accumulate(map(len, encoded), initial=0))
    tokens = list(chain(*encoded))
    expected_docs = [
        (start, doc_id, ids) for start, (doc_id, _), ids in zip(starts, data, encoded)
    ]
    assert rows(shards.documents(), "start", "doc_id", "token_ids") == expected_docs

    range_start = len(tokens) - 3_000
    common_token = tokens[-20]
    assert (
        rows(shards.tokens_between(range_start, 10**9))
        == list(enumerate(tokens))[range_start:]
    )
    lookup_ids = sorted({1, common_token, 10**6})
    assert rows(shards.counts(lookup_ids)) == [
        (token, tokens.count(token)) for token in lookup_ids
    ]
    assert rows(shards.occurrences(common_token)) == [
        (start + offset, doc_id, offset)
        for start, doc_id, ids in expected_docs
        for offset, token in enumerate(ids)
        if token == common_token
    ]


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_path):
    encoder = TextEncoder(tokenizer_path)
    shards = write_token_shards(documents(spark, []), f"{tmp_path}/shards", encoder, 1)
    assert rows(shards.documents()) == []


def test_query_round_trips_all_documents(configure, query_rows, corpus, expected_ids):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encoded = [[*expected_ids(text), 1] for _, text in corpus]
    starts = accumulate(map(len, encoded), initial=0)
    assert query_rows(queries.wavelet_token_shards) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(corpus, starts, encoded)
    ]
