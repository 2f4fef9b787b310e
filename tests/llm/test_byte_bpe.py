import random
import struct

import pyarrow as pa
import pytest
import tiktoken

from botsieve.llm import queries
from botsieve.llm.byte_bpe import decode_documents, encode_documents
from botsieve.llm.kernels.byte_pairs import SPLIT_PATTERN, BytePairCodec
from botsieve.llm.vocabularies import read_ranks
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sha256
from tests.support import make_df, get_physical_plan, rows


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.BYTE_RANKS_FILE}"


@pytest.fixture(scope="module")
def codec(ranks_path):
    return BytePairCodec(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_on_random_texts(codec, expected_ids):
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[2:-1])
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2_000)]
    texts += [
        "".join(rng.choices("aent", k=size)) for size in (33, 200, 1_024, 1_025, 9_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    encoded = BytePairCodec(ranks).encode(pa.array(["aaa", "xyz", "xyzx"]))
    assert encoded.to_pylist() == [[256, 97], [257], [120, 121, 122, 120]]


def test_invalid_utf8_round_trips(codec):
    # Intentionally malformed UTF-8.
    invalid_utf8 = pa.array([b"\xc3 \xff\xfe caf\xc3", b"\xa9 x"])
    assert codec.decode(codec.encode(invalid_utf8)) == invalid_utf8


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[10**6]]))


def test_round_trip_handles_edge_cases_and_column_name_collisions(
    spark, ranks_path, expected_ids
):
    data = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)]),
        (99, "a"),
        (99, "a"),
    ]
    schema = "doc_id bigint, text string, token_ids string, decoded int"
    docs = make_df(spark, schema, [(*row, "old", None) for row in data])
    result_df = decode_documents(encode_documents(docs, ranks_path), ranks_path)
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.collect() == [
        (doc_id, text, expected_ids(text), (text or "").encode())
        for doc_id, text in data
    ]


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert rows(encode_documents(documents(spark, []), ranks_path)) == []


def test_query_hashes_token_ids_and_decoded_bytes(query_rows, corpus, expected_ids):
    encoded = ((doc_id, text, expected_ids(text)) for doc_id, text in corpus)
    assert query_rows(queries.byte_bpe_round_trip) == [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text, ids in encoded
    ]
