"""Shuffle-free byte-level BPE encoding and decoding using a ``.tiktoken`` rank file.

Rows are processed independently, so duplicates are preserved. Other columns pass through, but an
existing column with the same name as the output column is overwritten.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.kernels.byte_pairs import BytePairCodec
from botsieve.llm.kernels.ragged import pack_bytes, unpack_lists
from botsieve.llm.runtime import make_model_udf
from botsieve.llm.vocabularies import read_ranks


@cache
def _load_codec(ranks_path: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(ranks_path))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without special tokens.

    The ids match tiktoken's: ties between pairs merge leftmost first. Null or empty text produces
    no tokens. Long texts and long unbroken words are never truncated.
    """
    encode_udf = make_model_udf(
        docs.sparkSession, _load_codec(ranks_path), BytePairCodec.encode, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(F.col("text").cast("string")))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    A null array decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    decode_udf = make_model_udf(
        encoded.sparkSession, _load_codec(ranks_path), BytePairCodec.decode, "binary"
    )
    return encoded.withColumn("decoded", decode_udf("token_ids"))


def pack_little_endian(token_ids: Column | str) -> Column:
    """Serialize token id arrays as little-endian uint32, the format that training jobs read."""

    def pack_ids(id_lists):
        ids, offsets = unpack_lists(id_lists)
        return pack_bytes(ids.to_numpy().astype("<u4"), offsets)

    return F.arrow_udf(pack_ids, "binary")(token_ids)
