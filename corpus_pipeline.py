"""Training corpus pipeline: quality filtering, exact and near deduplication, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names, and empty input yields empty
output. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.byte_bpe import encode_documents
from botsieve.llm.exact_dedup import drop_exact_duplicates
from botsieve.llm.jaccard_join import JaccardJoin
from botsieve.llm.mixing import resample_sources, count_word_tokens
from botsieve.llm.quality import drop_low_quality, fit_quality_model
from botsieve.llm.queries import BYTE_RANKS_FILE
from botsieve.llm.tables import read_documents, read_trusted_ids
from botsieve.llm.vocabularies import tokenizer_file
from botsieve.workspace import new_folder_path, write_and_reload


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or dissimilar to those labeled as trusted.

    Duplicate rows get the same result. Without trusted documents, only the first three filters apply.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row: longest text, then smallest ID.

    Null, empty and whitespace-only texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest ID, per connected component of near-duplicates.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.75. Rows
    with no words or a null ID never match and are always kept.
    """
    return JaccardJoin().drop_near_copies(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count.

    A document sampled twice is returned twice. A null source forms its own group, a null text
    counts as zero words, and duplicate rows are sampled separately.
    """
    return resample_sources(docs, count_word_tokens(spark, "text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded_df = encode_documents(docs, tokenizer_file(BYTE_RANKS_FILE))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output under the shared root."""
    docs = read_documents(spark, sf_dir)
    output_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
