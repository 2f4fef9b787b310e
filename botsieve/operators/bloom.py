"""A distributed blocked Bloom filter, stored as a table and never collected to a single node.

Each value sets a few bits within a single 64-bit word, so building is a ``bit_or`` per word and
probing is an equi-join. Rows hold ``shard``, the filter's ``word_count`` and a slice of ``words``.
The filter uses two bytes per value and has a false positive rate of about 0.5%.

To probe outside Spark, compute ``h = xxhash64(value)`` with Spark's seed 42. The word index is
``h`` modulo ``word_count``; the bit positions are the six lowest 6-bit groups of ``xxhash64(h)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6
_MIN_WORDS = 64
_WORDS_PER_SHARD = 8_192
_WORDS_PER_FILE = 2_048 * _WORDS_PER_SHARD

FILTER_SCHEMA = "shard bigint, word_count bigint, words array<bigint>"


def _word_index(column: str, word_count: int | Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(word_count))


def _bit_mask(column: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(xxhash64({column})), {6 * i}) & 63))"
        for i in range(_BITS_PER_VALUE)
    )
    return F.expr(" | ".join(bit_exprs))


def write_filter(df: DataFrame, column: str, path: str) -> None:
    """Build a Bloom filter from a column's values and write it to a new directory."""
    word_count = _MIN_WORDS + df.count() // _VALUES_PER_WORD
    zero_words = df.sparkSession.range(word_count).selectExpr(
        "id AS word", "0L AS bits"
    )
    (
        df.select(
            _word_index(column, word_count).alias("word"),
            _bit_mask(column).alias("bits"),
        )
        .unionByName(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word div {_WORDS_PER_SHARD} AS shard"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        .selectExpr("shard", f"{word_count}L AS word_count", "words")
        .repartition(math.ceil(word_count / _WORDS_PER_FILE))
        .write.parquet(path)
    )


def probe_filter(df: DataFrame, column: str, path: str, output_col: str) -> DataFrame:
    """Add a boolean ``output_col``, false only if the value is definitely not in the filter."""
    shards = df.sparkSession.read.schema(FILTER_SCHEMA).parquet(path)
    words = shards.selectExpr("shard", "posexplode(words) AS (place, bits)").selectExpr(
        f"shard * {_WORDS_PER_SHARD} + place AS word", "bits"
    )
    word_count = shards.select("word_count").first().word_count
    return (
        df.withColumns(
            {"word": _word_index(column, word_count), "mask": _bit_mask(column)}
        )
        .join(words, "word")
        .select(*df.columns, F.expr("bits & mask = mask").alias(output_col))
    )
