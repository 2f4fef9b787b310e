"""Mix sources by temperature sampling, splitting the budget in proportion to tokens ** exponent.

An exponent of 1 preserves the original proportions and 0 makes them uniform; it is chosen by
bisection. Each source's documents are hashed into blocks, which are read in a new permutation each
epoch until the source's token quota is reached. No document repeats until its entire source has
been read, and ordering by block totals avoids sorting all of a source's documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm.kernels.words import Words
from botsieve.llm.runtime import prepare_workers
from botsieve.operators.joins import join_lookup
from botsieve.workspace import materialize

_DOCS_PER_BLOCK = 32
_BLOCK_GROUPS = 256
_MAX_BLOCKS = _BLOCK_GROUPS**2
_BISECTION_STEPS = 50
# Prevents floating-point error from flooring an exact integer quota to the integer below.
_ROUNDING_TOLERANCE = 1 + 1e-14


def count_word_tokens(spark: SparkSession, text: Column | str) -> Column:
    """Estimate the token count without a tokenizer: the word count plus one end-of-text token."""

    def count_words(texts):
        return pa.array(Words(texts).counts + 1)

    prepare_workers(spark)
    return F.arrow_udf(count_words, "bigint")(text)


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, limit: float
) -> float:
    """Bisect from ``feasible`` to the value nearest ``limit`` that meets a monotone predicate."""
    if predicate(limit):
        return limit
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + limit) / 2
        feasible, limit = (
            (midpoint, limit) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


@dataclass(frozen=True)
class MixTarget:
    """Token budget and sampling constraints for a mix.

    ``budget`` is the total token count and defaults to the corpus size. ``entropy_bits`` is the
    minimum entropy of the source weights and defaults to 75% of the way from the original
    distribution's entropy to the uniform one's. ``max_epochs`` caps the number of passes over any
    source and takes precedence over the entropy target.
    """

    budget: int | None = None
    entropy_bits: float | None = None
    max_epochs: float = 4.0

    def exponent(self, sizes: np.ndarray, n_sources: np.ndarray) -> float:
        """Find the sampling exponent, given ``n_sources[i]`` sources of ``sizes[i]`` tokens each."""
        budget = self.total(sizes, n_sources)

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ n_sources)

        def entropy(exponent: float) -> float:
            return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

        def is_within_epoch_limit(exponent: float) -> bool:
            return (budget * weights(exponent) / sizes).max() <= self.max_epochs

        if budget > self.max_epochs * (sizes @ n_sources):
            raise ValueError(
                "the budget needs more than max_epochs of the whole corpus"
            )
        min_entropy = self.entropy_bits
        if min_entropy is None:
            min_entropy = (entropy(1.0) + 3 * math.log2(n_sources.sum())) / 4
        candidate = _bisect_boundary(
            lambda exponent: entropy(exponent) >= min_entropy, 0.0, 1.0
        )
        return _bisect_boundary(is_within_epoch_limit, 1.0, candidate)

    def total(self, sizes: np.ndarray, n_sources: np.ndarray) -> int:
        return int(sizes @ n_sources) if self.budget is None else self.budget


def _assign_blocks(docs: DataFrame, token_count: Column, seed: int) -> DataFrame:
    """Return each ``row`` with its ``source``, ``tokens``, ``block`` and sort key (``turn``)."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ).alias("source"),
        F.greatest(token_count.cast("long"), F.lit(1)).alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id").alias("turn"),
    )
    n_blocks = F.least(F.ceil(F.count("*") / _DOCS_PER_BLOCK), F.lit(_MAX_BLOCKS))
    joined = join_lookup(
        rows, rows.groupBy("source").agg(n_blocks.alias("n_blocks")), ["source"]
    )
    return joined.withColumn("block", F.pmod("turn", "n_blocks")).drop("n_blocks")


def _compute_token_quota(blocks: DataFrame, target: MixTarget) -> Column:
    """Return an expression for a source's token quota in terms of ``source_tokens``.

    Only distinct source sizes are collected; a corpus of N tokens has fewer than sqrt(2N) of them.
    """
    sources = blocks.groupBy("source").agg(F.sum("size").alias("source_tokens"))
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, n_sources = (column.to_numpy() for column in histogram.columns)
    if not sizes.size:
        return F.lit(0)
    exponent = target.exponent(sizes, n_sources)
    scale = (
        _ROUNDING_TOLERANCE
        * target.total(sizes, n_sources)
        / (sizes**exponent @ n_sources)
    )
    return F.floor(F.pow("source_tokens", exponent) * float(scale))


def _build_sampling_schedule(
    rows: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Return the source token offset (``before``) of each block and ``epoch`` within ``quota``.

    Block groups (``shelf``) are permuted first, then the blocks within each group, so no task has
    to sort an entire source.
    """

    def token_offset(order_col: str, *partition_cols: str) -> Column:
        sort_key = F.xxhash64(F.lit(seed), "source", "epoch", order_col)
        window = Window.partitionBy("source", "epoch", *partition_cols).orderBy(
            sort_key, order_col
        )
        return F.sum("size").over(window) - F.col("size")

    blocks = materialize(
        rows.groupBy("source", "block")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("shelf", F.col("block") % _BLOCK_GROUPS)
    )
    block_groups = (
        blocks.groupBy("source", "shelf")
        .agg(F.sum("size").alias("size"))
        .withColumn("source_tokens", F.sum("size").over(Window.partitionBy("source")))
        .withColumn("quota", _compute_token_quota(blocks, target))
        .withColumn("epoch", F.expr("explode(sequence(0L, quota div source_tokens))"))
        .withColumn(
            "shelf_start", F.expr("epoch * source_tokens") + token_offset("shelf")
        )
        .drop("size")
    )
    return (
        blocks.join(block_groups, ["source", "shelf"])
        .withColumn("before", F.col("shelf_start") + token_offset("block", "shelf"))
        .filter("before < quota")
        .select("source", "block", "epoch", "quota", "before")
    )


def _sample_documents(
    docs: DataFrame, token_count: Column, target: MixTarget, seed: int
) -> DataFrame:
    rows = _assign_blocks(docs, token_count, seed)
    tie_breakers = [F.col("row")[name] for name in docs.columns if name == "text"]
    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("turn", "tokens", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("through", F.sum("tokens").over(block_window))
        .join(_build_sampling_schedule(rows, target, seed), ["source", "block"])
        .filter("before + through <= quota")
        .selectExpr(
            "row", "epoch", "(before + through - tokens / 2) / quota AS mix_position"
        )
    )


def mix_sources(
    docs: DataFrame, token_count: Column, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Sample from each ``source``, returning a row per sampled document and zero-based ``epoch``.

    Sorting by ``mix_position`` (between 0 and 1) gives a training order in which any contiguous
    range approximates the target weights. Existing ``epoch`` and ``mix_position`` columns are
    replaced.

    Documents are never truncated, so a source falls short of its quota by less than one document,
    whatever its length. Null is treated as a separate source, and token counts that are null or
    below 1 are treated as 1. Duplicate rows are separate documents; rows sharing a ``doc_id``
    (including null) are ordered by token count, then text. The result is deterministic for a given
    input and seed.
    """
    row = F.col("row").withField("epoch", F.col("epoch"))
    row = row.withField("mix_position", F.col("mix_position"))
    return (
        _sample_documents(docs, token_count, target, seed)
        .select(row.alias("row"))
        .select("row.*")
    )


def resample_sources(
    docs: DataFrame, token_count: Column, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return the same sample as ``mix_sources``, with only the input columns."""
    return _sample_documents(docs, token_count, target, seed).select("row.*")
