"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Shingle frequencies are computed over the whole corpus, and each document with enough shared
shingles is indexed by its prefix signatures (see ``kernels.signatures``). Candidate pairs are
verified against the actual words rather than their hashes.

A group of n duplicates has O(n^2) similar pairs but needs only O(n) edges to be connected. Exact
duplicates are therefore indexed once, and the documents under each signature are first compared
with a single pivot. Signatures that still span many components get additional pivots. Finally,
every remaining candidate pair that would merge two components is verified, so no pair that could
change the result is skipped.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.exchange import FingerprintCounts, run_corpus_lookup
from botsieve.llm.kernels.hashing import hash_spans
from botsieve.llm.kernels.ragged import lengths_to_offsets, pack_lists
from botsieve.llm.kernels.signatures import PrefixScheme
from botsieve.llm.kernels.words import Words
from botsieve.llm.rows import filter_kept_rows, select_keyed_texts
from botsieve.llm.runtime import checkpoint_and_free_shuffles
from botsieve.operators.components import connected_components
from botsieve.operators.joins import join_lookup, salted_join

# Up to this many components per signature, pairwise comparison is cheaper than another pivot.
_FEW_GROUPS = 32
# Pivot rounds continue while each leaves less than this fraction of the hot-signature documents.
_SHRINKAGE = 0.9


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with row offsets."""
    words = Words(texts, lower=True)
    starts, hashes = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_starts = words.offsets[short_rows]
    short_hashes = hash_spans(
        words.hashes.view(np.uint8), 8 * short_starts, 8 * words.counts[short_rows]
    )
    hashes = np.insert(hashes, np.searchsorted(starts, short_starts), short_hashes)
    offsets = np.searchsorted(starts, words.offsets) + np.searchsorted(
        short_starts, words.offsets
    )
    for row_hashes in np.split(hashes, offsets[1:-1]):
        row_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes.take(distinct_indices), np.searchsorted(distinct_indices, offsets)


def _words_digest(text: bytes) -> bytes:
    return hashlib.sha256(b" ".join(text.lower().split())).digest()


class _SignatureLookup(FingerprintCounts):
    """Compute prefix signatures. ``text`` and ``digest`` are null for documents without any."""

    result_schema = """row_key string, doc_id bigint, n_shingles bigint, signatures array<bigint>,
        reaches array<int>, text string, digest binary"""

    def __init__(self, width: int, scheme: PrefixScheme) -> None:
        self._width, self._scheme = width, scheme

    def fingerprints(self, block: pa.Table) -> np.ndarray:
        return _hash_shingles(block["text"], self._width)[0]

    def finish(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = _hash_shingles(block["text"], self._width)
        frequencies = self.totals(shingles, responses)
        per_doc_arrays = np.split(shingles, offsets[1:-1]), np.split(
            frequencies, offsets[1:-1]
        )
        doc_signatures = [
            np.array(list(signatures), np.int64).reshape(-1, 2)
            for signatures in map(self._scheme.signatures, *per_doc_arrays)
        ]
        counts = np.fromiter(map(len, doc_signatures), np.int64)
        signatures, reaches = np.concatenate(doc_signatures).T
        texts = pc.if_else(pa.array(counts > 0), block["text"], None)
        digests = [
            text and _words_digest(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.table(
            {
                "row_key": block["row_key"],
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "signatures": pack_lists(signatures, lengths_to_offsets(counts)),
                "reaches": pack_lists(
                    reaches.astype(np.int32), lengths_to_offsets(counts)
                ),
                "text": texts,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _collapse_duplicates(doc_signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by digest, returning the canonical documents and edges to their duplicates."""
    canonical_docs = (
        doc_signatures.groupBy("digest")
        .agg(
            F.min_by("entry", "doc_id").alias("original"),
            F.min("doc_id").alias("low"),
            F.expr("count(*) > 1 AS is_copied"),
        )
        .filter("is_copied")
        .drop("is_copied")
    )
    joined = join_lookup(doc_signatures, canonical_docs, ["digest"], "left").drop(
        "digest", "row_key"
    )
    deduplicated = joined.filter("original IS NULL OR original = entry").drop(
        "original", "low"
    )
    edges = joined.filter("low < doc_id").selectExpr("low", "doc_id AS high")
    return checkpoint_and_free_shuffles(deduplicated), checkpoint_and_free_shuffles(
        edges
    )


def _build_postings(indexed: DataFrame, *extra_cols: str) -> DataFrame:
    exploded = F.inline(F.arrays_zip("signatures", "reaches")).alias(
        "signature", "reach"
    )
    return indexed.select(
        "entry", F.col("n_shingles").cast("int").alias("size"), *extra_cols, exploded
    )


def _slack_rank() -> Column:
    """Rank documents by slack (``reach - size``), as more slack makes a match more likely.

    Ties break the same way for every signature, so each document is compared with few pivots.
    """
    return F.expr(
        "shiftleft(bigint(reach - size), 32) + pmod(xxhash64(entry), 4294967296)"
    )


def _random_rank(seed: int) -> Column:
    """Rank documents pseudo-randomly, so larger clusters are more likely to supply the pivot."""
    return F.xxhash64(F.lit(seed), "entry")


def _pair_with_pivots(indexed: DataFrame, rank: Column) -> DataFrame:
    postings = _build_postings(indexed)
    pivots = postings.groupBy("signature").agg(
        F.max_by("entry", rank).alias("other"), F.min("size").alias("smallest")
    )
    pairs = salted_join(postings, pivots, ["signature"], "inner")
    return pairs.filter("entry != other AND reach >= smallest")


def _find_cross_group_postings(
    indexed: DataFrame, components: DataFrame, seed: int = 0
) -> DataFrame:
    """Return postings that pass the size filter and whose signature spans multiple components.

    ``inside`` flags postings in the random pivot's component, which is likely the largest.
    """
    postings = _build_postings(_with_component_ids(indexed, components), "component_id")
    cross_group_signatures = (
        postings.groupBy("signature")
        .agg(
            F.expr("min(component_id) != max(component_id) AS is_contested"),
            F.max_by("component_id", _random_rank(seed)).alias("pivot_group"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )
    return checkpoint_and_free_shuffles(
        join_lookup(postings, cross_group_signatures, ["signature"])
        .filter("reach >= smallest AND size <= farthest")
        .selectExpr(*postings.columns, "component_id = pivot_group AS inside")
    )


def _find_hot_signature_entries(postings: DataFrame) -> DataFrame:
    """Return documents outside the pivot's component for signatures that span many components."""
    non_pivot_postings = postings.filter("NOT inside")
    hot_signatures = (
        non_pivot_postings.groupBy("signature")
        .agg(F.count_distinct("component_id").alias("n_groups"))
        .filter(F.col("n_groups") > _FEW_GROUPS)
    )
    return checkpoint_and_free_shuffles(
        join_lookup(non_pivot_postings, hot_signatures, ["signature"])
        .select("entry")
        .distinct()
    )


def _find_cross_group_pairs(postings: DataFrame) -> DataFrame:
    non_pivot_postings = postings.filter("NOT inside").selectExpr(
        "signature",
        "entry AS other",
        "size AS other_size",
        "reach AS other_reach",
        "component_id AS other_group",
    )
    return salted_join(postings, non_pivot_postings, ["signature"], "inner").filter(
        """component_id != other_group AND (inside OR entry < other)
        AND size <= other_reach AND other_size <= reach"""
    )


def _verify(
    pairs: DataFrame, indexed: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return doc id edges (``low`` < ``high``) for pairs that meet the exact Jaccard threshold."""

    def verify_batches(batches):
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            shifted = (words[shift:] for shift in range(min(width, len(words))))
            return set(zip(*shifted, strict=False))

        def is_similar(text: bytes, other_text: bytes) -> bool:
            if text == other_text:
                return True
            other_shingles = get_shingles(other_text)
            shingles = get_shingles(text)
            overlap = len(shingles & other_shingles)
            return overlap >= threshold * (
                len(shingles) + len(other_shingles) - overlap
            )

        for batch in batches:
            mask = map(
                is_similar, batch["text"].to_pylist(), batch["other_text"].to_pylist()
            )
            yield batch.select(["low", "high"]).filter(pa.array(mask, pa.bool_()))

    texts = indexed.select("entry", "doc_id", F.col("text").cast("binary"))
    with_left_text = checkpoint_and_free_shuffles(
        pairs.select("entry", "other").distinct()
    ).join(texts.hint("merge"), "entry")
    text_pairs = salted_join(
        with_left_text,
        texts.toDF("other", "other_id", "other_text"),
        ["other"],
        "inner",
    )
    candidates = text_pairs.filter("doc_id != other_id").selectExpr(
        "least(doc_id, other_id) AS low",
        "greatest(doc_id, other_id) AS high",
        "text",
        "other_text",
    )
    return checkpoint_and_free_shuffles(
        candidates.mapInArrow(verify_batches, "low bigint, high bigint")
    )


def _merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the connected components with additional edges."""
    if new_edges.isEmpty():
        return components
    root_edges = components.filter("node != root").selectExpr(
        "root AS low", "node AS high"
    )
    return checkpoint_and_free_shuffles(
        connected_components(root_edges.union(new_edges))
    )


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", "doc_id")
    labelled = rows.join(roots, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("root", "doc_id")).drop(
        "root"
    )


class JaccardJoin:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased and texts are never truncated. A text with fewer than
    ``shingle_words`` words forms a single shingle. Texts without words and rows with a null id
    never match. The threshold is inclusive. Rows with the same id belong to the same group.

    ``class_limits`` are the document frequencies above which shingles are indexed in pairs, in
    triples and so on. They affect performance only, not the result.
    """

    def __init__(
        self,
        threshold: float = 0.75,
        shingle_words: int = 5,
        class_limits: tuple[int, ...] = (64, 4096),
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle needs a word"
            )
        self._scheme = PrefixScheme(
            Fraction(str(threshold)), tuple(sorted(class_limits))
        )
        self._width = shingle_words

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

        ``component_id`` is the smallest id in the row's connected component, which may be its own.
        Other input columns are ignored.
        """
        return self._grouped(docs).drop("row_key")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep one row per group, the one with the smallest id, preserving the input schema.

        Distinct texts that share that id, or that have a null id, are all retained.
        """
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return filter_kept_rows(
            docs, self._grouped(docs).withColumn("kept", is_canonical)
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        doc_signatures = run_corpus_lookup(
            select_keyed_texts(docs), _SignatureLookup(self._width, self._scheme)
        )
        doc_signatures = checkpoint_and_free_shuffles(
            doc_signatures.withColumn("entry", F.monotonically_increasing_id())
        )
        indexed, duplicate_edges = _collapse_duplicates(
            doc_signatures.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        )
        pivot_edges = self._links(_pair_with_pivots(indexed, _slack_rank()), indexed)
        components = checkpoint_and_free_shuffles(
            connected_components(duplicate_edges.union(pivot_edges))
        )
        postings = _find_cross_group_postings(indexed, components)
        if not postings.filter("NOT inside").isEmpty():
            merged_components = self._thin_out_crowds(indexed, components, postings)
            if merged_components is not components:
                postings = _find_cross_group_postings(indexed, merged_components)
            components = _merge_components(
                merged_components,
                self._links(_find_cross_group_pairs(postings), indexed),
            )
        return _with_component_ids(
            doc_signatures.select("doc_id", "row_key", "n_shingles"), components
        )

    def _links(self, pairs: DataFrame, indexed: DataFrame) -> DataFrame:
        return _verify(pairs, indexed, self._width, self._scheme.threshold)

    def _thin_out_crowds(
        self, indexed: DataFrame, components: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Run extra pivot rounds on hot signatures to shrink the final pairwise join.

        This connects clusters of near-duplicates that did not match their first pivot.
        """
        hot_count = math.inf
        for iteration in count(1):
            hot_entries = _find_hot_signature_entries(postings)
            previous_count = hot_count
            hot_count = hot_entries.count()
            if not 0 < hot_count < _SHRINKAGE * previous_count:
                break
            hot_docs = indexed.join(hot_entries, "entry", "left_semi")
            edges = self._links(
                _pair_with_pivots(hot_docs, _random_rank(iteration)), hot_docs
            )
            components = _merge_components(components, edges)
            postings = _find_cross_group_postings(hot_docs, components, iteration)
        return components
