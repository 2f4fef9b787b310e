"""Look up corpus-wide statistics for each document's words or n-grams.

Exploding texts into one row per word and joining with the counts shuffles many times the corpus
size. Instead, documents are hash-partitioned into blocks of a few megabytes. Each block sends one
request per distinct key, batched into arrays by hash bucket. Responses return in the same order,
so neither side needs document ids. Even a hot key reaches its bucket only once per block.
The number of blocks and buckets scales with the corpus while their size stays constant, so the
arrays get shorter: beyond a few terabytes, most contain a single key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.kernels.hashing import group_hashes, group_wide_hashes
from botsieve.llm.kernels.ragged import pack_lists, unpack_lists
from botsieve.llm.runtime import prepare_workers
from botsieve.session import get_shuffle_partitions

_BLOCK_BYTES = 4 * 1024 * 1024
_BYTES_PER_ROW = 64


class CorpusLookup(ABC):
    """Defines the three stages of a request/response lookup and the output schema of each."""

    question_types: dict[str, str]
    answer_types: dict[str, str]
    result_schema: str

    @abstractmethod
    def ask(self, block: pa.Table) -> tuple[np.ndarray, pa.Table]:
        """Return the ascending 64-bit hashes of a block's distinct keys and one request per key."""

    @abstractmethod
    def answer(self, requests: pa.Table) -> pa.Table:
        """Return one response per request in a bucket, which holds all requests for its keys."""

    @abstractmethod
    def finish(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute a block's result from its responses, which arrive in request order."""


class FingerprintCounts(CorpusLookup):
    """Looks up the approximate corpus-wide count of each 64-bit fingerprint.

    The upper 32 bits select the bucket and only the lower 32 are shuffled. Collisions therefore
    inflate about one count in 5,000, by the same amount for every block that requests it.
    """

    question_types = {"key": "int", "count": "int"}
    answer_types = {"total": "int"}

    @abstractmethod
    def fingerprints(self, block: pa.Table) -> np.ndarray:
        """Return one fingerprint per occurrence to count."""

    def ask(self, block: pa.Table) -> tuple[np.ndarray, pa.Table]:
        hashes, counts = np.unique(self.fingerprints(block), return_counts=True)
        return hashes, pa.table(
            {"key": hashes.astype(np.int32), "count": counts.astype(np.int32)}
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        _, group_ids = group_hashes(requests["key"].to_numpy().astype(np.uint64) << 32)
        return _sum_counts(requests, group_ids)

    @staticmethod
    def totals(fingerprints: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide count for each fingerprint in a block."""
        _, request_indices = group_hashes(fingerprints)
        return responses["total"].to_numpy().take(request_indices)


class WideFingerprintCounts(FingerprintCounts):
    """Looks up exact counts of 128-bit fingerprints, given as two rows: upper and lower halves.

    128 bits avoid the collisions that 64 would cause among a large corpus's trillions of n-grams.
    """

    question_types = {"upper": "bigint", "lower": "bigint", "count": "int"}

    def ask(self, block: pa.Table) -> tuple[np.ndarray, pa.Table]:
        fingerprints = self.fingerprints(block)
        first_indices, ranks = group_wide_hashes(fingerprints)
        upper, lower = fingerprints.view(np.int64).take(first_indices, axis=1)
        requests = {
            "upper": upper,
            "lower": lower,
            "count": np.bincount(ranks).astype(np.int32),
        }
        return upper.view(np.uint64), pa.table(requests)

    def answer(self, requests: pa.Table) -> pa.Table:
        halves = np.stack([requests["upper"].to_numpy(), requests["lower"].to_numpy()])
        return _sum_counts(requests, group_wide_hashes(halves.view(np.uint64))[1])

    @staticmethod
    def totals(fingerprints: np.ndarray, responses: pa.Table) -> np.ndarray:
        return responses["total"].to_numpy().take(group_wide_hashes(fingerprints)[1])


def _sum_counts(requests: pa.Table, group_ids: np.ndarray) -> pa.Table:
    totals = np.bincount(group_ids, requests["count"].to_numpy())
    return pa.table(
        {"total": totals.clip(max=2**31 - 1).astype(np.int32).take(group_ids)}
    )


def _message_schema(column_types: dict[str, str]) -> str:
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in column_types.items()
    )
    return f"block bigint, bucket bigint, {array_fields}"


def _pack_messages(
    block_ids, bucket_ids, payload: pa.Table, offsets: np.ndarray
) -> pa.Table:
    arrays = {name: pack_lists(payload[name], offsets) for name in payload.column_names}
    return pa.table({"block": block_ids, "bucket": bucket_ids, **arrays})


def _unpack_messages(messages: pa.Table) -> tuple[pa.Table, np.ndarray]:
    arrays = messages.drop_columns(["block", "bucket"])
    columns, offsets = zip(*map(unpack_lists, arrays.columns), strict=True)
    return pa.table(list(columns), arrays.column_names), offsets[0]


def run_corpus_lookup(docs: DataFrame, lookup: CorpusLookup) -> DataFrame:
    """Run the lookup on a DataFrame of primitive-typed columns, including ``text``.

    The input is scanned for its size, then shuffled once; ``ask`` and ``finish`` share the shuffle.
    Block assignment and row order depend only on row values, so retries send identical requests.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
    total_bytes = docs.select(F.sum(row_bytes)).first()[0] or 0
    n_blocks = max(get_shuffle_partitions(spark), -(-total_bytes // _BLOCK_BYTES))
    sort_keys = [(name, "ascending") for name in docs.columns]

    def build_requests(block):
        hashes, requests = lookup.ask(block.sort_by(sort_keys))
        bucket_ids = ((hashes >> 32) * n_blocks >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        block_ids = pa.repeat(block["block"][0], len(starts))
        return _pack_messages(
            block_ids, bucket_ids[starts], requests, np.append(starts, len(hashes))
        )

    def respond(messages):
        requests, offsets = _unpack_messages(messages)
        return _pack_messages(
            messages["block"], messages["bucket"], lookup.answer(requests), offsets
        )

    def finish(block, messages):
        responses, _ = _unpack_messages(messages.sort_by("bucket"))
        return lookup.finish(block.sort_by(sort_keys), responses)

    block_id = F.pmod(F.xxhash64(*docs.columns), F.lit(n_blocks))
    blocks = docs.withColumn("block", block_id).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, _message_schema(lookup.question_types)
    )
    responses = requests.groupBy("bucket").applyInArrow(
        respond, _message_schema(lookup.answer_types)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        finish, lookup.result_schema
    )
