"""Store a corpus's token ids as wavelet matrices, which can be queried without decoding.

A shard is a zstd-compressed Parquet file with a single row containing its document ids, document
lengths and token bit planes. Spark writes the files, so any file system works and a failed task
leaves no partial shard. Shards are ordered by ``part``, the range partition of document ids written
by one task, then by ``part_start``, the shard's token offset within that partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from botsieve.llm.kernels.ragged import lengths_to_offsets, pack_bytes, pack_lists
from botsieve.llm.kernels.text_encoder import TextEncoder
from botsieve.llm.kernels.wavelet import WaveletMatrix
from botsieve.llm.runtime import prepare_workers

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "part_start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
    }
)
_TOKENS_PER_BATCH = 1 << 20


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Group (doc_id, token_ids) pairs into shards, yielding each on reaching ``shard_tokens``."""
    shard, n_tokens = [], 0
    for doc_id, token_ids in documents:
        shard.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenShards:
    """Tokenize each full text, append ``eos_id`` and write the shards to a new directory.

    Documents are sorted by ``doc_id``, nulls first, with ties broken by a hash of the text.
    Duplicate rows are all written, and a null or empty text produces only ``eos_id``. Documents are
    never split, so the last one in a shard can push it over ``shard_tokens``. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_documents(batches):
        for batch in batches:
            encoded = (
                np.append(ids, np.int32(eos_id))
                for ids in broadcast_encoder.value.encode(batch["text"])
            )
            yield from zip(batch["doc_id"].to_pylist(), encoded, strict=True)

    def build_shards(batches):
        tokens_written = 0
        for shard in _group_into_shards(encode_documents(batches), shard_tokens):
            matrix = WaveletMatrix.build(np.concatenate([ids for _, ids in shard]))
            row = {
                "part": TaskContext.get().partitionId(),
                "part_start": tokens_written,
                "n_tokens": matrix.size,
                "doc_ids": [doc_id for doc_id, _ in shard],
                "doc_lengths": [len(ids) for _, ids in shard],
                "planes": [plane.packed for plane in matrix.planes],
            }
            tokens_written += matrix.size
            yield pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
        .write.option("maxRecordsPerFile", 1)
        .option("parquet.enable.dictionary", False)
        .parquet(path, compression="zstd")
    )
    return TokenShards(spark, path)


class _Shard:
    """A shard loaded in a task. Local positions are zero-based; ``start`` is its corpus offset."""

    def __init__(self, row: dict) -> None:
        self.start = row["start"]
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.doc_offsets = lengths_to_offsets(np.array(row["doc_lengths"]))
        self.matrix = WaveletMatrix(row["planes"], row["n_tokens"])


class TokenShards:
    """Reader for a directory of shards. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        shards = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(path)
        # One row per writer task regardless of corpus size, so the window and broadcast are cheap.
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        joined_df = shards.join(
            F.broadcast(part_sizes.select("part", offset.alias("before"))), "part"
        )
        self._shards = joined_df.withColumn("start", F.expr("before + part_start"))

    @staticmethod
    def _scan(
        shards: DataFrame, read_shard: Callable[[_Shard], Iterator[dict]], schema: str
    ) -> DataFrame:
        def scan_partition(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    yield from map(pa.record_batch, read_shard(_Shard(row)))

        return shards.mapInArrow(scan_partition, schema)

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

        The EOS token is included. ``token_ids`` is an array or, if ``packed`` is true, a binary
        value of unsigned 32-bit little-endian integers.
        """

        def read_documents(shard: _Shard) -> Iterator[dict]:
            token_ids = shard.matrix.values()
            offsets = shard.doc_offsets
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(shard.doc_ids)]):
                bounds = offsets[start : end + 1]
                ids = token_ids[bounds[0] : bounds[-1]].astype("<i4")
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard.start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": (pack_bytes if packed else pack_lists)(
                        ids, bounds - bounds[0]
                    ),
                }

        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
        return self._scan(self._shards, read_documents, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``[start, end)`` by random access."""

        def read_range(shard: _Shard) -> Iterator[dict]:
            local_range = range(shard.matrix.size)[
                max(start - shard.start, 0) : end - shard.start
            ]
            for batch in batched(local_range, _TOKENS_PER_BATCH // 8):
                positions = np.array(batch)
                yield {
                    "position": shard.start + positions,
                    "token_id": shard.matrix.access(positions),
                }

        overlapping_shards = self._shards.where(
            (F.col("start") < end) & (F.expr("start + n_tokens") > start)
        )
        return self._scan(
            overlapping_shards, read_range, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each requested ``token_id`` with its ``count`` in the corpus.

        Each token takes two rank queries per bit plane and shard.
        """
        unique_ids = sorted(set(token_ids))

        def count_in_shard(shard: _Shard) -> Iterator[dict]:
            counts = np.fromiter(map(shard.matrix.count, unique_ids), np.int64)
            yield {"token_id": np.array(unique_ids, np.int64), "count": counts}

        partial_counts = self._scan(
            self._shards, count_in_shard, "token_id bigint, count bigint"
        )
        return partial_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``doc_position`` for each occurrence of a token.

        Occurrences are located with wavelet matrix select queries.
        """

        def find_in_shard(shard: _Shard) -> Iterator[dict]:
            for positions in shard.matrix.positions(token_id):
                doc_indices = (
                    np.searchsorted(shard.doc_offsets, positions, side="right") - 1
                )
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "doc_position": positions - shard.doc_offsets[doc_indices],
                }

        return self._scan(
            self._shards,
            find_in_shard,
            "position bigint, doc_id bigint, doc_position bigint",
        )
