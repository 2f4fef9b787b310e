"""Parquet tables that commit sequentially numbered batches atomically and exactly once.

Each batch is written to a hidden staging directory and then renamed to ``batch_id=<n>``, starting
at 0. Readers never see a partial batch, replayed batches are detected by ID, and no data is
overwritten or deleted. Like a streaming checkpoint, this requires atomic renames and a single
writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.session import get_running_query_id
from botsieve.workspace import Folder

_BATCH_PREFIX = "batch_id="
_METADATA_FILE = "_note.json"


class BatchTable:
    """An append-only table that any engine can read as partitioned Parquet.

    Each batch has a metadata file with its ``row_count`` and any fields the writer adds. Given a
    ``time`` expression, the metadata also tracks the table's high-water mark (``reach``), so
    ``batches_since`` can find recent batches without listing or opening older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        time: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, batch_id bigint"
        self._partition_by = list(partition_by)
        self._time = time

    def has(self, batch_id: int) -> bool:
        return self.folder.exists(f"{_BATCH_PREFIX}{batch_id}")

    def batch_ids(self) -> list[int]:
        batch_dirs = (
            name for name in self.folder.names() if name.startswith(_BATCH_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs)

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def note(self, batch_id: int) -> dict[str, Any]:
        """Return a batch's metadata, or an empty dict if the batch does not exist."""
        if not self.has(batch_id):
            return {}
        return json.loads(
            self.folder.read_text(f"{_BATCH_PREFIX}{batch_id}/{_METADATA_FILE}")
        )

    def last_note_with(self, **filters: Any) -> dict[str, Any]:
        """Return the latest batch metadata matching ``filters``, or an empty dict if none does."""
        history = (self.note(batch_id) for batch_id in reversed(self.batch_ids()))
        return next(
            (metadata for metadata in history if filters.items() <= metadata.items()),
            {},
        )

    def has_received(self, sender: str | None, batch_id: int) -> bool:
        """Return whether this batch or a later one from ``sender`` has already been committed."""
        return (
            sender is not None
            and self.last_note_with(sender=sender).get("sent", -1) >= batch_id
        )

    def commit(
        self, batch_id: int, rows: DataFrame | None, **metadata: Any
    ) -> dict[str, Any]:
        """Write ``rows`` as this batch unless it is already committed, and return its metadata.

        Pass ``None`` for a batch that is known to be empty to avoid running a Spark job.
        """
        query_id = get_running_query_id(self.spark)
        if existing_metadata := self.note(batch_id):
            if existing_metadata["query_id"] != query_id:
                # A query that lost its checkpoint restarts at batch 0 with different data.
                raise RuntimeError(
                    f"{self.folder.path} was written under another checkpoint"
                )
            return existing_metadata
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        metadata |= {"batch_id": batch_id, "query_id": query_id, "row_count": 0}
        if rows is not None:
            metadata |= self._write(rows, f"{self.folder.path}/{staging_dir}")
        if self._time:
            max_times = (self.note(batch_id - 1).get("reach"), metadata.get("latest"))
            metadata["reach"] = max(
                (time for time in max_times if time is not None), default=None
            )
        self.folder.write_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata))
        self.folder.rename(staging_dir, f"{_BATCH_PREFIX}{batch_id}")
        return metadata

    def _write(self, rows: DataFrame, path: str) -> dict[str, Any]:
        metrics = ["count(*) AS row_count"]
        if self._time:
            metrics += [
                f"min({self._time}) AS earliest",
                f"max({self._time}) AS latest",
            ]
        observation = Observation()
        observed_df = rows.to(self.schema).observe(observation, *map(F.expr, metrics))
        observed_df.write.partitionBy(*self._partition_by).parquet(path)
        return observation.get

    def batches_since(self, time: int, before: int) -> list[int]:
        """Return the batch IDs below ``before`` that contain a row at or after ``time``."""
        matching_ids = []
        for batch_id in range(before - 1, -1, -1):
            metadata = self.note(batch_id)
            if metadata.get("reach") is None or metadata["reach"] < time:
                break
            if metadata.get("latest") is not None and metadata["latest"] >= time:
                matching_ids.append(batch_id)
        return matching_ids

    def runs(self, pause: int, until: int | None = None) -> Iterator[list[int]]:
        """Yield groups of batch IDs separated by ``time`` gaps of at least ``pause``, newest first.

        Empty batches and batches with no row at or before ``until`` are skipped.
        """
        group_ids, group_start = [], None
        for batch_id in reversed(self.batch_ids()):
            metadata = self.note(batch_id)
            min_time = metadata.get("earliest")
            if min_time is None or until is not None and min_time > until:
                continue
            if group_ids and metadata["reach"] <= group_start - pause:
                yield group_ids
                group_ids = []
            group_start = min(group_start, min_time) if group_ids else min_time
            group_ids.append(batch_id)
        if group_ids:
            yield group_ids

    def partitions(self, batch_id: int) -> list[str]:
        """List the partitions written by a batch, as ``name=value`` strings."""
        return [
            name
            for name in self.folder.names(f"{_BATCH_PREFIX}{batch_id}")
            if "=" in name
        ]

    def read_partitions(self, partitions: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given ``(batch_id, partition)`` pairs."""
        subdirs = [
            f"{_BATCH_PREFIX}{batch_id}/{partition}"
            for batch_id, partition in partitions
        ]
        return self._load(subdirs).drop("batch_id")

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._load([""] if self.folder.exists() else []).drop("batch_id")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        return self._load([f"{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids])

    def _load(self, subdirs: Sequence[str]) -> DataFrame:
        if not subdirs:
            empty_expr = (
                f"inline(CAST(array() AS array<struct<{self._stored_schema}>>))"
            )
            return self.spark.range(1).selectExpr(empty_expr).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*(f"{self.folder.path}/{subdir}" for subdir in subdirs))
        return df.select(*self.schema.names, "batch_id") if self._partition_by else df


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot. A failed write keeps the previous one."""

    def replace(self, rows: DataFrame) -> None:
        self.commit(self.next_batch_id(), rows)

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_ids()[-1:]).drop("batch_id")


class PartitionOverwriteTable(BatchTable):
    """A table with dynamic partition overwrite: a batch replaces only the partitions it writes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str
    ) -> None:
        super().__init__(spark, path, schema, partition_by=[partition])

    def replace_partitions(self, rows: DataFrame) -> None:
        self.commit(self.next_batch_id(), rows)

    def read(self) -> DataFrame:
        latest = {
            name: batch for batch in self.batch_ids() for name in self.partitions(batch)
        }
        return self.read_partitions((batch, name) for name, batch in latest.items())


class UpsertTable(BatchTable):
    """A merge-on-read table in which a row replaces earlier rows with the same key.

    Each batch stores only changed rows, so write cost does not grow with the table; readers
    select the latest row per key. If ``compact_every`` is set, a full snapshot is written at that
    batch interval instead, and readers start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        compact_every: int | None = None,
        **table_options: Any,
    ) -> None:
        super().__init__(spark, path, schema, **table_options)
        self._key = list(key)
        self._compact_every = compact_every

    def upsert(self, batch_id: int, rows: DataFrame, **metadata: Any) -> dict[str, Any]:
        base_id = self.note(batch_id - 1).get("base", 0)
        if self._compact_every and batch_id - base_id >= self._compact_every:
            updates_df = rows.to(self.schema).withColumn("batch_id", F.lit(batch_id))
            rows = self.newest(
                self.read_batches(range(base_id, batch_id)).unionByName(updates_df)
            )
            base_id = batch_id
        return self.commit(batch_id, rows, base=base_id, **metadata)

    def read(self) -> DataFrame:
        batch_ids = self.batch_ids()
        base_id = self.note(batch_ids[-1]).get("base", 0) if batch_ids else 0
        return self.newest_in(
            [batch_id for batch_id in batch_ids if batch_id >= base_id]
        )

    def newest_in(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the latest row per key across the given batches."""
        versions_df = self.read_batches(batch_ids)
        return (
            self.newest(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop("batch_id")
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest ``batch_id``."""
        values = F.struct(
            *(name for name in self.schema.names if name not in self._key)
        )
        latest_df = df.groupBy(*self._key).agg(
            F.max_by(values, "batch_id").alias("newest")
        )
        return latest_df.select(*self._key, "newest.*").select(*self.schema.names)
