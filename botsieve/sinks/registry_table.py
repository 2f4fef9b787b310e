"""Tables backing the keyed registry: an append-only streaming log and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.operators.keyed_registry import (
    insert_if_absent,
    get_latest_entries,
    get_live_entries,
    merge_writes,
)
from botsieve.sinks.batch_table import BatchTable, SnapshotTable


class RegistryLog(BatchTable):
    """A log of all writes accepted by the registry.

    By default, a write is accepted only if its key has no live entry. With ``replace_live``, every
    write is accepted and overwrites the key's value and TTL.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, replace_live: bool = False
    ) -> None:
        schema = "reg_key string, written_at bigint, summary string, expires_at bigint"
        super().__init__(spark, path, schema, time="expires_at")
        self._replace_live = replace_live

    def write(self, batch_id: int, df: DataFrame, earliest: int) -> None:
        """Commit the entries in ``df`` that the registry accepts.

        Entries must be unique per key and second, and later than those in previous batches.
        Only entries still live at ``earliest``, the batch's minimum write time, can cause a
        conflict, so older batches are not read.
        """
        if not self._replace_live:
            recent_df = self.read_batches(
                self.batches_since(earliest + 1, before=batch_id)
            )
            df = insert_if_absent(
                df, held=recent_df.filter(F.col("expires_at") > earliest)
            )
        self.commit(batch_id, df)

    def history(self) -> DataFrame:
        """Return all entries with ``valid_to``, the earlier of expiry and the key's next write."""
        replaced_at = F.lead("written_at").over(
            Window.partitionBy("reg_key").orderBy("written_at")
        )
        return self.read().withColumn("valid_to", F.least("expires_at", replaced_at))

    def lookup(self, prefix: str, instant: int) -> DataFrame:
        """Return entries live at ``instant`` (epoch seconds) whose key starts with ``prefix``."""
        end_id = self.next_batch_id()
        first_unexpired_id = min(
            self.batches_since(instant + 1, before=end_id), default=end_id
        )
        recent_df = self.read_batches(range(first_unexpired_id, end_id)).drop(
            "batch_id"
        )
        predicate = F.col("reg_key").startswith(prefix) & (
            F.col("written_at") <= instant
        )
        return get_live_entries(
            get_latest_entries(recent_df.filter(predicate)), instant
        )


class RegistrySnapshots(SnapshotTable):
    """Snapshots with one entry per key, live or expired. A null ``expires_at`` means no expiry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "reg_key string, summary string, expires_at bigint, write_id bigint"
        super().__init__(spark, path, schema)

    def merge(self, writes_df: DataFrame) -> None:
        """Merge the writes into a new snapshot. Repeating a merge leaves the entries unchanged."""
        self.replace(merge_writes(self.read(), writes_df))
