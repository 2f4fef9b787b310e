"""Tables backing the two expiring sets, and a publisher that syncs them to a key-value store."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.set_registry import get_current_members
from botsieve.settings import Settings
from botsieve.sinks.batch_table import BatchTable, UpsertTable
from botsieve.sinks.store import (
    COMMAND_SCHEMA,
    Store,
    build_set_add_commands,
    build_set_remove_commands,
)


class SetLog(UpsertTable):
    """A log of adds to one set, keyed by IP and window. A null ``summary`` is a tombstone."""

    def __init__(self, spark: SparkSession, root: str, name: str, ttl: int) -> None:
        schema = "set_name string, ip string, written_at bigint, summary string"
        super().__init__(
            spark, f"{root}/{name}", schema, ["ip", "written_at"], time="written_at"
        )
        self.name, self.ttl = name, ttl

    def add(self, batch_id: int, adds_df: DataFrame) -> None:
        self.upsert(batch_id, adds_df.withColumn("set_name", F.lit(self.name)))

    def last_adds(self, until: int | None = None) -> DataFrame:
        """Return the adds in the set's latest generation as of ``until`` (epoch seconds).

        The result may include other adds from the same batches. Batches preceding a gap of at
        least one TTL are not read.
        """
        time_filter = F.lit(True) if until is None else F.col("written_at") <= until
        for batch_ids in self.runs(self.ttl, until):
            adds_df = self.newest_in(batch_ids).filter(
                F.isnotnull("summary") & time_filter
            )
            if batch_ids[-1] == 0 or not adds_df.isEmpty():
                return adds_df
        return self.newest_in([])


class SetPublisher:
    """Publishes each window's adds to a store exactly once, after the window closes.

    Deliveries go to a write-ahead log before being sent, and the store deduplicates them by ID, so
    a crash between the two steps causes no loss or duplication. When processing a backlog, only
    members that are still in the sets are sent.
    """

    def __init__(
        self, sets: Sequence[SetLog], path: str, store: Store, settings: Settings
    ) -> None:
        self._sets = sets
        self._store = store
        self._settings = settings
        self._log = BatchTable(sets[0].spark, path, COMMAND_SCHEMA)
        self._count = self._log.next_batch_id()
        self._lock = threading.Lock()
        if self._count:
            self._send_last()

    def deliver(self, batch_id: int, until: int) -> None:
        """Publish unsent adds up to and including ``batch_id`` and ``until`` (epoch seconds)."""
        with self._lock:
            last_metadata = self._log.note(self._count - 1)
            start = last_metadata.get("through", -1), last_metadata.get("until", until)
            end = max(batch_id, start[0]), max(until, start[1])
            if end == start:
                return
            command_dfs = [self._commands(log, start, end) for log in self._sets]
            self._log.commit(
                self._count,
                reduce(DataFrame.union, command_dfs),
                through=end[0],
                until=end[1],
            )
            self._count += 1
            self._send_last()

    def _send_last(self) -> None:
        delivery_id = self._count - 1
        if self._log.note(delivery_id)["row_count"]:
            commands_df = self._log.read_batches([delivery_id]).drop("batch_id")
            self._store.send(commands_df, self._log.folder.path, delivery_id)

    def _commands(
        self, log: SetLog, start: tuple[int, int], end: tuple[int, int]
    ) -> DataFrame:
        """Build commands that advance a set between two ``(batch_id, epoch_seconds)`` positions."""
        (sent_batch_id, sent_until), (batch_id, until) = start, end
        new_ids = range(sent_batch_id + 1, batch_id + 1)
        deferred_ids = log.batches_since(sent_until + 1, before=new_ids.start)
        unsent_df = log.read_batches([*new_ids, *deferred_ids]).filter(
            f"written_at <= {until} AND (written_at > {sent_until} OR batch_id > {sent_batch_id})"
        )
        updates_df = log.newest(unsent_df)
        min_times = (log.note(new_id).get("earliest") for new_id in new_ids)
        min_time = min((time for time in min_times if time is not None), default=None)
        # Late events may have updated published windows. Read the full set only in that case.
        is_revised = (
            sent_batch_id >= 0 and min_time is not None and min_time <= sent_until
        )
        adds_df = (
            log.last_adds(until)
            if is_revised
            else updates_df.filter("summary IS NOT NULL")
        )
        members_df = get_current_members(adds_df, self._settings).filter(
            F.col("expires_at") > until
        )
        if not is_revised:
            return build_set_add_commands(members_df, F.col("expires_at") - until)
        previous_df = log.read_batches(
            log.batches_since(min_time, before=new_ids.start)
        )
        retracted_df = (
            previous_df.join(updates_df, ["ip", "written_at"], "left_semi")
            .join(members_df, "summary", "left_anti")
            .dropDuplicates(["summary"])
        )
        refreshed_df = members_df.join(updates_df, "summary", "left_semi")
        return build_set_remove_commands(retracted_df).union(
            build_set_add_commands(refreshed_df, F.col("expires_at") - until)
        )
