"""Deduplicate an at-least-once stream into a table with one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.clock import HOUR, floor_to
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import SCHEMAS
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    for_each_batch,
)
from botsieve.workspace import Folder

_ARRIVAL_SECONDS_EXPR = "unix_seconds(arrived_at)"


class EventDeduplicator:
    """Stores each ``event_id`` once. Duplicates must be identical in all columns.

    Duplicates share the same ``arrived_at``, so the table is partitioned by arrival hour and each
    batch is compared only with the matching partitions. This bounds the work on an unbounded stream
    without a watermark, which would drop late events even if they were not duplicates. Duplicates
    within a batch are combined map-side, before the shuffle.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        schema = f"{SCHEMAS['ad_events']}, hour bigint"
        self.table = BatchTable(
            spark,
            f"{job_dir}/events",
            schema,
            partition_by=["hour"],
            time=_ARRIVAL_SECONDS_EXPR,
        )
        # Index of batches by hour: "hour=<start>/<batch id>_<latest arrival in batch>".
        self._index = Folder(spark, f"{job_dir}/batches-by-hour")
        self._checkpoint = f"{job_dir}/checkpoint"

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        events_with_hour = events.withColumn(
            "hour", floor_to(F.expr(_ARRIVAL_SECONDS_EXPR), HOUR)
        )
        return for_each_batch(
            events_with_hour, self._append_new, self._checkpoint, trigger
        )

    def events(self) -> DataFrame:
        return self.table.read().drop("hour")

    def _append_new(self, events: DataFrame, batch_id: int) -> None:
        new_events = events.distinct()
        if batch_id > 0:
            new_events = new_events.join(
                self._stored_alongside(events), "event_id", "left_anti"
            )
        metadata = self.table.commit(batch_id, new_events)
        for partition in self.table.partitions(batch_id):
            self._index.make(f"{partition}/{batch_id}_{metadata['latest']}")

    def _stored_alongside(self, events: DataFrame) -> DataFrame:
        overlapping_partitions = []
        for hour, min_arrival in (
            events.groupBy("hour")
            .agg(F.expr(f"min({_ARRIVAL_SECONDS_EXPR})"))
            .collect()
        ):
            for entry in self._index.names(f"hour={hour}"):
                batch_id, max_stored_arrival = map(int, entry.split("_"))
                if max_stored_arrival >= min_arrival:
                    overlapping_partitions.append((batch_id, f"hour={hour}"))
        return self.table.read_partitions(overlapping_partitions)
