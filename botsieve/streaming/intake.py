"""The front of the jobs on the topic: events are stored, and invalid messages go to quarantine."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.clock import to_timestamp_or_null
from botsieve.operators.parsing import validate_messages
from botsieve.settings import Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import stream_parquet
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    with_cached_batch,
    for_each_batch,
)
from botsieve.streaming.strays import ClosedRowsHandler
from botsieve.streaming.windows import for_closed_windows
from botsieve.workspace import Folder

QUARANTINE_SCHEMA = """partition_id bigint, msg_offset bigint, reason string, bad_field string,
    msg_value binary"""
_EVENT_SCHEMA = """partition_id bigint, msg_offset bigint, event_time timestamp, unix_time bigint,
    category_id bigint, ip string, event_type string, arrived_at timestamp"""


class TopicIngestor:
    """Appends a topic's valid messages to ``events`` as typed rows with partition and offset.

    Empty messages are dropped. Invalid ones are written to ``quarantine`` with their partition,
    offset, failure reason and raw bytes; in ``strict`` mode they fail the query instead. Each
    message is fetched and parsed once.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, *, strict: bool = False
    ) -> None:
        self.events = BatchTable(spark, f"{job_dir}/events", _EVENT_SCHEMA)
        self.quarantine = BatchTable(spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA)
        self._folder = Folder(spark, job_dir)
        self._checkpoint = f"{job_dir}/intake-checkpoint"
        self._strict = strict

    def start(
        self, records: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER
    ) -> Job:
        validated_df = validate_messages(
            records.drop("msg_key"), fail_on_invalid=self._strict
        )
        return for_each_batch(
            validated_df, with_cached_batch(self._store), self._checkpoint, trigger
        )

    def start_with_windows(
        self,
        records: DataFrame,
        settings: Settings,
        handler: ClosedRowsHandler,
        trigger: Trigger,
    ) -> Job:
        """Start ingestion and a downstream query that calls ``handler`` on closed windows.

        The downstream query lists ``events`` before each batch, so processed batches are archived
        to ``judged-events``. Files present during batch N are read by batch N+1, which is committed
        once batch N+2 runs. The latest ingested batch is kept so ingestion can detect its replay.
        """
        listings: deque[set[int]] = deque(maxlen=3)

        def handle_and_archive(
            closed_windows: DataFrame, batch_id: int, max_event_time: int | None
        ) -> None:
            handler(closed_windows, batch_id, max_event_time)
            listings.append(set(self.events.batch_ids()[:-1]))
            if len(listings) == listings.maxlen:
                for batch_dir in (
                    f"batch_id={processed_id}"
                    for processed_id in listings[0] & listings[-1]
                ):
                    self._folder.rename(
                        f"events/{batch_dir}", f"judged-events/{batch_dir}"
                    )

        def start_window_query() -> Job:
            events = stream_parquet(
                records.sparkSession, self.events.folder.path, _EVENT_SCHEMA
            )
            checkpoint = f"{self._folder.path}/checkpoint"
            return for_closed_windows(
                events, settings, handle_and_archive, checkpoint, trigger
            )

        self._folder.make("judged-events")
        return self.start(records, trigger).followed_by(start_window_query, trigger)

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        events = validated_df.filter("is_event").withColumn(
            "event_time", to_timestamp_or_null(F.col("unix_time"))
        )
        self.events.commit(batch_id, events)
        self.quarantine.commit(batch_id, validated_df.filter("is_invalid"))
