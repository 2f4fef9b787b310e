"""Event-time detector: windows events by event time and writes registry keys with per-key TTLs."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.keyed_registry import (
    build_registry_entries,
    get_latest_entries,
    get_live_entries,
)
from botsieve.session import get_running_query_id
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sinks.console import show_batch
from botsieve.sinks.registry_table import RegistryLog
from botsieve.sinks.store import Store, build_key_commands
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.topics import Topic
from botsieve.streaming.ingest import start_ingest
from botsieve.streaming.intake import TopicIngestor
from botsieve.streaming.runner import ZERO_INTERVAL_TRIGGER, Job, Trigger
from botsieve.streaming.windows import WINDOW_WITH_CATEGORIES_SCHEMA, WINDOW_SCHEMA


class EventTimeDetector:
    """Classifies each IP's window once, when the watermark closes it.

    One aggregation feeds all outputs. Each closed window is appended to ``windows`` and writes
    ``stat_<ip>`` and, if flagged, ``bot_<ip>`` to ``registry``, timestamped at the window end. With
    ``console_rows``, windows also include their categories and are printed to the console.

    If ``store`` is set, accepted entries that are unexpired at the maximum event time seen are
    published with their remaining TTL. Live keys there are overwritten only with ``replace_live``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        settings: Settings = DEFAULTS,
        *,
        strict: bool = False,
        replace_live: bool = False,
        console_rows: int = 0,
        store: Store | None = None,
    ) -> None:
        schema = WINDOW_WITH_CATEGORIES_SCHEMA if console_rows else WINDOW_SCHEMA
        self.intake = TopicIngestor(spark, job_dir, strict=strict)
        self.windows = BatchTable(
            spark, f"{job_dir}/windows", f"{schema}, run_date date", time="window_end"
        )
        self.registry = RegistryLog(
            spark, f"{job_dir}/registry", replace_live=replace_live
        )
        self._spark = spark
        self._folder = job_dir
        self._settings = settings
        self._console_rows = console_rows
        self._replace_live = replace_live
        self._store = store

    def start(
        self,
        records: DataFrame,
        trigger: Trigger = ZERO_INTERVAL_TRIGGER,
        run_date: date | None = None,
    ) -> Job:
        """Start detection on a record stream, tagging windows with ``run_date`` (default today)."""
        run_date_col = F.lit((run_date or datetime.now(UTC).date()).isoformat()).cast(
            "date"
        )

        def publish_batch(
            closed_windows: DataFrame, batch_id: int, max_event_time: int | None
        ) -> None:
            self._publish(
                closed_windows.withColumn("run_date", run_date_col),
                batch_id,
                max_event_time,
            )

        return self.intake.start_with_windows(
            records, self._settings, publish_batch, trigger
        )

    def start_with_ingest(
        self, spool: SpoolFolder, topic: Topic, trigger: Trigger = ZERO_INTERVAL_TRIGGER
    ) -> Job:
        """Start the full pipeline: ingest a spool directory into a topic, then run detection."""
        ingest_job = start_ingest(
            self._spark, spool, topic, f"{self._folder}/ingest", trigger
        )
        return ingest_job.followed_by(
            lambda: self.start(topic.read_stream(self._spark), trigger), trigger
        )

    def _publish(
        self, closed_windows: DataFrame, batch_id: int, max_event_time: int | None
    ) -> None:
        metadata = self.windows.commit(batch_id, closed_windows)
        show_batch(self.windows, batch_id, self._console_rows)
        if metadata["earliest"] is None:
            self.registry.commit(batch_id, None)
            return
        candidates = build_registry_entries(
            self.windows.read_batches([batch_id]), self._settings
        )
        self.registry.write(batch_id, candidates, metadata["earliest"])
        if self._store:
            live_entries = get_live_entries(
                get_latest_entries(self.registry.read_batches([batch_id])),
                max_event_time,
            )
            commands = build_key_commands(
                live_entries, F.col("seconds_left"), replace_live=self._replace_live
            )
            self._store.send(commands, get_running_query_id(self._spark), batch_id)
