"""Arrival-time detector: windows messages by arrival time and writes to two sets with TTLs."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.clock import arrival_seconds, floor_to
from botsieve.functions.summaries import BOT_SET, STATISTICS_SET, window_summary
from botsieve.operators.parsing import validate_messages
from botsieve.operators.set_registry import get_current_members, get_live_members
from botsieve.settings import DEFAULTS, Endpoints, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sinks.offset_log import OffsetLog
from botsieve.sinks.set_table import SetPublisher, SetLog
from botsieve.sinks.store import Store
from botsieve.sinks.verdict_table import VerdictTable
from botsieve.sources.topics import Topic, get_group_offsets
from botsieve.streaming.intake import QUARANTINE_SCHEMA
from botsieve.streaming.runner import (
    Job,
    Trigger,
    with_cached_batch,
    processing_time_trigger,
    for_each_batch,
    run_writes_concurrently,
)


class ArrivalTimeDetector:
    """Classifies windows as soon as they have events. Event time is ignored, so no event is late.

    Arrival time is the broker timestamp or, with ``wall_clock``, the batch interval in which the
    job received the message. All state lives in the job's tables: if a window spans batches, each
    batch merges its events into ``verdicts`` and replaces the window's entries in ``statistics``
    and ``bots``, so results are independent of batch boundaries. The batch's offsets are then
    appended to ``commits`` under ``group_id``.

    If ``store`` is set, a window's summary is published when a later record arrives, when the job
    is idle and the wall clock has passed the window end, or when a run over a backlog finishes.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        settings: Settings = DEFAULTS,
        *,
        group_id: str = Endpoints.group,
        wall_clock: bool = False,
        strict: bool = False,
        store: Store | None = None,
    ) -> None:
        if wall_clock and settings.window_seconds % settings.batch_seconds:
            raise ValueError(
                "by the wall clock, the batch interval must divide the window"
            )
        self.quarantine = BatchTable(spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA)
        self.verdicts = VerdictTable(
            spark, f"{job_dir}/verdicts", settings, capped=True
        )
        self.statistics = SetLog(
            spark, f"{job_dir}/sets", STATISTICS_SET, settings.statistics_ttl
        )
        self.bots = SetLog(spark, f"{job_dir}/sets", BOT_SET, settings.bot_ttl)
        self.commits = OffsetLog(spark, f"{job_dir}/commits", group_id)
        self.start_positions = BatchTable(
            spark,
            f"{job_dir}/start-positions",
            "partition_id bigint, next_offset bigint",
        )
        self._spark = spark
        self._folder = job_dir
        self._settings = settings
        self._wall_clock = wall_clock
        self._strict = strict
        self._store = store
        self._delivery: SetPublisher | None = None
        self._last_batch = -1

    def start(
        self,
        topic: Topic,
        trigger: Trigger | None = None,
        commits: DataFrame | None = None,
    ) -> Job:
        """Start detection on a topic, triggering once per batch interval by default.

        ``commits`` supplies the consumer group's existing offset commits to resume from. It applies
        only on the first start; afterwards the job resumes from its own offsets.
        """
        if commits is not None and not self.verdicts.has(0):
            committed_offsets = get_group_offsets(commits, self.commits.group_id)
            self.start_positions.commit(0, topic.start_positions(committed_offsets))
            self.commits.begin(commits, self.start_positions.read())
        start_offsets = (
            self.start_positions.read() if self.start_positions.has(0) else None
        )
        # Batches fire at interval ends. Spark checkpoints the batch time, so replays keep the tick.
        tick = floor_to(
            F.unix_seconds(F.current_timestamp()), self._settings.batch_seconds
        )
        records = (
            topic.read_stream(self._spark, start_offsets)
            .drop("msg_key")
            .withColumn("tick", tick)
        )
        validated_df = validate_messages(records, fail_on_invalid=self._strict)
        if self._store:
            set_logs = (self.statistics, self.bots)
            path = f"{self._folder}/deliveries"
            self._delivery = SetPublisher(set_logs, path, self._store, self._settings)
            self._last_batch = min(log.next_batch_id() for log in set_logs) - 1
        trigger = trigger or processing_time_trigger(self._settings.batch_seconds)
        job = for_each_batch(
            validated_df,
            with_cached_batch(self._process),
            f"{self._folder}/checkpoint",
            trigger,
        )
        return Job(*job.queries, when_idle=self._flush) if self._store else job

    def members(self, instant: int | None = None) -> DataFrame:
        """Return both sets' members as of ``instant`` (epoch seconds), or of their last write."""
        entries = self.statistics.last_adds(instant).unionByName(
            self.bots.last_adds(instant)
        )
        if instant is None:
            return get_current_members(entries, self._settings)
        return get_live_members(entries, instant, self._settings)

    def _arrival(self, last_tick: int | None) -> Column:
        if not self._wall_clock:
            return arrival_seconds()
        received_at = F.col("tick") - 1
        if last_tick is None:
            return received_at
        # A delayed batch spans several intervals, so use the broker timestamp to tell them apart.
        is_recent = arrival_seconds() >= last_tick - self._settings.batch_seconds
        return F.least(
            F.when(is_recent, F.greatest(arrival_seconds(), F.lit(last_tick))),
            received_at,
        )

    def _process(self, records: DataFrame, batch_id: int) -> None:
        last_tick = self.verdicts.note(batch_id - 1).get("tick")
        timestamped_df = records.withColumn("arrival", self._arrival(last_tick))
        time_bounds = timestamped_df.selectExpr(
            "min(arrival)", "max(arrival)", "max(tick)"
        )
        min_arrival, max_arrival, tick = time_bounds.first()
        events = timestamped_df.filter("is_event")
        self.verdicts.merge_events(
            batch_id, events, "arrival", min_arrival, tick=tick or last_tick
        )
        summaries, bot_summaries = self._adds(batch_id)
        run_writes_concurrently(
            self._spark,
            lambda: self.statistics.add(batch_id, summaries),
            lambda: self.bots.add(batch_id, bot_summaries),
            lambda: self.quarantine.commit(batch_id, records.filter("is_invalid")),
        )
        self._last_batch = batch_id
        if self._delivery and max_arrival is not None:
            self._delivery.deliver(batch_id, tick if self._wall_clock else max_arrival)
        self.commits.advance(batch_id, records)

    def _adds(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return a batch's statistics and bot set updates. A null summary retracts a bot entry."""
        window_end = F.col("window_start") + self._settings.window_seconds
        latest_verdicts = self.verdicts.newest_in([batch_id])
        summaries = latest_verdicts.withColumns(
            {"written_at": window_end, "summary": window_summary()}
        )
        bot_updates = summaries.filter("is_bot OR was_bot")
        return summaries, bot_updates.withColumn(
            "summary", F.expr("if(is_bot, summary, NULL)")
        )

    def _flush(self, has_ended: bool) -> None:
        batch_id = self._last_batch
        last_window_end = self.statistics.note(batch_id).get("reach")
        if last_window_end is not None and (
            has_ended or last_window_end <= time.time()
        ):
            self._delivery.deliver(batch_id, last_window_end)
