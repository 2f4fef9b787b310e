"""A side output for late events, so that they can be counted and merged in afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.stats import assign_windows
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import SCHEMAS
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    for_each_batch,
)
from botsieve.streaming.watermark import Watermark


class LateEventCollector:
    """Appends an event to ``late`` if its window closed before its batch started."""

    def __init__(
        self, spark: SparkSession, job_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        schema = f"{SCHEMAS['ad_events']}, watermark_at bigint, seconds_late bigint"
        self.late = BatchTable(spark, f"{job_dir}/late", schema)
        self._checkpoint = f"{job_dir}/checkpoint"
        self._settings = settings

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        return for_each_batch(events, self._collect, self._checkpoint, trigger)

    def _collect(self, events: DataFrame, batch_id: int) -> None:
        window_seconds = self._settings.window_seconds
        watermark = Watermark.before(batch_id, self.late, self._settings)
        late_events = (
            assign_windows(events, window_seconds)
            .filter(watermark.has_closed())
            .withColumn("watermark_at", watermark.column())
            .withColumn(
                "seconds_late",
                F.expr(f"try_subtract(watermark_at, window_start + {window_seconds})"),
            )
        )
        self.late.commit(
            batch_id, late_events, watermark=watermark.advanced_by(events).seconds
        )
