"""Early alerts: report an IP as soon as it exceeds the event limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.categories import set_size
from botsieve.functions.messages import is_click
from botsieve.operators.stats import WINDOW_KEY, assign_windows
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable, SnapshotTable
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    for_each_batch,
)
from botsieve.streaming.watermark import Watermark

_ALERT_SCHEMA = """ip string, window_start bigint, event_id bigint, alerted_at timestamp,
    click_count bigint, category_count bigint"""
_OPEN_WINDOW_SCHEMA = """ip string, window_start bigint, event_id bigint, arrived_at timestamp,
    category_id bigint, is_click boolean"""


class EarlyAlerter:
    """Appends one row to ``alerts`` for the event that takes a window past the event limit.

    The state is the first ``limit + 1`` events of each open window. A window that has them all has
    raised its alert, and closed windows take no more events. Every task cuts a flood down to these
    few before the shuffle, provided they are within Spark's ``windowGroupLimitThreshold`` (1,000).
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        if settings.limits.events is None:
            raise ValueError("early alerts need an event limit")
        self.alerts = BatchTable(spark, f"{job_dir}/alerts", _ALERT_SCHEMA)
        self.open_windows = SnapshotTable(
            spark, f"{job_dir}/open-windows", _OPEN_WINDOW_SCHEMA
        )
        self._checkpoint = f"{job_dir}/checkpoint"
        self._settings = settings
        self._alerting_place = settings.limits.events + 1

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        windowed_df = assign_windows(events, self._settings.window_seconds).withColumn(
            "is_click", is_click()
        )
        projected_df = windowed_df.select("unix_time", *self.open_windows.schema.names)
        return for_each_batch(projected_df, self._process, self._checkpoint, trigger)

    def _process(self, events: DataFrame, batch_id: int) -> None:
        prev_watermark = Watermark.before(batch_id, self.open_windows, self._settings)
        next_watermark = prev_watermark.advanced_by(events)
        new_events = events.filter(~prev_watermark.has_closed()).withColumn(
            "batch_id", F.lit(batch_id)
        )
        prev_state = self.open_windows.read_batches([batch_id - 1] if batch_id else [])
        window_spec = Window.partitionBy(*WINDOW_KEY).orderBy(
            "batch_id", "arrived_at", "event_id"
        )
        ranked_events = (
            prev_state.unionByName(new_events.drop("unix_time"))
            .withColumn("place", F.row_number().over(window_spec))
            .filter(F.col("place") <= self._alerting_place)
        )
        self.alerts.commit(batch_id, self._alerts(ranked_events, batch_id))
        next_state = ranked_events.filter(~next_watermark.has_closed())
        self.open_windows.commit(batch_id, next_state, watermark=next_watermark.seconds)

    def _alerts(self, ranked_events: DataFrame, batch_id: int) -> DataFrame:
        crosses_limit = F.expr(
            f"bool_or(place = {self._alerting_place} AND batch_id = {batch_id})"
        )
        return (
            ranked_events.withColumn(
                "passes_now", crosses_limit.over(Window.partitionBy(*WINDOW_KEY))
            )
            .filter("passes_now")
            .groupBy(*WINDOW_KEY)
            .agg(
                F.max_by("event_id", "place").alias("event_id"),
                F.max_by("arrived_at", "place").alias("alerted_at"),
                F.count_if("is_click").alias("click_count"),
                set_size(F.collect_set("category_id")).alias("category_count"),
            )
        )
