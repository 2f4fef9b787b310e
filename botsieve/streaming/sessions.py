"""Compute the detector's statistics over session windows instead of tumbling windows.

Each task merges its events into sessions before the shuffle, and the state of an open session
holds only its counters and distinct categories.

A session may cross the boundary of the supported time range (see ``strays``). Each in-range event
near the boundary therefore adds an ``awaited`` count of 1 to the out-of-range state, and the
partial session that Spark emits subtracts those counts. Until then, the out-of-range part of the
session stays open.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.categories import set_size
from botsieve.functions.clock import floor_to
from botsieve.operators.stats import COUNTERS, count_events, build_event_counters
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.streaming.runner import ZERO_INTERVAL_TRIGGER, Job, Trigger
from botsieve.streaming.strays import (
    clock_to_epoch_seconds,
    for_closed_rows,
    is_in_time_range,
    with_watermark,
)
from botsieve.streaming.windows import COUNTS_SCHEMA


def _aggregate_in_range_sessions(
    events: DataFrame, pause: int, settings: Settings
) -> DataFrame:
    return (
        with_watermark(events, settings)
        .filter(is_in_time_range(clock_to_epoch_seconds("clock")))
        .groupBy("ip", F.session_window("clock", f"{pause} seconds"))
        .agg(
            F.min("unix_time").alias("first_time"),
            F.max("unix_time").alias("last_time"),
            *count_events(),
            F.collect_set("category_id").alias("categories"),
            (-F.count_if(~is_in_time_range(F.col("unix_time"), pause))).alias(
                "awaited"
            ),
        )
        .withColumn("is_stray", F.col("awaited") != 0)
        .drop("session_window")
    )


def _select_out_of_range_events(events: DataFrame, pause: int) -> DataFrame:
    event_time = F.col("unix_time")
    is_out_of_range = ~is_in_time_range(event_time)
    return events.filter(~is_in_time_range(event_time, pause)).select(
        "ip",
        event_time,
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        *(
            F.when(is_out_of_range, count).alias(name)
            for name, count in build_event_counters().items()
        ),
        F.when(is_out_of_range, F.array("category_id")).alias("categories"),
        (~is_out_of_range).cast("bigint").alias("awaited"),
        F.try_add(event_time, F.lit(pause)).alias("closes_at"),
    )


def _merge_partial_sessions(parts: DataFrame) -> DataFrame:
    """Merge partial sessions into one row per ``ip`` and ``run``."""
    sum_exprs = (
        f"sum(if(place > 0, 0, {name})) AS {name}" for name in (*COUNTERS, "awaited")
    )
    return (
        parts.selectExpr("*", "posexplode_outer(categories) AS (place, category_id)")
        .groupBy("ip", "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *map(F.expr, sum_exprs),
            F.collect_set("category_id").alias("categories"),
        )
        .drop("run")
    )


def _aggregate_out_of_range_sessions(parts: DataFrame, pause: int) -> DataFrame:
    """Merge partial sessions separated by at most ``pause`` seconds.

    Parts that start in the same ``pause``-sized bucket always share a session, so they are
    pre-aggregated and only the buckets need sorting.
    """
    buckets = _merge_partial_sessions(
        parts.withColumn("run", floor_to("first_time", pause))
    )
    window_spec = Window.partitionBy("ip").orderBy("first_time")
    prev_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.try_subtract("first_time", prev_end) <= pause
    marked_buckets = buckets.withColumn(
        "opens_at", F.when(is_within_gap, None).otherwise(F.col("first_time"))
    )
    sessions = _merge_partial_sessions(
        marked_buckets.withColumn("run", F.max("opens_at").over(window_spec))
    )
    closes_at = F.when(F.col("awaited") == 0, F.try_add("last_time", F.lit(pause)))
    return sessions.withColumn("closes_at", closes_at)


class SessionRecorder:
    """Appends each session to ``sessions`` once the watermark passes the end of its inactivity gap.

    A session ends only after a gap longer than ``gap_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        settings: Settings = DEFAULTS,
        gap_seconds: int = 60,
    ) -> None:
        schema = f"ip string, first_time bigint, last_time bigint, {COUNTS_SCHEMA}"
        self.sessions = BatchTable(spark, f"{job_dir}/sessions", schema)
        self._checkpoint = f"{job_dir}/checkpoint"
        self._settings = settings
        self._pause = gap_seconds

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        return for_closed_rows(
            _aggregate_in_range_sessions(events, self._pause, self._settings),
            _select_out_of_range_events(events, self._pause),
            partial(_aggregate_out_of_range_sessions, pause=self._pause),
            self._store,
            self._settings,
            self._checkpoint,
            trigger,
        )

    def _store(
        self, sessions: DataFrame, batch_id: int, max_event_time: int | None
    ) -> None:
        self.sessions.commit(
            batch_id, sessions.withColumn("category_count", set_size("categories"))
        )
