"""Supporting streaming jobs for the detectors, run over the event archive until caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.clock import HOUR
from botsieve.operators.events import filter_usable_events
from botsieve.plans.sql_parts import (
    COUNT_EXPRS,
    EVENTS_CTE,
    IS_BOT_EXPR,
    build_floor_expr,
    verdicts,
    build_watermarks_cte,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sizing import configure_task_size, get_input_bytes
from botsieve.sources.replay import Replay
from botsieve.sources.tables import read_table, stream_events, stream_table
from botsieve.streaming.alerts import EarlyAlerter
from botsieve.streaming.gate import EventRouter
from botsieve.streaming.late_events import LateEventCollector
from botsieve.streaming.repeats import EventDeduplicator
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER, Job, Trigger
from botsieve.streaming.sessions import SessionRecorder
from botsieve.streaming.totals import TotalsAggregator
from botsieve.streaming.windows import SlidingDetector, WindowRecorder
from botsieve.workspace import new_folder_path


def _replay_hourly(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame], Job]
) -> None:
    """Replay the archive's valid events through a job, one micro-batch per arrival hour."""
    replay = Replay(
        read_table(spark, data_dir, "ad_events"), HOUR, new_folder_path(spark, "hours")
    )
    with configure_task_size(spark, replay.peak_bytes()), start(
        filter_usable_events(replay.stream)
    ) as job:
        for _ in replay.releases():
            job.catch_up()


def _run_backlog(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame, Trigger], Job]
) -> None:
    """Run a job over the archive's valid events in a single micro-batch."""
    events_df = stream_events(spark, data_dir)
    with configure_task_size(
        spark, get_input_bytes(read_table(spark, data_dir, "ad_events"))
    ):
        start(events_df, AVAILABLE_NOW_TRIGGER).wait()


def stream_window_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay hourly batches, emitting each window's statistics once the watermark closes it."""
    recorder = WindowRecorder(spark, new_folder_path(spark, "windows"), settings)
    _replay_hourly(spark, data_dir, recorder.start)
    return recorder.windows.read().drop("category_count", "is_bot")


CLOSED_WINDOW_STATS_SQL = f"""
WITH {EVENTS_CTE}, {build_watermarks_cte(HOUR)}, {verdicts("(FROM batched WHERE NOT is_late)")}
SELECT ip, window_start, window_start + 10 AS window_end, event_count, click_count, view_count,
       categories
FROM verdicts WHERE window_end <= (SELECT max(mark_after) FROM marks)
"""


def stream_late_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Capture the late events that the watermark would drop from hourly batches."""
    collector = LateEventCollector(
        spark, new_folder_path(spark, "late-events"), settings
    )
    _replay_hourly(spark, data_dir, collector.start)
    return collector.late.read().select(
        "event_id", "ip", "unix_time", "watermark_at", "seconds_late"
    )


LATE_EVENTS_SQL = f"""
WITH {EVENTS_CTE}, {build_watermarks_cte(HOUR)}
SELECT event_id, ip, unix_time, mark_before AS watermark_at,
       mark_before - (window_start + 10) AS seconds_late
FROM batched WHERE is_late
"""


def stream_early_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Raise one alert for the event that takes an address past the event limit."""
    alerter = EarlyAlerter(spark, new_folder_path(spark, "alerts"), settings)
    alerter.start(stream_events(spark, data_dir), AVAILABLE_NOW_TRIGGER).wait()
    return alerter.alerts.read()


EARLY_ALERTS_SQL = f"""
WITH {EVENTS_CTE},
first_events AS (
    SELECT *,
           row_number() OVER (PARTITION BY ip, window_start ORDER BY arrived_at, event_id) AS place
    FROM usable QUALIFY place <= 11
)
SELECT ip, window_start, arg_max(event_id, place) AS event_id,
       arg_max(arrived_at, place) AS alerted_at, count(*) FILTER (is_click) AS click_count,
       count(DISTINCT category_id) AS category_count
FROM first_events GROUP BY ip, window_start HAVING count(*) = 11
"""


def stream_sliding_bots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the rules to sliding windows that start every five seconds."""
    detector = SlidingDetector(spark, new_folder_path(spark, "sliding"), settings)
    _run_backlog(spark, data_dir, detector.start)
    return detector.bots.read()


SLIDING_BOTS_SQL = f"""
WITH {EVENTS_CTE},
overlapping AS (
    SELECT * REPLACE ({build_floor_expr("unix_time", 5)} - unnest([0, 5]) AS window_start) FROM usable
)
SELECT ip, window_start, {COUNT_EXPRS}
FROM overlapping WHERE window_start <= (SELECT max(unix_time) - 20 FROM usable)
GROUP BY ALL HAVING {IS_BOT_EXPR}
"""


def stream_ip_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute statistics per session, using a one-minute inactivity gap."""
    recorder = SessionRecorder(spark, new_folder_path(spark, "sessions"), settings)
    _run_backlog(spark, data_dir, recorder.start)
    return recorder.sessions.read()


CLOSED_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
pauses AS (
    SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS pause
    FROM usable
),
visits AS (
    SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY ip ORDER BY unix_time) AS visit
    FROM pauses
)
SELECT ip, min(unix_time) AS first_time, max(unix_time) AS last_time, {COUNT_EXPRS}
FROM visits GROUP BY ip, visit HAVING last_time <= (SELECT max(unix_time) - 70 FROM usable)
"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream so that each event is stored exactly once."""
    deduplicator = EventDeduplicator(spark, new_folder_path(spark, "repeats"))
    deduplicator.start(
        stream_table(spark, data_dir, "ad_events"), AVAILABLE_NOW_TRIGGER
    ).wait()
    return deduplicator.events()


DISTINCT_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM ad_events"


def stream_registry_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block events from IPs in the bot registry snapshot and return the blocked events."""
    router = EventRouter(spark, new_folder_path(spark, "gate"))
    snapshot_df = read_table(spark, data_dir, "registry_snapshot")
    router.start(
        stream_table(spark, data_dir, "ad_events"), snapshot_df, AVAILABLE_NOW_TRIGGER
    ).wait()
    return router.blocked().select("event_id", "ip", "summary", "expires_at")


GATED_EVENTS_SQL = """
SELECT event_id, ip, summary, expires_at
FROM ad_events JOIN registry_snapshot ON reg_key = 'bot_' || ip
WHERE expires_at IS NULL OR expires_at::HUGEINT * 1000000 > epoch_us(arrived_at)
"""


def stream_ip_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lifetime statistics per IP from hourly batches."""
    aggregator = TotalsAggregator(spark, new_folder_path(spark, "totals"))
    _replay_hourly(spark, data_dir, aggregator.start)
    return aggregator.totals.read()


LIFETIME_TOTALS_SQL = f"""
WITH {EVENTS_CTE}
SELECT ip, {COUNT_EXPRS}, min(unix_time) AS first_seen, max(unix_time) AS last_seen,
       last(category_id ORDER BY unix_time, event_id) AS last_category_id
FROM usable GROUP BY ip
"""
