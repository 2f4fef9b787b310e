"""Queries that run the two streaming detectors over all available stored input."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.clock import DAY
from botsieve.functions.summaries import BOT_PREFIX, registry_key
from botsieve.operators.keyed_registry import merge_writes
from botsieve.operators.stats import WINDOW_COUNTS
from botsieve.plans.sql_parts import (
    ARRIVAL_WINDOW_EXPR,
    CLOSED_WINDOWS_CTE,
    LOG_MESSAGES_CTE,
    SUMMARY_EXPR,
    TOPIC_MESSAGES_CTE,
    build_accepted_writes_cte,
    verdicts,
    build_watermarks_cte,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.store import StorePreview
from botsieve.sizing import configure_task_size, get_input_bytes
from botsieve.sources.replay import Replay
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import read_table
from botsieve.sources.topics import FolderTopic, open_stored_topic
from botsieve.streaming.arrival_detector import ArrivalTimeDetector
from botsieve.streaming.event_detector import EventTimeDetector
from botsieve.streaming.intake import TopicIngestor
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from botsieve.workspace import new_folder_path


def arrival_time_detector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect bots per arrival-time window and return the final statistics and bot set members."""
    detector = ArrivalTimeDetector(
        spark, new_folder_path(spark, "arrival-detector"), settings
    )
    detector.start(open_stored_topic(spark, data_dir), AVAILABLE_NOW_TRIGGER).wait()
    return detector.members().select("set_name", "summary", "expires_at")


_CAPPED_ARRIVAL_VERDICTS = f"""{verdicts("unread", ARRIVAL_WINDOW_EXPR)},
capped AS (
    SELECT * EXCLUDE (categories) REPLACE (least(category_count, 11) AS category_count)
    FROM verdicts
)"""

FINAL_SETS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE}, unread AS (FROM usable), {_CAPPED_ARRIVAL_VERDICTS},
adds AS (
    SELECT unnest(CASE WHEN is_bot THEN ['statistics', 'bots'] ELSE ['statistics'] END) AS set_name,
           {SUMMARY_EXPR} AS summary, window_start + 10 AS written_at
    FROM capped
),
pauses AS (
    SELECT *, written_at - lag(written_at) OVER (PARTITION BY set_name ORDER BY written_at) AS pause
    FROM adds
),
lives AS (
    SELECT set_name, max(written_at) FILTER (pause IS NULL OR pause >= 600) AS emptied_at,
           max(written_at) + 600 AS expires_at
    FROM pauses GROUP BY set_name
)
SELECT DISTINCT set_name, summary, expires_at
FROM adds JOIN lives USING (set_name) WHERE written_at >= emptied_at
"""


def _run_resumed_detector(
    spark: SparkSession, data_dir: str, settings: Settings, group_id: str
) -> ArrivalTimeDetector:
    work_dir = new_folder_path(spark, "arrival-resume")
    detector = ArrivalTimeDetector(spark, work_dir, settings, group_id=group_id)
    commits = read_table(spark, data_dir, "offset_commits")
    detector.start(
        open_stored_topic(spark, data_dir), AVAILABLE_NOW_TRIGGER, commits
    ).wait()
    return detector


def arrival_detector_resume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    group_id: str = "detector",
) -> DataFrame:
    """Resume the arrival-time detector from a consumer group's offsets and return its verdicts."""
    detector = _run_resumed_detector(spark, data_dir, settings, group_id)
    return detector.verdicts.read().select(*WINDOW_COUNTS, "is_bot")


RESUMED_VERDICTS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE},
positions AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits WHERE group_id = 'detector' GROUP BY partition_id
),
unread AS (FROM usable JOIN positions USING (partition_id) WHERE msg_offset >= next_offset),
{_CAPPED_ARRIVAL_VERDICTS}
SELECT * FROM capped
"""


def commit_detector_offsets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    group_id: str = "detector",
) -> DataFrame:
    """Resume the arrival-time detector and return the group's offset progress per partition."""
    detector = _run_resumed_detector(spark, data_dir, settings, group_id)
    start_offsets = detector.start_positions.read().withColumnRenamed(
        "next_offset", "start_offset"
    )
    partitions = (
        read_table(spark, data_dir, "topic_records").select("partition_id").distinct()
    )
    return (
        detector.commits.read()
        .filter(F.col("group_id") == group_id)
        .groupBy("group_id", "partition_id")
        .agg(
            F.sum("records_read").alias("records_read"),
            F.max_by("next_offset", "commit_id").alias("next_offset"),
        )
        .join(start_offsets, "partition_id")
        .join(partitions, "partition_id")
        .select(
            "group_id", "partition_id", "start_offset", "records_read", "next_offset"
        )
    )


COMMITTED_PROGRESS_SQL = """
WITH committed AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits WHERE group_id = 'detector' GROUP BY partition_id
)
SELECT 'detector' AS group_id, partition_id,
       coalesce(committed.next_offset, max(msg_offset) + 1) AS start_offset,
       count(*) FILTER (msg_offset >= committed.next_offset) AS records_read,
       greatest(committed.next_offset, max(msg_offset) + 1) AS next_offset
FROM topic_records LEFT JOIN committed USING (partition_id)
GROUP BY partition_id, committed.next_offset
"""


def wall_clock_detector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the arrival-time detector using processing time.

    A backlog is received all at once, so it falls into a single window just before the current
    time. The command ``detect-by-arrival --wall-clock`` runs the same job against a live broker.
    """
    work_dir = new_folder_path(spark, "wall-clock-detector")
    detector = ArrivalTimeDetector(spark, work_dir, settings, wall_clock=True)
    detector.start(open_stored_topic(spark, data_dir), AVAILABLE_NOW_TRIGGER).wait()
    return detector.verdicts.read().select(*WINDOW_COUNTS, "is_bot")


def event_time_detector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect bots per event-time window on the topic and return the accepted registry writes."""
    detector = EventTimeDetector(
        spark, new_folder_path(spark, "event-detector"), settings
    )
    detector.start(
        open_stored_topic(spark, data_dir).read_stream(spark), AVAILABLE_NOW_TRIGGER
    ).wait()
    return detector.registry.read()


_REGISTRY_OF_CLOSED_WINDOWS = f"""{CLOSED_WINDOWS_CTE},
writes AS (
    SELECT unnest(CASE WHEN is_bot THEN ['stat_', 'bot_'] ELSE ['stat_'] END) || ip AS reg_key,
           window_start + 10 AS written_at, {SUMMARY_EXPR} AS summary, 600 AS ttl_seconds, 0 AS write_id
    FROM closed
), {build_accepted_writes_cte("writes")}"""

DETECTED_KEYS_SQL = f"""
WITH RECURSIVE {TOPIC_MESSAGES_CTE}, {_REGISTRY_OF_CLOSED_WINDOWS}
SELECT reg_key, written_at, summary, expires_at FROM accepted
"""


def event_detector_latest_write(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the event-time detector in last-write-wins mode and return each key's value history."""
    work_dir = new_folder_path(spark, "latest-write-detector")
    detector = EventTimeDetector(spark, work_dir, settings, replace_live=True)
    detector.start(
        open_stored_topic(spark, data_dir).read_stream(spark), AVAILABLE_NOW_TRIGGER
    ).wait()
    return detector.registry.history().drop("expires_at")


REPLACED_VALUES_SQL = f"""
WITH RECURSIVE {TOPIC_MESSAGES_CTE}, {_REGISTRY_OF_CLOSED_WINDOWS}
SELECT reg_key, written_at, summary,
       least(written_at + 600, lead(written_at) OVER (PARTITION BY reg_key ORDER BY written_at))
           AS valid_to
FROM writes
"""


def detect_into_shared_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the event-time detector's keys to a shared store and return all unexpired keys.

    The store is evaluated as of the latest event time. It is seeded with the registry snapshot
    merged with the key writes up to that time.
    """
    work_dir = new_folder_path(spark, "shared-store")
    records = open_stored_topic(spark, data_dir).read_stream(spark)
    # The detector reuses these events from work_dir instead of parsing the topic again.
    ingestor = TopicIngestor(spark, work_dir)
    ingestor.start(records, AVAILABLE_NOW_TRIGGER).wait()
    as_of = ingestor.events.read().selectExpr("max(unix_time)").first()[0]

    writes = read_table(spark, data_dir, "key_writes").filter(
        F.col("written_at") <= F.lit(as_of)
    )
    existing_entries = merge_writes(
        read_table(spark, data_dir, "registry_snapshot"), writes
    )
    origin = F.expr("if(write_id IS NULL, 'snapshot', 'key_writes')")
    store = StorePreview(spark, f"{work_dir}/store", as_of, origin="detector")
    store.entries.replace(existing_entries.withColumn("origin", origin))

    EventTimeDetector(spark, work_dir, settings, store=store).start(
        records, AVAILABLE_NOW_TRIGGER
    ).wait()
    return store.live().select("reg_key", "origin", "seconds_left")


SERVED_KEYS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE}, clock AS MATERIALIZED (SELECT max(unix_time) AS now FROM usable),
unheld AS MATERIALIZED (
    SELECT key_writes.* FROM key_writes LEFT JOIN registry_snapshot AS dump USING (reg_key)
    WHERE written_at <= (FROM clock) AND (dump.reg_key IS NULL OR written_at >= dump.expires_at)
),
foreign_keys AS (WITH RECURSIVE {build_accepted_writes_cte("unheld")} FROM accepted),
offers AS (
    SELECT reg_key, 'snapshot' AS origin, expires_at, 1 AS turn FROM registry_snapshot
    UNION ALL SELECT reg_key, 'key_writes', expires_at, 2 FROM foreign_keys
    UNION ALL SELECT reg_key, 'detector', expires_at, 3 FROM ({DETECTED_KEYS_SQL})
)
SELECT DISTINCT ON (reg_key) reg_key, origin, expires_at - (FROM clock) AS seconds_left
FROM offers WHERE expires_at IS NULL OR expires_at > (FROM clock) ORDER BY reg_key, turn
"""


def log_files_to_bot_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the pipeline from log files to the bot registry and aggregate writes per bot key."""
    work_dir = new_folder_path(spark, "chain")
    log_lines = read_table(spark, data_dir, "log_lines")
    detector = EventTimeDetector(spark, work_dir, settings)
    with configure_task_size(spark, get_input_bytes(log_lines)):
        spool = SpoolFolder.restore(log_lines, f"{work_dir}/spool")
        detector.start_with_ingest(
            spool, FolderTopic(f"{work_dir}/topic"), AVAILABLE_NOW_TRIGGER
        ).wait()
    bot_windows = detector.windows.read().filter("is_bot")
    attempted_writes = bot_windows.select(registry_key(BOT_PREFIX).alias("reg_key"))
    accepted_writes = detector.registry.read().filter(
        F.col("reg_key").startswith(BOT_PREFIX)
    )
    # After the union, written_at is null for attempted writes and set for accepted writes.
    return (
        attempted_writes.unionByName(accepted_writes, allowMissingColumns=True)
        .groupBy("reg_key")
        .agg(
            F.count_if(F.isnull("written_at")).alias("attempted_writes"),
            F.count("written_at").alias("accepted_writes"),
            F.min("written_at").alias("first_written_at"),
            F.max("expires_at").alias("last_expires_at"),
        )
        .filter("accepted_writes > 0")
    )


BOT_KEY_WRITES_SQL = f"""
WITH RECURSIVE {LOG_MESSAGES_CTE}, {_REGISTRY_OF_CLOSED_WINDOWS}
SELECT reg_key, count(*) AS attempted_writes, count(accepted.place) AS accepted_writes,
       min(written_at) AS first_written_at, max(expires_at) AS last_expires_at
FROM writes LEFT JOIN accepted USING (reg_key, written_at)
WHERE starts_with(reg_key, 'bot_') GROUP BY reg_key
"""


def event_detector_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the event-time detector once per arrival date, stopping and restarting between runs."""
    work_dir = new_folder_path(spark, "event-restart")
    replay = Replay(
        read_table(spark, data_dir, "topic_records"), DAY, f"{work_dir}/topic"
    )
    detector = EventTimeDetector(spark, work_dir, settings)
    for day in replay.releases():
        run_date = datetime.fromtimestamp(day, UTC).date()
        detector.start(replay.stream, AVAILABLE_NOW_TRIGGER, run_date).wait()
    return detector.windows.read().select(*WINDOW_COUNTS, "is_bot", "run_date")


DAILY_RUN_WINDOWS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE}, {build_watermarks_cte(DAY)}, {verdicts("(FROM batched WHERE NOT is_late)")}
SELECT verdicts.* EXCLUDE (categories), DATE '1970-01-01' + min(batch)::INTEGER AS run_date
FROM verdicts JOIN marks ON window_start + 10 <= mark_after GROUP BY ALL
"""
