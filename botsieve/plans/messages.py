"""Ingestion queries over log files, topic records and their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis.log_files import audit_files, find_duplicate_files
from botsieve.analysis.topic_health import (
    audit_partitions,
    compute_consumer_lag,
    find_strict_mode_failures,
)
from botsieve.batch.publishing import republish_events
from botsieve.batch.redrive import Redrive
from botsieve.operators.parsing import has_message, invalid_messages, parse_messages
from botsieve.plans.sql_parts import (
    EVENTS_CTE,
    LOG_MESSAGES_CTE,
    TOPIC_MESSAGES_CTE,
    UNFRAMED_LINE_EXPR,
)
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import read_events, read_table
from botsieve.sources.topics import FolderTopic, open_stored_topic
from botsieve.streaming.ingest import start_ingest
from botsieve.streaming.intake import QUARANTINE_SCHEMA, TopicIngestor
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from botsieve.workspace import new_folder_path


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived log files into a topic and return the published messages."""
    work_dir = new_folder_path(spark, "ingest")
    spool = SpoolFolder.restore(
        read_table(spark, data_dir, "log_lines"), f"{work_dir}/spool"
    )
    topic = FolderTopic(f"{work_dir}/topic")
    start_ingest(spark, spool, topic, work_dir, AVAILABLE_NOW_TRIGGER).wait()
    return topic.read(spark).selectExpr(
        "origin AS file_name", "string(msg_value) AS message"
    )


PUBLISHED_LINES_SQL = (
    f"SELECT file_name, {UNFRAMED_LINE_EXPR} AS message FROM log_lines"
)


def audit_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log file's JSON array framing and count its valid, empty and invalid lines."""
    return audit_files(read_table(spark, data_dir, "log_lines"))


FILE_AUDIT_SQL = f"""
WITH {LOG_MESSAGES_CTE}
SELECT file_name, count(*) AS line_count,
       starts_with(arg_min(line_text, line_no), '[')
           AND ends_with(arg_max(line_text, line_no), ']') AS is_framed,
       count(*) FILTER (text = '') AS empty_lines,
       count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (text <> '' AND NOT is_valid) AS invalid_lines,
       min(unix_time) FILTER (is_valid) AS first_time,
       max(unix_time) FILTER (is_valid) AS last_time
FROM parsed GROUP BY file_name
"""


def find_resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log files resent under another name, which would be double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "log_lines"))


RESENT_FILES_SQL = """
WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, min(landed_at) AS landed_at
    FROM log_lines GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_name,
       len(content) AS line_count
FROM files QUALIFY file_name <> original_name
"""


def archive_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of typed events, quarantining invalid messages."""
    ingestor = TopicIngestor(spark, new_folder_path(spark, "archive"))
    ingestor.start(
        open_stored_topic(spark, data_dir).read_stream(spark), AVAILABLE_NOW_TRIGGER
    ).wait()
    return ingestor.events.read().drop("unix_time", "arrived_at")


ARCHIVED_EVENTS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE}
SELECT partition_id, msg_offset,
       CASE WHEN unix_time BETWEEN -62135596800 AND 253402300799
            THEN make_timestamptz(unix_time * 1000000) END AS event_time,
       category_id, ip, event_type
FROM usable
"""


def parse_messages_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty message into four fields, using null for missing or invalid values."""
    messages = read_table(spark, data_dir, "topic_records").filter(has_message())
    return parse_messages(messages).select(
        "partition_id",
        "msg_offset",
        "is_object",
        "unix_time",
        "category_id",
        "ip",
        "event_type",
    )


NULLABLE_FIELDS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE}
SELECT partition_id, msg_offset, document IS NOT NULL AS is_object,
       unix_time, category_id, ip, event_type
FROM parsed WHERE octet_length(msg_value) > 0
"""


def parse_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset at which a strict-mode job would fail in each partition.

    To raise an error instead, use ``valid_events`` with ``fail_on_invalid``, or a ``strict`` job.
    """
    return find_strict_mode_failures(read_table(spark, data_dir, "topic_records"))


STRICT_HALTS_SQL = f"""
WITH {TOPIC_MESSAGES_CTE},
halted AS (
    SELECT *, octet_length(msg_value) > 0 AND NOT is_valid AS halts,
           min(msg_offset) FILTER (halts) OVER (PARTITION BY partition_id) AS halt_offset
    FROM parsed
)
SELECT partition_id, halt_offset,
       count(*) FILTER (is_valid AND coalesce(msg_offset < halt_offset, true)) AS parsed_events,
       count(*) FILTER (msg_offset > halt_offset) AS waiting_records,
       count(*) FILTER (halts) AS invalid_messages
FROM halted GROUP BY ALL
"""


def _populate_quarantine(spark: SparkSession, data_dir: str) -> BatchTable:
    quarantine = BatchTable(
        spark, new_folder_path(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    quarantine.commit(0, invalid_messages(read_table(spark, data_dir, "topic_records")))
    return quarantine


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's invalid messages with their position, the reason and their bytes."""
    return _populate_quarantine(spark, data_dir).read()


QUARANTINED_MESSAGES_SQL = f"""
WITH {TOPIC_MESSAGES_CTE},
rejected AS (
    SELECT *, CASE WHEN document IS NULL THEN NULL WHEN unix_time IS NULL THEN 'unix_time'
                   WHEN category_id IS NULL THEN 'category_id' WHEN ip IS NULL THEN 'ip'
                   ELSE 'type' END AS bad_field
    FROM parsed WHERE octet_length(msg_value) > 0 AND NOT is_valid
)
SELECT partition_id, msg_offset,
       CASE WHEN document IS NULL THEN 'not_object'
            WHEN (document ->> bad_field) IS NULL THEN 'missing_field'
            ELSE 'wrong_type' END AS reason,
       bad_field, msg_value
FROM rejected
"""


def audit_topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for skew, missing offsets, empty payloads and arrival-time gaps."""
    return audit_partitions(read_table(spark, data_dir, "topic_records"))


PARTITION_AUDIT_SQL = """
WITH steps AS (
    SELECT *, coalesce(octet_length(msg_value), 0) AS size,
           msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset)
               AS step,
           epoch_us(arrived_at)
               - lag(epoch_us(arrived_at)) OVER (PARTITION BY partition_id ORDER BY arrived_at)
               AS pause
    FROM topic_records
)
SELECT partition_id, count(*) AS record_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (size = 0) AS empty_records,
       sum(size)::BIGINT AS payload_bytes, max(pause) // 1000 AS longest_pause_ms
FROM steps GROUP BY partition_id
"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag for each consumer group and partition."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "offset_commits"),
    )


CONSUMER_LAG_SQL = """
WITH positions AS (
    SELECT groups.group_id, ends.partition_id, committed IS NOT NULL AS has_commit,
           coalesce(committed, end_offset) AS next_offset
    FROM (SELECT DISTINCT group_id FROM offset_commits) AS groups
    JOIN (
        SELECT partition_id, max(msg_offset) + 1 AS end_offset FROM topic_records GROUP BY ALL
    ) AS ends ON true
    LEFT JOIN (
        SELECT group_id, partition_id, arg_max(next_offset, commit_id) AS committed
        FROM offset_commits GROUP BY ALL
    ) USING (group_id, partition_id)
)
SELECT group_id, partition_id, has_commit, next_offset,
       count(*) FILTER (msg_offset >= next_offset) AS lag_records,
       floor(epoch(min(arrived_at) FILTER (msg_offset >= next_offset)))::BIGINT AS oldest_unread_at
FROM positions JOIN topic_records USING (partition_id)
GROUP BY group_id, partition_id, has_commit, next_offset
"""


def replay_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived events as JSON messages and read them back from the topic."""
    topic = FolderTopic(new_folder_path(spark, "replay"))
    republish_events(read_events(spark, data_dir), topic)
    published = topic.read(spark)
    return published.selectExpr(
        "bigint(origin) AS event_id", "string(msg_value) AS message"
    )


REPLAYED_MESSAGES_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id,
       json_object('unix_time', unix_time, 'category_id', category_id, 'ip', ip,
                   'type', event_type)::VARCHAR AS message
FROM usable
"""


def redrive_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mend the invalid messages that still hold a whole event, publish them and list the events."""
    work_dir = new_folder_path(spark, "redrive")
    redrive = Redrive(spark, work_dir, _populate_quarantine(spark, data_dir))
    redrive.run(FolderTopic(f"{work_dir}/topic"))
    return redrive.recovered.read()
