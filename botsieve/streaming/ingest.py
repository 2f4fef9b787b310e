"""Log ingestion: publish files from a spool directory to a topic, one message per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.parsing import unframe_lines
from botsieve.session import get_running_query_id
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.topics import Topic
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    for_each_batch,
)


def start_ingest(
    spark: SparkSession,
    spool: SpoolFolder,
    topic: Topic,
    job_dir: str,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> Job:
    """Strip array framing and publish every line of each new file, even malformed or empty ones.

    The checkpoint in ``job_dir`` marks a file as processed once its lines are published. Source
    files are not moved or deleted.
    """

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        topic.publish(messages, sender=get_running_query_id(spark), batch_id=batch_id)

    lines = unframe_lines(spool.read_stream(spark))
    messages = lines.selectExpr("msg_value", "file_name AS origin")
    return for_each_batch(messages, publish_batch, f"{job_dir}/checkpoint", trigger)
