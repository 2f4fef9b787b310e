"""Tests for ingesting spool files into a topic and archiving it. Malformed lines are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from botsieve.sources.spool import SpoolFolder
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.ingest import start_ingest
from botsieve.streaming.intake import TopicIngestor
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from tests.support import (
    ParquetStreamSource,
    fail_once,
    make_df,
    epoch_to_datetime,
    message,
    rows,
)


@pytest.fixture
def spool(tmp_path):
    (tmp_path / "spool").mkdir()
    return tmp_path / "spool"


@pytest.fixture
def ingest(spark, tmp_path, spool):
    """Return a function that ingests all available files and returns every record in the topic."""
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_ingest(job_name="job"):
        source = SpoolFolder(str(spool), max_files_per_batch=1)
        start_ingest(
            spark, source, topic, str(tmp_path / job_name), AVAILABLE_NOW_TRIGGER
        ).wait()
        offset_rows = rows(topic.read(spark), "partition_id", "msg_offset", "msg_key")
        assert len(set(offset_rows)) == len(offset_rows) and all(
            key is None for *_, key in offset_rows
        )
        return rows(topic.read(spark).selectExpr("origin", "string(msg_value)"))

    return run_ingest


def test_each_file_is_published_once_and_left_in_place(spool, ingest):
    (spool / "a b+%20.json").write_bytes("[größe,\n\nwindows,\r\nlast]".encode())
    (spool / ".still-uploading").write_text("[half")
    first_file_records = [
        ("a b+%20.json", text) for text in ("", "größe", "last", "windows,\r")
    ]
    assert ingest() == first_file_records

    (spool / "old.json").write_text("[]")
    os.utime(spool / "old.json", (1_000, 1_000))
    assert ingest() == ingest() == [*first_file_records, ("old.json", "")]
    assert len(list(spool.iterdir())) == 3


@pytest.mark.parametrize("after_publishing", [False, True])
def test_lines_are_published_exactly_once_after_failure(
    spool, ingest, monkeypatch, after_publishing
):
    for filename in "ab":
        (spool / filename).write_text("[1]")
    fail_once(monkeypatch, FolderTopic, "publish", after=after_publishing)
    with pytest.raises(StreamingQueryException):
        ingest()
    assert ingest() == [("a", "1"), ("b", "1")]


def test_second_job_is_not_deduplicated_as_replay_of_first(spool, ingest):
    (spool / "a").write_text("[1]")
    ingest("first")
    assert ingest("second") == [("a", "1"), ("a", "1")]


def test_restore_preserves_line_order_and_splits_large_logs(spark, tmp_path):
    line_numbers = [3, 10**6, 1, 10**6 + 1, 2]
    lines = [
        ("a", line_number, str(line_number), epoch_to_datetime(0))
        for line_number in line_numbers
    ]
    SpoolFolder.restore(make_df(spark, "log_lines", lines), str(tmp_path / "logs"))
    file_contents = [file.read_text() for file in sorted(tmp_path.glob("logs/*/*.txt"))]
    assert file_contents == ["1\n2\n3\n", "1000000\n1000001\n"]


def test_ingestor_resumes_and_quarantines_invalid_messages(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "topic", "topic_records")
    for messages in ([message(5), "", "{broken"], [message(10**15), "{}"]):
        source.send(*messages)
        ingestor = TopicIngestor(spark, str(tmp_path / "job"))
        ingestor.start(source.stream, AVAILABLE_NOW_TRIGGER).wait()
    archived_rows = rows(
        ingestor.events.read(), "msg_offset", "event_time", "unix_time"
    )
    assert archived_rows == [(0, epoch_to_datetime(5), 5), (3, None, 10**15)]
    quarantined_rows = rows(
        ingestor.quarantine.read(), "msg_offset", "reason", "msg_value"
    )
    assert quarantined_rows == [
        (2, "not_object", b"{broken"),
        (4, "missing_field", b"{}"),
    ]


def test_strict_mode_fails_on_invalid_message_without_writing_batch(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "topic", "topic_records")
    source.send(message(5), "{broken")
    ingestor = TopicIngestor(spark, str(tmp_path / "job"), strict=True)
    with pytest.raises(StreamingQueryException, match="invalid message"):
        ingestor.start(source.stream, AVAILABLE_NOW_TRIGGER).wait()
    assert rows(ingestor.events.read()) == []
