"""Tests for the event-time detector across multiple batches, restarts and failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from botsieve import Settings
from botsieve.sinks.registry_table import RegistryLog
from botsieve.sinks.store import OutboxStore, RedisStore
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.event_detector import EventTimeDetector
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from tests.stand_ins import read_logged_calls, replay_redis_commands
from tests.support import (
    ParquetStreamSource,
    fail_once,
    make_log_text,
    message,
    rows,
    summary,
)


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "topic", "topic_records")


@pytest.fixture
def run(spark, tmp_path, feed):
    """Return a function that runs a new detector on available input, reusing the job directory."""

    def run_once(run_date=None, **options):
        detector = EventTimeDetector(spark, str(tmp_path / "job"), **options)
        detector.start(feed.stream, AVAILABLE_NOW_TRIGGER, run_date).wait()
        return detector

    return run_once


def test_restart_preserves_watermark_and_open_windows(feed, run):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    feed.send(message(1), message(9), message(10), message(20))
    run(monday)
    feed.send(message(2), message(12), message(40))
    detector = run(tuesday)
    assert rows(detector.windows.read(), "window_start", "event_count", "run_date") == [
        (0, 2, monday),
        (10, 2, tuesday),
        (20, 1, tuesday),
    ]


def test_keys_keep_independent_ttls_across_runs_and_are_sent_to_store(
    spark, tmp_path, feed, run
):
    outbox = OutboxStore(str(tmp_path / "outbox"))
    options = {"settings": Settings(statistics_ttl=20, bot_ttl=30), "store": outbox}
    feed.send(*(message(event_time, kind="click") for event_time in (0, 10, 20)))
    run(**options)
    feed.send(*(message(event_time, kind="click") for event_time in (30, 40, 40, 60)))
    assert rows(
        run(**options).registry.read(), "reg_key", "written_at", "expires_at"
    ) == [
        ("bot_a", 10, 40),
        ("bot_a", 40, 70),
        ("stat_a", 10, 30),
        ("stat_a", 30, 50),
        ("stat_a", 50, 70),
    ]
    one_click_summary = summary("a", 1, 1, 0, 1)
    two_click_summary = summary("a", 2, 2, 0, 1)
    assert rows(outbox.read(spark)) == [
        ("SETNX", "bot_a", one_click_summary, 10),
        ("SETNX", "bot_a", one_click_summary, 20),
        ("SETNX", "stat_a", one_click_summary, 10),
        ("SETNX", "stat_a", two_click_summary, 10),
    ]


@pytest.mark.parametrize("replace_live", [False, True])
def test_unexpired_entries_are_sent_once_after_failure(
    tmp_path, feed, run, redis, monkeypatch, replace_live
):
    feed.send(
        message(0, "expired", "click"), message(10, kind="click"), message(610, "open")
    )
    fail_once(monkeypatch, RedisStore, "send", after=True)
    with pytest.raises(StreamingQueryException):
        run(store=redis, replace_live=replace_live)
    run(store=redis, replace_live=replace_live)

    detector_entry = (summary("a", 1, 1, 0, 1), 10)
    manual_entry = ("pinned by hand", None)
    expected = {
        "stat_a": detector_entry,
        "bot_a": detector_entry if replace_live else manual_entry,
    }
    assert replay_redis_commands(tmp_path, bot_a=manual_entry) == expected
    assert sum(map(len, read_logged_calls(tmp_path))) == 2


@pytest.mark.parametrize("after_writing", [False, True])
def test_recovers_from_failure_between_output_writes(
    spark, feed, run, monkeypatch, after_writing
):
    feed.send(message(1, kind="click"), message(20))
    fail_once(monkeypatch, RegistryLog, "write", after=after_writing)
    with pytest.raises(StreamingQueryException):
        run()
    assert spark.streams.active == []

    feed.send(message(21), message(700), message(800))
    detector = run()
    closed_windows = rows(detector.windows.read(), "window_start", "event_count")
    assert closed_windows == [(0, 1), (20, 2), (700, 1)]
    registry_writes = rows(detector.registry.read(), "reg_key", "written_at")
    assert registry_writes == [("bot_a", 10), ("stat_a", 10), ("stat_a", 710)]


def test_tolerates_extreme_timestamps_and_malformed_messages(feed, run):
    # The extreme timestamps and malformed messages are synthetic test data.
    feed.send(
        message(-(2**63)), message(-5), message(5), message(2**63 - 1), "{broken", ""
    )
    detector = run()
    assert rows(detector.registry.read(), "written_at") == [(0,)]
    assert rows(detector.intake.quarantine.read(), "msg_value") == [(b"{broken",)]


def test_closed_windows_are_printed_untruncated(feed, run, capsys):
    feed.send(message(1, ip="x" * 200, category=777), message(20))
    run(console_rows=5)
    stdout = capsys.readouterr().out
    assert "x" * 200 in stdout and "[777]" in stdout


def test_running_pipeline_ingests_new_files_and_resumes(spark, tmp_path):
    (tmp_path / "spool").mkdir()
    spool = SpoolFolder(str(tmp_path / "spool"))
    topic = FolderTopic(str(tmp_path / "topic"))
    for start_time in (0, 1_000):
        detector = EventTimeDetector(spark, str(tmp_path / "job"))
        with detector.start_with_ingest(spool, topic) as job:
            log_path = tmp_path / f"{start_time}.json"
            log_path.write_text(
                make_log_text(
                    [
                        message(start_time, kind="click"),
                        message(start_time + 20, ip="b"),
                    ]
                )
            )
            log_path.rename(tmp_path / "spool" / log_path.name)
            job.catch_up()
        entries = rows(
            detector.registry.lookup("bot_", start_time + 10), "summary", "seconds_left"
        )
        assert entries == [(summary("a", 1, 1, 0, 1), 600)]
    assert topic.read(spark).count() == 4


def test_running_detector_lists_only_recent_event_batches_and_resumes(
    spark, tmp_path, feed, run
):
    detector = EventTimeDetector(spark, str(tmp_path / "job"))
    with detector.start(feed.stream) as job:
        for event_time in range(5):
            feed.send(message(event_time))
            job.catch_up()
    assert detector.intake.events.batch_ids() == [3, 4]
    feed.send(message(20))
    assert rows(run().windows.read(), "window_start", "event_count") == [(0, 5)]
