"""Tests that windows and sessions close at any 64-bit timestamp, using synthetic extreme values."""

from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from botsieve.learning.scoring import WindowModel
from botsieve.streaming.event_detector import EventTimeDetector
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from botsieve.streaming.scores import WindowScorer
from botsieve.streaming.sessions import SessionRecorder
from botsieve.streaming.strays import MAX_IN_RANGE_SECONDS
from botsieve.streaming.windows import SlidingDetector, WindowRecorder
from tests.support import ParquetStreamSource, make_event, fail_once, message, rows

NOW = 1_741_471_200
MICROS = NOW * 10**6


@pytest.fixture
def folder(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that adds clicks at the given event times and runs a job to completion."""
    source = ParquetStreamSource(spark, tmp_path / "events", "ad_events")

    def run_batch(job, *event_times, ip="a"):
        source.add(
            *(
                make_event(0, event_time, ip, "click", arrival=0)
                for event_time in event_times
            )
        )
        job.start(source.stream, AVAILABLE_NOW_TRIGGER).wait()

    return run_batch


def test_windows_close_and_drop_late_events_at_any_timestamp_magnitude(
    spark, folder, run, monkeypatch
):
    recorder = WindowRecorder(spark, folder)

    def get_closed_windows():
        return rows(recorder.windows.read(), "window_start", "event_count")

    run(recorder, -MICROS, -500, -300, 5)
    assert get_closed_windows() == [(-MICROS, 1), (-500, 1), (-300, 1)]
    run(recorder, -MICROS, NOW, MICROS, MICROS + 1_000, MICROS + 2_000)
    assert get_closed_windows()[3:] == [
        (0, 1),
        (NOW, 1),
        (MICROS, 1),
        (MICROS + 1_000, 1),
    ]

    fail_once(monkeypatch, recorder.windows, "commit", after=True)
    with pytest.raises(StreamingQueryException):
        run(recorder, NOW, MICROS, MICROS + 2_009, MICROS + 2_010, MICROS + 2_029)
    run(recorder)
    assert get_closed_windows()[7:] == [(MICROS + 2_000, 2)]


def test_sliding_windows_close_for_in_range_and_out_of_range_timestamps(
    spark, folder, run
):
    detector = SlidingDetector(spark, folder)
    event_times = [-500, NOW, MAX_IN_RANGE_SECONDS + 5, MICROS, MICROS + 1_000]
    run(detector, *event_times, MICROS + 2_000)
    closed_windows = rows(detector.bots.read(), "window_start", "event_count")
    assert closed_windows == [
        (event_time - offset, 1) for event_time in event_times for offset in (5, 0)
    ]


def test_session_spanning_either_range_boundary_is_emitted_once_without_splitting(
    spark, folder, run
):
    recorder = SessionRecorder(spark, folder)
    boundary = MAX_IN_RANGE_SECONDS

    def get_closed_sessions():
        return rows(recorder.sessions.read(), "first_time", "last_time", "event_count")

    run(recorder, -boundary - 30, -boundary + 30, -boundary + 90)
    assert get_closed_sessions() == []
    later_times = [
        -500,
        NOW,
        boundary - 30,
        boundary + 30,
        MICROS,
        MICROS + 60,
        MICROS + 121,
        MICROS + 191,
    ]
    run(recorder, -boundary + 150, *later_times)
    assert get_closed_sessions() == [
        (-boundary - 30, -boundary + 150, 4),
        (-500, -500, 1),
        (NOW, NOW, 1),
        (boundary - 30, boundary + 30, 2),
        (MICROS, MICROS + 60, 2),
        (MICROS + 121, MICROS + 121, 1),
    ]


def test_in_range_and_out_of_range_windows_are_written_to_registry_in_order(
    spark, tmp_path, folder
):
    source = ParquetStreamSource(spark, tmp_path / "topic", "topic_records")
    for event_times in (
        [NOW, MICROS, MICROS + 1_000],
        [MICROS + 2_000, 2**63 - 108, 2**63 - 1],
    ):
        source.send(*map(message, event_times))
        detector = EventTimeDetector(spark, folder)
        detector.start(source.stream, AVAILABLE_NOW_TRIGGER).wait()
    assert rows(detector.registry.read(), "written_at", "expires_at") == [
        *(
            (event_time + 10, event_time + 610)
            for event_time in (NOW, MICROS, MICROS + 1_000, MICROS + 2_000)
        ),
        (2**63 - 98, 2**63 - 1),
    ]


def test_out_of_range_windows_are_scored(spark, tmp_path, folder, monkeypatch):
    model = SimpleNamespace(
        score=lambda windows: windows.withColumn("bot_score", F.lit(0.5))
    )
    monkeypatch.setattr(WindowModel, "load", lambda path: model)
    source = ParquetStreamSource(spark, tmp_path / "topic", "topic_records")
    scorer = WindowScorer(spark, folder)
    source.send(*map(message, (NOW, MICROS, MICROS + 1_000)))
    scorer.start(source.stream, "unused", AVAILABLE_NOW_TRIGGER).wait()
    assert rows(scorer.scores.read(), "window_start") == [(NOW,), (MICROS,)]
