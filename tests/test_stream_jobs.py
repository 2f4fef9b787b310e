"""Tests for the event streaming jobs, run per micro-batch with restarts between batches."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from botsieve import RuleLimits, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import SCHEMAS
from botsieve.streaming.alerts import EarlyAlerter
from botsieve.streaming.gate import EventRouter
from botsieve.streaming.late_events import LateEventCollector
from botsieve.streaming.repeats import EventDeduplicator
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER, for_each_batch
from botsieve.streaming.sessions import SessionRecorder
from botsieve.streaming.totals import TotalsAggregator
from botsieve.streaming.windows import SlidingDetector, WindowRecorder
from tests.support import (
    ParquetStreamSource,
    make_event,
    fail_once,
    make_df,
    epoch_to_datetime,
    rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "events", "ad_events")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run(feed, monkeypatch):
    """Run a job on one micro-batch. With ``crash``, fail after the first commit and restart."""

    def run_batch(job, *events, crash=False, **options):
        feed.add(*events)
        if crash:
            fail_once(monkeypatch, BatchTable, "commit", after=True)
            with pytest.raises(StreamingQueryException):
                job.start(feed.stream, trigger=AVAILABLE_NOW_TRIGGER, **options).wait()
        job.start(feed.stream, trigger=AVAILABLE_NOW_TRIGGER, **options).wait()

    return run_batch


def test_late_events_are_dropped_starting_one_batch_after_window_closes(
    spark, feed, folder
):
    for event_times in ([1, 9, 10], [25], [2], [3, 12], [45]):
        feed.add(*(make_event(event_time, event_time) for event_time in event_times))
    for file in os.scandir(feed.path):
        mtime = 1_000 + int(file.name.removesuffix(".parquet"))
        os.utime(file, (mtime, mtime))
    reader = spark.readStream.schema(SCHEMAS["ad_events"]).option(
        "maxFilesPerTrigger", 1
    )
    stream_df = reader.parquet(feed.path)

    recorder = WindowRecorder(spark, f"{folder}/windows")
    job = recorder.start(stream_df, AVAILABLE_NOW_TRIGGER)
    job.wait()
    closed_windows = rows(recorder.windows.read(), "window_start", "event_count")
    assert closed_windows == [(0, 2), (10, 2), (20, 1)]
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1

    collector = LateEventCollector(spark, f"{folder}/late")
    collector.start(stream_df, AVAILABLE_NOW_TRIGGER).wait()
    assert rows(collector.late.read()) == [
        (*make_event(2, 2), 15, 5),
        (*make_event(3, 3), 15, 5),
    ]


def test_window_state_row_count_is_bounded_regardless_of_ip_count(spark, feed, folder):
    ips = [f"ip-{i:04}" for i in range(2_000)]
    recorder = WindowRecorder(spark, folder)
    for event_type, category in (("click", 2), ("view", 1), ("view", 1)):
        feed.add(
            *(make_event(i, 3, ip, event_type, category) for i, ip in enumerate(ips))
        )
        job = recorder.start(feed.stream, AVAILABLE_NOW_TRIGGER)
        job.wait()
        batches = job.queries[0].recentProgress
        assert (
            0 < sum(batch.stateOperators[0].numRowsUpdated for batch in batches) <= 20
        )
    feed.add(make_event(0, 20))
    recorder.start(feed.stream, AVAILABLE_NOW_TRIGGER).wait()
    assert rows(recorder.windows.read()) == [
        (ip, 0, 10, 3, 1, 2, 2, False, [1, 2]) for ip in ips
    ]


def test_starting_job_preserves_session_config(spark, folder, run):
    original_conf = spark.conf.getAll
    run(WindowRecorder(spark, folder), make_event(1, 1))
    assert spark.conf.getAll == original_conf


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, feed, folder):
    def commit_batch(batch_df, batch_id):
        table.commit(batch_id, batch_df)

    table = BatchTable(spark, f"{folder}/events", SCHEMAS["ad_events"])
    feed.add(make_event(1, 1))
    for_each_batch(
        feed.stream, commit_batch, f"{folder}/first", AVAILABLE_NOW_TRIGGER
    ).wait()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        for_each_batch(
            feed.stream, commit_batch, f"{folder}/second", AVAILABLE_NOW_TRIGGER
        ).wait()


def test_uses_rocksdb_state_store_on_cluster(spark, feed, folder, monkeypatch):
    monkeypatch.setattr("botsieve.streaming.runner.is_local", lambda session: False)
    recorder = WindowRecorder(spark, folder)
    for event_time in (1, 2, 30):
        feed.add(make_event(event_time, event_time))
        job = recorder.start(feed.stream, AVAILABLE_NOW_TRIGGER)
        job.wait()
    assert rows(recorder.windows.read(), "window_start", "event_count") == [(0, 2)]
    assert (
        "rocksdbPutCount" in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )


def test_late_event_watermark_survives_restarts_and_is_monotonic(spark, folder, run):
    collector = LateEventCollector(spark, folder)
    run(collector, make_event(1, 30), make_event(2, 0))
    run(collector, make_event(3, 19), make_event(4, 20), crash=True)
    run(collector, make_event(5, 10), make_event(6, 500))
    late_events = rows(
        collector.late.read(), "event_id", "watermark_at", "seconds_late"
    )
    assert late_events == [(3, 20, 0), (5, 20, 0)]


def test_burst_across_window_boundary_is_detected_once(spark, folder, run):
    detector = SlidingDetector(spark, folder)
    run(detector, *(make_event(i, 9) for i in range(6)))
    run(
        detector,
        *(make_event(i, 10) for i in range(6, 11)),
        make_event(11, 25),
        crash=True,
    )
    run(detector, make_event(12, 100))
    assert rows(detector.bots.read()) == [("a", 5, 11, 0, 11, 1)]


def test_sessions_extend_and_merge_across_batches(spark, folder, run):
    recorder = SessionRecorder(spark, folder)
    run(recorder, make_event(1, 0), make_event(2, 65, category=2))
    run(
        recorder,
        make_event(3, 60, kind="click"),
        make_event(4, 125),
        make_event(5, 186),
        crash=True,
    )
    run(recorder, make_event(6, 194, ip="b"))
    assert rows(recorder.sessions.read()) == []
    run(recorder, make_event(7, 195, ip="b"))
    assert rows(recorder.sessions.read()) == [("a", 0, 125, 4, 1, 3, 2)]


def test_alert_is_emitted_once_on_triggering_event(spark, folder, run):
    alerter = EarlyAlerter(spark, folder, Settings(limits=RuleLimits(events=2)))
    expected_alerts = [("a", 0, 4, epoch_to_datetime(3), 1, 2)]
    run(alerter, make_event(1, 1, kind="click"), make_event(2, 2))
    assert rows(alerter.alerts.read()) == []
    run(alerter, make_event(3, 4, category=3), make_event(4, 3, category=2), crash=True)
    assert rows(alerter.alerts.read()) == expected_alerts
    run(alerter, *(make_event(i, 0) for i in range(5, 9)), make_event(9, 20))
    run(alerter, *(make_event(i, 0) for i in range(10, 14)))
    assert rows(alerter.alerts.read()) == expected_alerts
    assert rows(alerter.open_windows.read(), "event_id") == [(9,)]


def test_deduplicates_within_and_across_batches_and_keeps_late_events(
    spark, folder, run
):
    deduplicator = EventDeduplicator(spark, folder)
    old_event = make_event(1, 5)
    same_payload_event = make_event(2, 5)
    null_event = (3, None, None, None, None, epoch_to_datetime(5.5))
    new_event = make_event(4, 10**6)
    late_event = make_event(5, 1)
    run(deduplicator, old_event, old_event, null_event)
    run(deduplicator, null_event, same_payload_event, new_event, crash=True)
    run(deduplicator)
    run(deduplicator, old_event, late_event)
    assert rows(deduplicator.events()) == [
        old_event,
        same_payload_event,
        null_event,
        new_event,
        late_event,
    ]


def test_late_duplicate_scans_only_its_hour_partition(spark, folder, run):
    deduplicator = EventDeduplicator(spark, folder)
    hourly_events = [make_event(hour, hour * 3_600) for hour in range(6)]
    for start in (0, 2, 4):
        run(deduplicator, *hourly_events[start : start + 2])
    for file in Path(folder).glob("events/batch_id=*/hour=[1-4]*00/*.parquet"):
        file.write_text("corrupted by the test")
    run(deduplicator, hourly_events[0], make_event(9, 10**6))
    assert rows(deduplicator.table.read_batches([3]), "event_id") == [(9,)]


def test_resumed_job_reads_file_with_old_modification_time(spark, feed, folder, run):
    deduplicator = EventDeduplicator(spark, folder)
    run(deduplicator, make_event(1, 1))
    feed.add(make_event(2, 2))
    os.utime(f"{feed.path}/1.parquet", (1_000, 1_000))
    run(deduplicator)
    assert rows(deduplicator.events(), "event_id") == [(1,), (2,)]


def test_router_sends_each_event_to_exactly_one_output(spark, folder, run):
    entries = [("bot_a", "timed", 10), ("bot_b", "pinned", None), ("stat_c", "", None)]
    snapshot_df = make_df(spark, "registry_snapshot", entries)
    blocked = [
        make_event(1, 99, arrival=9.999),
        make_event(2, 10**6, ip="b"),
        make_event(2, 10**6, ip="b"),
    ]
    passed = [
        make_event(3, 0, arrival=10),
        make_event(4, 0, "A"),
        make_event(5, 0, "c"),
        make_event(6, 0, None),
    ]
    router = EventRouter(spark, folder)
    run(router, *blocked[:2], *passed[:2], snapshot=snapshot_df)
    run(router, *blocked[2:], *passed[2:], snapshot=snapshot_df, crash=True)
    assert [row[:6] for row in rows(router.blocked())] == blocked
    assert rows(router.passed()) == passed


def test_totals_apply_each_batch_once_and_keep_latest_category(spark, folder, run):
    aggregator = TotalsAggregator(spark, folder, compact_every=2)
    run(aggregator, make_event(1, 50, category=7), make_event(2, 0, ip="b"))
    run(aggregator, make_event(3, 10, kind="click", category=8), crash=True)
    assert aggregator.totals.note(1)["row_count"] == 1
    run(aggregator, make_event(0, 50, category=8))
    assert rows(aggregator.totals.read()) == [
        ("a", 3, 1, 2, 2, 10, 50, 7),
        ("b", 1, 0, 1, 1, 0, 0, 1),
    ]
