"""Tests that larger inputs increase task count rather than task size, without changing results."""

import os
import random
import time
import uuid
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from botsieve.batch.backfill import Backfill
from botsieve.plans import detection, detectors, models, reports, streams, tuning
from botsieve.session import LISTING_PARALLELISM_OPTION
from botsieve.sizing import TASK_BYTES_OPTION
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import get_table_path
from botsieve.streaming import windows
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from tests.support import (
    ParquetStreamSource,
    make_arrow_table,
    assert_matches_sql,
    make_event,
    epoch_to_datetime,
    message,
    write_tables,
)


@pytest.fixture(scope="module")
def traffic(spark, tmp_path_factory):
    """Write synthetic events for 40 IPs, arriving within two hours, in many Parquet row groups."""
    rng = random.Random(7)
    ips = [f"ip-{i}" for i in range(40)]
    events = [
        make_event(
            i,
            i // 20 - rng.randrange(40),
            rng.choice(ips),
            rng.choice(["click", "view"]),
            rng.randrange(30),
            arrival=i,
        )
        for i in range(6_000)
    ]
    labels = [(ip, i % 4 == 0, 1) for i, ip in enumerate(ips)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("traffic") / "two hours", ip_labels=labels
    )
    events_table = make_arrow_table("ad_events", events)
    pq.write_table(
        events_table, get_table_path(data_dir, "ad_events"), row_group_size=100
    )
    return data_dir


def run_marker_stage(sc):
    """Run a marker stage and return its ID once all earlier stage statuses are recorded."""
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    sc.parallelize([0], 1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    while not (job_ids := tracker.getJobIdsForGroup(job_group)):
        time.sleep(0.05)
    return tracker.getJobInfo(job_ids[0]).stageIds[0]


@contextmanager
def task_counts(spark):
    """Yield a list, populated on exit with the completed task count of each stage in the block."""
    sc, counts = spark.sparkContext, []
    start_stage_id = run_marker_stage(sc)
    yield counts
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, run_marker_stage(sc))
    )
    counts.extend(stage.numCompletedTasks for stage in stages if stage)


@pytest.fixture
def check_split(spark, traffic, configure):
    """Check a query on input needing more tasks than the session's cores or shuffle partitions."""
    min_tasks = max(spark.sparkContext.defaultParallelism, 8) + 4
    input_bytes = os.path.getsize(get_table_path(traffic, "ad_events"))
    configure(TASK_BYTES_OPTION, str(input_bytes // min_tasks))

    def check_query(query, reference_sql):
        original_conf = spark.conf.getAll
        with task_counts(spark) as counts:
            assert_matches_sql(query(spark, traffic), traffic, reference_sql)
        assert max(counts) >= min_tasks
        assert spark.conf.getAll == original_conf

    return check_query


def test_quantiles_aggregate_windows_in_bounded_tasks(check_split):
    check_split(reports.approx_rule_quantiles, reports.MEASURE_QUANTILES_SQL)


def test_detection_aggregates_windows_in_bounded_tasks(check_split):
    check_split(detection.detect_bots, detection.BOT_WINDOWS_SQL)


def test_rule_accuracy_aggregates_windows_in_bounded_tasks(check_split):
    check_split(tuning.evaluate_rules_against_labels, tuning.RULE_ACCURACY_SQL)


def test_rule_overlap_aggregates_windows_in_bounded_tasks(check_split):
    check_split(tuning.rule_overlap, tuning.RULE_COMBINATIONS_SQL)


def test_anomaly_scoring_aggregates_windows_in_bounded_tasks(check_split):
    check_split(models.score_window_anomalies, models.WINDOW_ANOMALIES_SQL)


@pytest.fixture
def split_stages(spark, traffic, configure):
    """Run a query and report whether each stage's task count scales with the input size."""
    min_tasks = max(spark.sparkContext.defaultParallelism, 8) + 4
    input_bytes = os.path.getsize(get_table_path(traffic, "ad_events"))
    configure(TASK_BYTES_OPTION, str(input_bytes // min_tasks))
    # Simulate large tables, which Spark neither coalesces nor broadcasts.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(query, reference_sql):
        original_conf = spark.conf.getAll
        with task_counts(spark) as counts:
            assert_matches_sql(query(spark, traffic), traffic, reference_sql)
        assert spark.conf.getAll == original_conf
        return [count >= min_tasks for count in counts if count]

    return run_query


def test_detection_scans_archive_in_bounded_tasks(split_stages):
    scan_scales, window_agg_scales, *_ = split_stages(
        detection.detect_bots, detection.BOT_WINDOWS_SQL
    )
    assert scan_scales and window_agg_scales


def test_rule_accuracy_scans_and_classifies_ips_in_bounded_tasks(split_stages):
    stage_scales = split_stages(
        tuning.evaluate_rules_against_labels, tuning.RULE_ACCURACY_SQL
    )
    # The archive scan, the window aggregation and the per-IP classification.
    assert stage_scales.count(True) == 3


def test_rule_overlap_scans_and_counts_ips_in_bounded_tasks(split_stages):
    scan_scales, window_agg_scales, ip_agg_scales, *_ = split_stages(
        tuning.rule_overlap, tuning.RULE_COMBINATIONS_SQL
    )
    assert scan_scales and window_agg_scales and ip_agg_scales


def test_anomaly_scoring_scans_and_joins_labels_in_bounded_tasks(split_stages):
    stage_scales = split_stages(
        models.score_window_anomalies, models.WINDOW_ANOMALIES_SQL
    )
    # All stages scale except the small label scan and the final sum of per-task moments.
    assert stage_scales.count(False) <= 2


def test_pipeline_does_not_launch_one_task_per_log_file(spark, tmp_path, configure):
    # Cluster sessions leave this option unset. Call configure first so teardown restores it.
    configure(LISTING_PARALLELISM_OPTION, "1")
    spark.conf.unset(LISTING_PARALLELISM_OPTION)
    n_files = 4 * spark.sparkContext.defaultParallelism + 40
    lines = [
        (f"web-{i}.json", 1, f"[{message(20 * i, kind='click')}]", epoch_to_datetime(i))
        for i in range(n_files)
    ]
    data_dir = write_tables(tmp_path / "tables", log_lines=lines)
    with task_counts(spark) as counts:
        key_writes_df = detectors.log_files_to_bot_registry(spark, data_dir)
        assert_matches_sql(key_writes_df, data_dir, detectors.BOT_KEY_WRITES_SQL)
    assert max(counts) < n_files


def test_backfill_aggregates_windows_in_bounded_tasks(spark, tmp_path, configure):
    min_tasks = max(spark.sparkContext.defaultParallelism, 8) + 4
    (tmp_path / "logs").mkdir()
    input_bytes = (tmp_path / "logs" / "web.json").write_text(
        "\n".join(map(message, range(200)))
    )
    configure(TASK_BYTES_OPTION, str(input_bytes // min_tasks))
    with task_counts(spark) as counts:
        Backfill(spark, str(tmp_path / "out")).run(SpoolFolder(str(tmp_path / "logs")))
    assert max(counts) >= min_tasks


@pytest.mark.parametrize("start", [0, 10**15])
def test_closed_windows_are_aggregated_in_bounded_tasks(
    spark, tmp_path, monkeypatch, start
):
    monkeypatch.setattr(windows, "_CLOSED_EVENTS_PER_TASK", 5)
    min_tasks = max(spark.sparkContext.defaultParallelism, 8) + 4
    source = ParquetStreamSource(spark, tmp_path / "events", "ad_events")
    window_events = [
        make_event(i, start, f"ip-{i}", arrival=0) for i in range(5 * min_tasks)
    ]
    source.add(*window_events, make_event(-1, start + 20, arrival=0))
    recorder = windows.WindowRecorder(spark, str(tmp_path / "job"))
    with task_counts(spark) as counts:
        recorder.start(source.stream, AVAILABLE_NOW_TRIGGER).wait()
    assert recorder.windows.read().count() == len(window_events)
    assert max(counts) >= min_tasks


def test_sliding_windows_process_backlog_in_bounded_tasks(check_split):
    check_split(streams.stream_sliding_bots, streams.SLIDING_BOTS_SQL)


def test_sessions_process_backlog_in_bounded_tasks(check_split):
    check_split(streams.stream_ip_sessions, streams.CLOSED_SESSIONS_SQL)


def test_lifetime_totals_replay_archive_in_bounded_tasks(check_split):
    check_split(streams.stream_ip_totals_upsert, streams.LIFETIME_TOTALS_SQL)


def test_late_events_replay_archive_in_bounded_tasks(check_split):
    check_split(streams.stream_late_events, streams.LATE_EVENTS_SQL)
