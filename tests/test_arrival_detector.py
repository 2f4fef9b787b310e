"""Tests for the arrival-time detector across multiple batches, restarts and failures."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from botsieve import RuleLimits, Settings
from botsieve.analysis.topic_health import compute_consumer_lag
from botsieve.plans.detectors import FINAL_SETS_SQL, wall_clock_detector
from botsieve.plans.sql_parts import COUNT_EXPRS, IS_BOT_EXPR, TOPIC_MESSAGES_CTE
from botsieve.sinks.store import OutboxStore, RedisStore
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.arrival_detector import ArrivalTimeDetector
from botsieve.streaming.runner import ZERO_INTERVAL_TRIGGER, AVAILABLE_NOW_TRIGGER
from tests.stand_ins import read_logged_calls, replay_redis_commands
from tests.support import (
    ParquetStreamSource,
    assert_matches_sql,
    commits,
    fail_once,
    message,
    rows,
    summary,
)


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "topic", "topic_records")


@pytest.fixture
def outbox(tmp_path):
    return OutboxStore(str(tmp_path / "outbox"))


@pytest.fixture
def detector(spark, tmp_path, outbox):
    return ArrivalTimeDetector(spark, str(tmp_path / "job"), group_id="g", store=outbox)


def catch_up(detector, source, committed_offsets=None):
    job = detector.start(
        FolderTopic(source.path), AVAILABLE_NOW_TRIGGER, committed_offsets
    )
    job.wait()
    return sum(progress.numInputRows for progress in job.queries[0].recentProgress)


def test_window_spanning_runs_is_reevaluated_in_tables_and_store(
    spark, tmp_path, feed, redis
):
    def get_members():
        return rows(detector.members(), "set_name", "summary", "expires_at")

    detector = ArrivalTimeDetector(spark, str(tmp_path / "job"), store=redis)
    bot_summary = summary("a", 1, 1, 0, 1)
    non_bot_summary = summary("a", 2, 1, 1, 2)
    feed.send(message(0, kind="click"), arrival=101)
    catch_up(detector, feed)
    assert get_members() == [
        ("bots", bot_summary, 710),
        ("statistics", bot_summary, 710),
    ]
    assert replay_redis_commands(tmp_path) == {
        "bots": ({bot_summary}, 600),
        "statistics": ({bot_summary}, 600),
    }

    feed.send(message(99_999, category=2), arrival=109.9)
    catch_up(detector, feed)
    assert get_members() == [("statistics", non_bot_summary, 710)]
    assert replay_redis_commands(tmp_path) == {"statistics": ({non_bot_summary}, 600)}


def test_unexpired_members_are_sent_once_after_failure(
    spark, tmp_path, feed, redis, monkeypatch
):
    detector = ArrivalTimeDetector(spark, str(tmp_path / "job"), store=redis)
    feed.send(message(0, "expired", "click"), arrival=0)
    feed.send(message(0, "bot", "click"), arrival=600)
    feed.send(message(0, "last"), arrival=700)
    fail_once(monkeypatch, RedisStore, "send", after=True)
    with pytest.raises(StreamingQueryException):
        catch_up(detector, feed)
    catch_up(detector, feed)
    bot_summary = summary("bot", 1, 1, 0, 1)
    last_summary = summary("last", 1, 0, 1, 1)
    assert replay_redis_commands(tmp_path) == {
        "bots": ({bot_summary}, 510),
        "statistics": ({bot_summary, last_summary}, 600),
    }
    assert (
        sum(
            command[0] == "SADD"
            for call in read_logged_calls(tmp_path)
            for command in call
        )
        == 3
    )


def test_idle_job_sends_window_after_wall_clock_passes_window_end(
    spark, feed, detector, outbox
):
    with detector.start(FolderTopic(feed.path), ZERO_INTERVAL_TRIGGER) as job:
        for ip, arrival_time in (
            ("over", time.time() - 20),
            ("still open", time.time() + 500),
        ):
            feed.send(message(0, ip), arrival=arrival_time)
            job.catch_up()
            assert rows(outbox.read(spark), "value") == [(summary("over", 1, 0, 1, 1),)]


def test_members_skips_expired_batch_partitions(spark, tmp_path, feed):
    detector = ArrivalTimeDetector(spark, str(tmp_path / "job"), Settings(bot_ttl=100))
    for arrival_time in (0, 600, 700):
        feed.send(message(0, str(arrival_time), "click"), arrival=arrival_time)
        catch_up(detector, feed)
    earlier_members = rows(detector.members(109), "set_name", "seconds_left")
    assert earlier_members == [("bots", 1), ("statistics", 501)]
    for expired_partition in (
        "statistics/batch_id=0",
        "bots/batch_id=0",
        "bots/batch_id=1",
    ):
        for file in (tmp_path / "job" / "sets" / expired_partition).glob("*.parquet"):
            file.write_text("corrupted by the test")
    assert rows(detector.members(), "set_name", "summary") == [
        ("bots", summary("700", 1, 1, 0, 1)),
        ("statistics", summary("600", 1, 1, 0, 1)),
        ("statistics", summary("700", 1, 1, 0, 1)),
    ]


def test_category_count_is_exact_when_category_rule_is_disabled(spark, tmp_path, feed):
    settings = Settings(limits=RuleLimits(categories=None))
    detector = ArrivalTimeDetector(spark, str(tmp_path / "job"), settings)
    feed.send(*(message(0, category=category) for category in range(17)))
    catch_up(detector, feed)
    assert rows(detector.verdicts.read(), "category_count") == [(17,)]


def test_committed_offsets_have_no_lag_and_resume_job_in_new_directory(
    spark, tmp_path, feed
):
    first_detector, second_detector = (
        ArrivalTimeDetector(spark, f"{tmp_path}/{n}", group_id="g") for n in "12"
    )
    feed.send(message(0, "done"), message(0, "first"), "")
    catch_up(first_detector, feed, commits(spark, "g", (0, 1)))
    commits_df = spark.read.schema(SCHEMAS["offset_commits"]).parquet(
        f"{tmp_path}/1/commits"
    )
    assert rows(commits_df, "commit_id", "next_offset") == [(7, 1), (8, 1), (9, 3)]
    assert rows(
        compute_consumer_lag(FolderTopic(feed.path).read(spark), commits_df),
        "lag_records",
    ) == [(0,)]

    feed.send(message(0, "second"))
    catch_up(second_detector, feed, commits_df)
    assert rows(second_detector.verdicts.read(), "ip") == [("second",)]


def test_final_sets_are_independent_of_batch_order(feed, detector, awkward_data):
    records = pq.read_table(f"{awkward_data}/topic_records.parquet").to_pylist()
    for batch_index in range(3):
        feed.add(*(record.values() for record in records[batch_index::3]))
        catch_up(detector, feed)
    members_df = detector.members().select("set_name", "summary", "expires_at")
    assert_matches_sql(members_df, awkward_data, FINAL_SETS_SQL)


def test_resumes_from_consumer_group_offsets(spark, feed, detector):
    committed_offsets = commits(spark, "g", (0, 1))
    feed.send(message(0, "done"), message(0, "unread"), partition=0)
    feed.send(message(0, "before the end"), partition=1)
    catch_up(detector, feed, committed_offsets)
    assert rows(detector.verdicts.read(), "ip") == [("unread",)]
    assert rows(detector.commits.positions()) == [(0, 2), (1, 3)]
    assert catch_up(detector, feed, committed_offsets) == 0

    feed.send(message(0, "after the end"), partition=1)
    feed.send(message(0, "new partition"), partition=2)
    catch_up(detector, feed, committed_offsets)
    evaluated_ips = rows(detector.verdicts.read(), "ip")
    assert evaluated_ips == [("after the end",), ("new partition",), ("unread",)]
    assert rows(detector.commits.positions()) == [(0, 2), (1, 4), (2, 5)]


def test_checkpoint_takes_precedence_over_committed_offsets(spark, feed, detector):
    feed.send(message(0, "first"))
    catch_up(detector, feed)
    feed.send(message(0, "second"))
    catch_up(detector, feed, commits(spark, "g", (0, 99)))
    assert rows(detector.verdicts.read(), "ip") == [("first",), ("second",)]


@pytest.mark.parametrize(
    "output, after_writing",
    [("bots", False), ("bots", True), ("statistics", False), ("quarantine", False)],
)
def test_offsets_are_committed_only_after_outputs_are_written(
    feed, detector, monkeypatch, output, after_writing
):
    # The malformed message is synthetic test data.
    feed.send(message(0), "{broken")
    fail_once(monkeypatch, getattr(detector, output), "commit", after=after_writing)
    with pytest.raises(StreamingQueryException):
        catch_up(detector, feed)
    assert rows(detector.commits.positions()) == []

    catch_up(detector, feed)
    assert rows(detector.commits.positions()) == [(0, 2)]
    assert rows(detector.members(), "summary") == [(summary("a", 1, 0, 1, 1),)]
    assert rows(detector.quarantine.read(), "msg_offset") == [(1,)]


def test_wall_clock_mode_evaluates_and_sends_each_batch_immediately(
    spark, tmp_path, feed, outbox
):
    settings = Settings(window_seconds=1, batch_seconds=1)
    detector = ArrivalTimeDetector(
        spark, f"{tmp_path}/job", settings, wall_clock=True, store=outbox
    )
    start_time = time.time()
    with detector.start(FolderTopic(feed.path)) as job:
        for sent_count in (1, 2):
            feed.send(message(0, kind="click"))
            job.catch_up()
            assert outbox.read(spark).filter("store_key = 'bots'").count() == sent_count
    (first_window_start,), (second_window_start,) = rows(
        detector.verdicts.read(), "window_start"
    )
    assert start_time - 2 <= first_window_start < second_window_start <= time.time()


def test_wall_clock_mode_assigns_backlog_to_one_window(spark, any_data):
    verdicts_df = wall_clock_detector(spark, any_data)
    per_ip_sql = f"""
        WITH {TOPIC_MESSAGES_CTE}
        SELECT * REPLACE (least(category_count, 11) AS category_count), {IS_BOT_EXPR} AS is_bot
        FROM (SELECT ip, {COUNT_EXPRS} FROM usable GROUP BY ip)"""
    assert_matches_sql(verdicts_df.drop("window_start"), any_data, per_ip_sql)
    assert verdicts_df.select("window_start").distinct().count() <= 1


def test_wall_clock_mode_does_not_flag_steady_traffic_after_delayed_batch(
    spark, tmp_path, feed
):
    settings = Settings(window_seconds=1, batch_seconds=1, limits=RuleLimits(events=2))
    detector = ArrivalTimeDetector(spark, f"{tmp_path}/job", settings, wall_clock=True)
    feed.send(message(0, "before the stall"))
    catch_up(detector, feed)
    for _ in range(3):
        feed.send(message(0), message(0), arrival=time.time())
        time.sleep(1)
    catch_up(detector, feed)
    verdicts_df = detector.verdicts.read().filter("ip = 'a'")
    assert rows(verdicts_df, "event_count", "is_bot") == [(2, False)] * 3


def test_wall_clock_mode_rejects_batch_interval_longer_than_window(spark, tmp_path):
    with pytest.raises(ValueError):
        ArrivalTimeDetector(
            spark, str(tmp_path), Settings(batch_seconds=30), wall_clock=True
        )
