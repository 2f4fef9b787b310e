"""Tests for the Kafka and Redis connectors, using fakes that run on executors like real clients."""

import json
from functools import partial
from itertools import chain

import pytest

from botsieve.batch.publishing import load_store, republish_events
from botsieve.plans.registries import deliver_registries_to_store
from botsieve.sinks.store import RedisStore
from botsieve.sources.topics import KafkaTopic
from botsieve.streaming.arrival_detector import ArrivalTimeDetector
from botsieve.streaming.runner import ZERO_INTERVAL_TRIGGER
from tests import stand_ins
from tests.support import commits, make_event, make_df, message, rows


@pytest.fixture
def kafka_connector(spark, monkeypatch):
    spark.dataSource.register(stand_ins.FakeKafkaConnector)
    monkeypatch.setattr(
        "botsieve.sources.topics.KAFKA_FORMAT", stand_ins.FakeKafkaConnector.name()
    )


def test_detector_reads_kafka_from_committed_offsets(spark, tmp_path, kafka_connector):
    topic = KafkaTopic(
        str(tmp_path), "logs", "detector", 3, {"only.message": message(7)}
    )
    committed_offsets = commits(spark, "detector", (1, 40))
    detector = ArrivalTimeDetector(spark, str(tmp_path / "job"), group_id="detector")
    with detector.start(topic, ZERO_INTERVAL_TRIGGER, committed_offsets) as job:
        job.catch_up()
    assert rows(detector.verdicts.read(), "ip", "window_start") == [("a", 100)]
    assert rows(detector.commits.positions()) == [(1, 40), (2, 42)]

    options = stand_ins.read_logged_calls(tmp_path)[0][0]
    assert (options["subscribe"], options["groupidprefix"]) == ("logs", "detector")
    assert json.loads(options["startingoffsets"]) == {
        "logs": {"0": -1, "1": 40, "2": -1}
    }


def test_messages_are_published_to_kafka_without_keys(spark, tmp_path, kafka_connector):
    events_df = make_df(spark, "ad_events", [make_event(12, 7, ip="é")])
    republish_events(events_df, KafkaTopic(str(tmp_path), "logs"))
    assert list(chain(*stand_ins.read_logged_calls(tmp_path))) == [
        {
            "topic": "logs",
            "acks": "1",
            "has_key": False,
            "value": '{"unix_time":7,"category_id":1,"ip":"é","type":"view"}',
            "headers": {"origin": "12"},
        }
    ]


def test_unexpired_entries_are_pipelined_to_redis_with_remaining_ttl(spark, tmp_path):
    key_writes = [
        (1, "bot_a", "first", 500, 600),
        (2, "bot_a", "refused", 900, 600),
        (3, "old", "", 0, 60),
    ]
    set_writes = [(0, "bots", "expired", 0)]
    set_writes += [(i, "statistics", str(i % 9), 1_000) for i in range(1, 20)]
    client_factory = partial(stand_ins.FakeRedisClient, str(tmp_path))
    store = RedisStore(client_factory, connections=2, pipeline_size=3)
    load_store(
        make_df(spark, "key_writes", key_writes),
        make_df(spark, "set_writes", set_writes),
        store,
    )

    pipelines = stand_ins.read_logged_calls(tmp_path)
    expire_command = ["EXPIRE", "statistics", 600]
    assert sorted(
        command for command in chain(*pipelines) if command != expire_command
    ) == [
        *(["SADD", "statistics", str(member)] for member in range(9)),
        ["SET", "bot_a", "first", 100, True],
    ]
    for pipeline in pipelines:
        assert len(pipeline) <= 4
        assert pipeline[-1] == expire_command or all(
            command[0] == "SET" for command in pipeline
        )


def test_recorded_commands_are_sent_to_store_exactly_once(
    spark, tmp_path, awkward_data
):
    store = RedisStore(partial(stand_ins.FakeRedisClient, str(tmp_path)), connections=3)
    recorded_df = deliver_registries_to_store(spark, awkward_data, store=store)
    sent_commands = [
        tuple(command[:3])
        for command in chain(*stand_ins.read_logged_calls(tmp_path))
        if command[0] != "EXPIRE"
    ]
    expected_df = recorded_df.replace("SETNX", "SET", "command")
    assert (
        sorted(sent_commands)
        == rows(expected_df, "command", "store_key", "value")
        != []
    )
