"""Fake Kafka connector and Redis client that log calls to files and open no network ports."""

import json
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def _log(log_dir, entries):
    Path(log_dir, f"{time.time_ns()}-{uuid.uuid4().hex}.log").write_text(
        json.dumps(entries)
    )


def read_logged_calls(log_dir):
    """Return the entries the fakes logged to ``log_dir``, one list per call."""
    return [
        json.loads(path.read_text()) for path in sorted(Path(log_dir).glob("*.log"))
    ]


def replay_redis_commands(log_dir, **held):
    """Replay logged Redis commands and return each key's value and TTL, assuming no time passes."""
    for command, key, *args in (
        command for call in read_logged_calls(log_dir) for command in call
    ):
        value, ttl = held.get(key, (set(), None))
        match command, args:
            case "SET", [new, new_ttl, only_if_absent] if not (
                only_if_absent and key in held
            ):
                held[key] = new, new_ttl
            case "SADD", [member]:
                held[key] = value | {member}, ttl
            case "SREM", [member]:
                held[key] = value - {member}, ttl
            case "EXPIRE", [new_ttl]:
                held[key] = value, new_ttl
    return {key: entry for key, entry in held.items() if entry[0] != set()}


class FakeKafkaConnector(DataSource):
    """Data source with the Kafka schema. Uses ``kafka.bootstrap.servers`` as its log directory."""

    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return """key binary, value binary, topic string, partition int, offset bigint,
            timestamp timestamp, timestampType int"""

    def simpleStreamReader(self, schema):
        return _FakeKafkaReader(dict(self.options))

    def writer(self, schema, overwrite):
        return _FakeKafkaWriter(dict(self.options))


class _FakeKafkaReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.options = options

    def initialOffset(self):
        _log(self.options["kafka.bootstrap.servers"], [self.options])
        return {"read": False}

    def read(self, start):
        arrived_at = datetime.fromtimestamp(105, UTC)
        record = (
            None,
            self.options["only.message"].encode(),
            "logs",
            2,
            41,
            arrived_at,
            0,
        )
        return iter([] if start["read"] else [record]), {"read": True}


class _FakeKafkaWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, iterator):
        messages = [
            {
                "topic": self.options["topic"],
                "acks": self.options["kafka.acks"],
                "has_key": "key" in record.asDict(),
                "value": record.value.decode(),
                "headers": {
                    header.key: header.value.decode() for header in record.headers
                },
            }
            for record in iterator
        ]
        _log(self.options["kafka.bootstrap.servers"], messages)
        return WriterCommitMessage()


class FakeRedisClient:
    """Fake client that acts as its own pipeline and logs queued commands on each ``execute``."""

    def __init__(self, folder):
        self.folder = folder
        self.queued = []

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        assert not self.queued

    def pipeline(self, transaction):
        return self

    def _field(self, name, key):
        return Path(self.folder, uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {key}").hex)

    def hget(self, name, key):
        return (
            self._field(name, key).read_bytes()
            if self._field(name, key).exists()
            else None
        )

    def hset(self, name, key, value):
        self._field(name, key).write_text(str(value))

    def set(self, name, value, ex, nx):
        self.queued.append(["SET", name, value, ex, nx])

    def srem(self, name, value):
        self.queued.append(["SREM", name, value])

    def sadd(self, name, value):
        self.queued.append(["SADD", name, value])

    def expire(self, name, time):
        self.queued.append(["EXPIRE", name, time])

    def execute(self):
        _log(self.folder, self.queued)
        self.queued = []
