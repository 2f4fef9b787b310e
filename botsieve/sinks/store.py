"""Publish the registries to the key-value store that serves lookups.

The tables are the source of truth, and their changes are sent to the store as commands. A
*command* is a row of ``command``, ``store_key``, ``value`` and ``ttl_seconds``. ``SETNX`` sets a
key only if it is absent or expired, ``SET`` sets it unconditionally, ``SADD`` adds a member and
refreshes the set's TTL, and ``SREM`` removes a member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from botsieve.sinks.batch_table import BatchTable, SnapshotTable

COMMAND_SCHEMA = "command string, store_key string, value string, ttl_seconds bigint"
# Redis hash that stores the last applied batch ID for each sender.
SENT_BATCHES_KEY = "botsieve:sent"


def _commands(df: DataFrame, command: str, key_col: str, ttl: Column) -> DataFrame:
    return df.withColumn("ttl_seconds", ttl.cast("bigint")).selectExpr(
        f"'{command}' AS command",
        f"{key_col} AS store_key",
        "summary AS value",
        "ttl_seconds",
    )


def build_key_commands(
    df: DataFrame, ttl: Column, *, replace_live: bool = False
) -> DataFrame:
    """Build commands that set each absent ``reg_key`` to its ``summary``.

    Expects one entry per key. Non-expiring entries and other detectors' live keys are preserved
    unless ``replace_live`` is set.
    """
    return _commands(df, "SET" if replace_live else "SETNX", "reg_key", ttl)


def build_set_add_commands(members_df: DataFrame, ttl: Column) -> DataFrame:
    """Build commands that add each ``summary`` to its set and refresh the whole set's TTL."""
    return _commands(members_df, "SADD", "set_name", ttl)


def build_set_remove_commands(members_df: DataFrame) -> DataFrame:
    """Build commands that remove each ``summary`` from its set."""
    return _commands(members_df, "SREM", "set_name", F.lit(None))


class Store(Protocol):
    def send(
        self, commands_df: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        """Apply the commands to the store from the executors.

        Streaming writers pass ``sender`` and ``batch_id`` for idempotency. Batches that were
        already applied are skipped, so a replay does not reset any TTL.
        """


@dataclass(frozen=True)
class RedisStore:
    """Sends pipelined commands over at most ``connections`` connections, one per task.

    ``connect`` runs on the executors and returns a client compatible with ``redis.Redis``.
    """

    connect: Callable[[], Any]
    connections: int = 16
    pipeline_size: int = 1_000

    @classmethod
    def at(cls, url: str) -> RedisStore:
        """Create a store from a ``redis://`` URL. The executors need the ``redis`` package."""

        def connect() -> Any:
            try:
                import redis
            except ImportError as exc:
                raise RuntimeError("delivery to Redis needs the redis package") from exc
            return redis.Redis.from_url(url)

        return cls(connect)

    def send(
        self, commands_df: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        if sender is None:
            self._send_pipelined(commands_df)
            return
        with self.connect() as client:
            last_batch_id = client.hget(SENT_BATCHES_KEY, sender)
            if last_batch_id is None or int(last_batch_id) < batch_id:
                self._send_pipelined(commands_df)
                client.hset(SENT_BATCHES_KEY, sender, batch_id)

    def _send_pipelined(self, commands_df: DataFrame) -> None:
        connect = self.connect
        pipeline_size = self.pipeline_size

        def send_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                for chunk in batched(rows, pipeline_size):
                    pipeline = client.pipeline(transaction=False)
                    ttl_by_key = {}
                    for command, key, value, ttl in chunk:
                        if command == "SADD":
                            pipeline.sadd(key, value)
                            ttl_by_key[key] = ttl
                        elif command == "SREM":
                            pipeline.srem(key, value)
                        else:
                            pipeline.set(key, value, ex=ttl, nx=command == "SETNX")
                    for key, ttl in ttl_by_key.items():
                        pipeline.expire(key, ttl)
                    pipeline.execute()

        # Also partition by value to avoid skew, since all members of a set share one key.
        partitioned_df = commands_df.repartition(self.connections, "store_key", "value")
        partitioned_df.foreachPartition(send_partition)


@dataclass(frozen=True)
class OutboxStore:
    """Writes commands to an outbox table, for dry runs or a loader with access to the store."""

    path: str

    def send(
        self, commands_df: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        table = BatchTable(commands_df.sparkSession, self.path, COMMAND_SCHEMA)
        if not table.has_received(sender, batch_id):
            table.commit(
                table.next_batch_id(), commands_df, sender=sender, sent=batch_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return BatchTable(spark, self.path, COMMAND_SCHEMA).read()


class StorePreview:
    """A snapshot of a shared store's keys as of ``now`` (epoch seconds), for detector dry runs.

    Shows what the store would serve. Each entry has an ``origin``; entries written by ``send``
    are tagged with the one passed to the constructor. Set members are not stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, now: int | None, origin: str
    ) -> None:
        schema = "reg_key string, summary string, expires_at bigint, origin string"
        self.entries = SnapshotTable(spark, path, schema)
        self._now = F.lit(now).cast("bigint")
        self._origin = origin

    def live(self) -> DataFrame:
        """Return live entries with their remaining TTL as ``seconds_left`` (null if no expiry)."""
        df = self.entries.read().filter(
            F.isnull("expires_at") | (F.col("expires_at") > self._now)
        )
        return df.withColumn("seconds_left", F.try_subtract("expires_at", self._now))

    def send(
        self, commands_df: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        if self.entries.has_received(sender, batch_id):
            return
        incoming_df = commands_df.filter("command IN ('SET', 'SETNX')").select(
            F.col("store_key").alias("reg_key"),
            F.col("value").alias("summary"),
            (self._now + F.col("ttl_seconds")).alias("expires_at"),
            F.lit(self._origin).alias("origin"),
            F.expr("if(command = 'SET', 1, -1) AS precedence"),
        )
        existing_df = (
            self.live().drop("seconds_left").withColumn("precedence", F.lit(0))
        )
        entry = F.max_by(
            F.struct("summary", "expires_at", "origin"), "precedence"
        ).alias("entry")
        by_key = existing_df.unionByName(incoming_df).groupBy("reg_key")
        merged_df = by_key.agg(entry).select("reg_key", "entry.*")
        self.entries.commit(
            self.entries.next_batch_id(), merged_df, sender=sender, sent=batch_id
        )
