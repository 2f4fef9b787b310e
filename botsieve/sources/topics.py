"""Topic sources and sinks: Kafka, or a Parquet directory when no broker is available.

Both read *records* with ``partition_id``, ``msg_offset``, ``msg_key``, ``msg_value`` and
``arrived_at``. Both publish *messages* with ``msg_value`` and ``origin``, a tracing header such as
the log file name. Messages have no key, so a high-volume IP can't create a hot partition.
Consumer *offsets* are rows of ``partition_id`` and the ``next_offset`` to read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.joins import join_lookup
from botsieve.settings import Endpoints
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import SCHEMAS, require_table_path, stream_parquet
from botsieve.workspace import Folder

RECORD_SCHEMA = SCHEMAS["topic_records"]
KAFKA_FORMAT = "kafka"

_PUBLISHED_SCHEMA = f"{RECORD_SCHEMA}, origin string"
# Kafka's sentinel for a partition's latest offset at query start.
_LATEST = -1
# Split large Kafka partitions across several Spark tasks.
_RECORDS_PER_TASK = 500_000
# monotonically_increasing_id stores the per-partition row number in its lower 33 bits.
_OFFSETS_PER_BATCH = 1 << 33


class Topic(Protocol):
    def start_positions(self, committed_offsets: DataFrame) -> DataFrame:
        """Return each partition's committed offset, defaulting to its end offset.

        The offset is null if the end offset is not known until reading begins.
        """

    def read_stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream records from ``start_offsets``. An existing checkpoint takes precedence."""

    def publish(
        self, messages: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        """Append messages. Streaming producers identify a batch by ``sender`` and ``batch_id``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Without start offsets, a new query reads from the latest offsets. Publishing is at-least-once.
    Set ``partition_count`` when resuming a consumer group with no commits on its highest-numbered
    partitions. ``options`` are passed through to the connector, e.g. for security or rate limits.
    """

    servers: str = Endpoints.brokers
    name: str = Endpoints.topic
    group_id: str | None = None
    partition_count: int = 1
    options: dict[str, str] = field(default_factory=dict)

    def start_positions(self, committed_offsets: DataFrame) -> DataFrame:
        max_partition_expr = f"greatest(max(partition_id), {self.partition_count - 1})"
        partitions = committed_offsets.selectExpr(
            f"{max_partition_expr} AS highest"
        ).selectExpr("explode(sequence(0L, highest)) AS partition_id")
        return partitions.join(committed_offsets, "partition_id", "left")

    def read_stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if start_offsets is not None:
            # The connector takes offsets as an option, so collect them (one row per partition).
            offset_rows = start_offsets.fillna(_LATEST, "next_offset").collect()
            offsets = {str(row.partition_id): row.next_offset for row in offset_rows}
            options["startingOffsets"] = json.dumps(
                {self.name: offsets}, sort_keys=True
            )
        if self.group_id:
            options["groupIdPrefix"] = self.group_id
        records = (
            spark.readStream.format(KAFKA_FORMAT)
            .options(**self._connect(options))
            .load()
        )
        return records.selectExpr(
            "bigint(`partition`) AS partition_id",
            "`offset` AS msg_offset",
            "key AS msg_key",
            "value AS msg_value",
            "`timestamp` AS arrived_at",
        )

    def publish(
        self, messages: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        records = messages.selectExpr(
            "binary(msg_value) AS value",
            "array(struct('origin' AS key, binary(origin) AS value)) AS headers",
        )
        options = self._connect({"topic": self.name, "kafka.acks": "1"})
        records.write.format(KAFKA_FORMAT).options(**options).mode("append").save()

    def _connect(self, options: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: either a topic dump or a directory that jobs publish to.

    Without start offsets, a new query reads all records. Publishing is exactly-once.
    """

    path: str

    def start_positions(self, committed_offsets: DataFrame) -> DataFrame:
        records = self.read(committed_offsets.sparkSession)
        end_offsets = records.groupBy("partition_id").agg(
            F.expr("max(msg_offset) + 1 AS end_offset")
        )
        return end_offsets.join(committed_offsets, "partition_id", "full").selectExpr(
            "partition_id", "coalesce(next_offset, end_offset) AS next_offset"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far, including their ``origin``."""
        if not Folder(spark, self.path).exists():
            return spark.createDataFrame([], _PUBLISHED_SCHEMA)
        reader = spark.read.schema(_PUBLISHED_SCHEMA)
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def read_stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        records = stream_parquet(spark, self.path, RECORD_SCHEMA)
        if start_offsets is not None:
            records = (
                join_lookup(records, start_offsets, ["partition_id"], "left")
                .filter("next_offset IS NULL OR msg_offset >= next_offset")
                .drop("next_offset")
            )
        return records

    def publish(
        self, messages: DataFrame, sender: str | None = None, batch_id: int = 0
    ) -> None:
        table = BatchTable(messages.sparkSession, self.path, _PUBLISHED_SCHEMA)
        if table.has_received(sender, batch_id):
            return
        topic_batch_id = table.next_batch_id()
        row_index_expr = f"monotonically_increasing_id() % {_OFFSETS_PER_BATCH}"
        records = messages.selectExpr(
            "spark_partition_id() AS partition_id",
            f"{topic_batch_id * _OFFSETS_PER_BATCH} + {row_index_expr} AS msg_offset",
            "binary(NULL) AS msg_key",
            "binary(msg_value) AS msg_value",
            "current_timestamp() AS arrived_at",
            "origin",
        )
        table.commit(topic_batch_id, records, sender=sender, sent=batch_id)


def open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the log topic dump stored in the ``topic_records`` table."""
    return FolderTopic(require_table_path(spark, data_dir, "topic_records"))


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed offset per consumer group and partition, even after a rewind."""
    return commits.groupBy("group_id", "partition_id").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_group_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return the committed offsets of one consumer group."""
    return get_committed_offsets(commits.filter(F.col("group_id") == group_id)).drop(
        "group_id"
    )
