"""Start and supervise streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve.session import (
    SHUFFLE_PARTITIONS_OPTION,
    is_local,
    session_options,
    get_shuffle_partitions,
)
from botsieve.sinks.batch_table import BatchTable

Trigger = Mapping[str, Any]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
ZERO_INTERVAL_TRIGGER: Trigger = {"processingTime": "0 seconds"}

_STREAM_OPTIONS = {
    # No job chains stateful operators. Disabling this makes Spark drop late events using the same
    # watermark that closes windows, rather than the previous batch's watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Merge events into sessions before the shuffle to avoid skew from high-volume IPs.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The following defaults apply only if the session has not set them.
# Batches are cached for only seconds, so compression isn't worth the cost.
_CACHE_OPTIONS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
# Use RocksDB on a cluster, where state may outgrow the executor heap.
_CLUSTER_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Sharing the class loader lets short runs reuse code compiled by earlier runs.
_LOCAL_OPTIONS = {"spark.sql.artifact.isolation.enabled": "false"}
# On a local disk, the default checkpoint manager starts several processes for each file it writes.
_LOCAL_DISK_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_options_lock = threading.Lock()


def processing_time_trigger(seconds: int) -> Trigger:
    return {"processingTime": f"{seconds} seconds"}


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return not (status["isDataAvailable"] or status["isTriggerActive"])


class Job:
    """Streaming queries that run, fail and stop together. As a context manager it stops on exit.

    Spark runs no batches without input, so use the ``when_idle`` callback for work that must run
    regardless. ``catch_up`` and ``wait`` call it with a flag indicating whether the job has ended.
    """

    def __init__(
        self, *queries: StreamingQuery, when_idle: Callable[[bool], None] | None = None
    ) -> None:
        self.queries = queries
        self._when_idle = when_idle

    def followed_by(self, start_downstream: Callable[[], Job], trigger: Trigger) -> Job:
        """Start downstream queries, stopping this job if they fail to start."""
        if trigger == AVAILABLE_NOW_TRIGGER:
            # Downstream queries only read data available at startup, so upstream must finish first.
            self.wait()
        try:
            return Job(*self.queries, *start_downstream().queries)
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Block until all available input has been processed; the job keeps running."""
        for query in self.queries:
            query.processAllAvailable()
        if self._when_idle:
            self._when_idle(False)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise."""
        with self:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                if self._when_idle and all(map(_is_idle, active_queries)):
                    self._when_idle(not active_queries)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def _get_stream_options(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = _CLUSTER_OPTIONS
    if is_local(spark):
        defaults = _LOCAL_OPTIONS | {
            SHUFFLE_PARTITIONS_OPTION: str(get_shuffle_partitions(spark))
        }
        if "://" not in checkpoint:
            defaults |= _LOCAL_DISK_OPTIONS
    defaults = defaults | _CACHE_OPTIONS
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset | _STREAM_OPTIONS


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> Job:
    """Run ``handler`` on each micro-batch. Progress is committed only after it returns."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    # A query copies the session config at startup, so these options only need to be set until then.
    with _options_lock, session_options(spark, _get_stream_options(spark, checkpoint)):
        return Job(writer.start())


def consume_if_stored(batch_df: DataFrame, batch_id: int, table: BatchTable) -> None:
    """Write an already stored batch to the noop sink so Spark commits its state on replay."""
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run a batch's independent writes concurrently, as jobs of the same streaming query.

    All writes finish before any error is raised, so a replay never overlaps an in-flight write.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def with_cached_batch(
    handler: Callable[[DataFrame, int], object],
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> Callable[[DataFrame, int], None]:
    """Wrap ``handler`` to cache each micro-batch, so repeated reads don't recompute it."""

    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(storage_level)
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return handle_cached
