"""Scale the number of tasks with input size to keep per-task memory bounded.

An event takes about ten bytes in Parquet but over a hundred in a sort or hash table, so Spark's
default of 128 MB of input per task would require gigabytes of memory.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from botsieve.session import (
    LISTING_PARALLELISM_OPTION,
    SHUFFLE_PARTITIONS_OPTION,
    session_options,
    get_shuffle_partitions,
)
from botsieve.workspace import Folder, materialize

TASK_BYTES_OPTION = "spark.botsieve.taskInputBytes"
DEFAULT_TASK_BYTES = 8 * 1024 * 1024

# Matches the number of small files packed into one task under Spark's defaults.
_FILES_PER_TASK = 32
# Number of hash tables that a distinct-count aggregation builds sequentially in one task.
_HASH_TABLES = 4
_WRITE_BUFFER_OPTION = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_OPTION, str(DEFAULT_TASK_BYTES)))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes."""
    return sum(Folder(df.sparkSession, unquote(uri)).size() for uri in df.inputFiles())


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by an aggregation's grouping keys to bound the amount of data per task.

    The aggregation then needs no additional shuffle. Inputs that need at most one task per core
    are returned unchanged.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(_HASH_TABLES * get_input_bytes(df) / _get_task_bytes(spark))
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > spark.sparkContext.defaultParallelism
        else df
    )


def configure_task_size(
    spark: SparkSession, batch_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks for batches of up to ``batch_bytes`` on disk.

    A streaming file source reads the session config for every batch, so the context must stay open
    for the whole job. A restarted stream keeps the partition count from its first run.
    """
    task_bytes = _get_task_bytes(spark)
    options = {
        SHUFFLE_PARTITIONS_OPTION: max(
            get_shuffle_partitions(spark), math.ceil(batch_bytes / task_bytes)
        ),
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        # Without this limit, each directory listing launches one task per file.
        LISTING_PARALLELISM_OPTION: spark.conf.get(
            LISTING_PARALLELISM_OPTION, str(spark.sparkContext.defaultParallelism)
        ),
        # Each state store partition has its own off-heap write buffer, 64 MB by default.
        _WRITE_BUFFER_OPTION: spark.conf.get(_WRITE_BUFFER_OPTION, "8"),
    }
    return session_options(spark, {key: str(value) for key, value in options.items()})


def materialize_in_bounded_tasks(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame using tasks sized for its input files.

    A task buffers all of its input for a wide shuffle, and Spark only splits files into tasks at
    execution time. Inputs that need at most one task per core are returned unchanged.
    """
    spark = df.sparkSession
    input_bytes = get_input_bytes(df)
    if input_bytes <= _get_task_bytes(spark) * spark.sparkContext.defaultParallelism:
        return df
    with configure_task_size(spark, input_bytes):
        return materialize(df)
