"""SparkSession setup with options tuned for the jobs.

The options do not affect results: every operator also works in an externally created session, in
any time zone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_OPTION = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each column slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "botsieve",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; if ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(LISTING_PARALLELISM_OPTION, None) is None:
        # Parallel file listing launches one task per path, which only pays off on a cluster.
        spark.conf.set(
            LISTING_PARALLELISM_OPTION, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for cases AQE can't tune, such as streaming state.

    Spark's default of 200 is far too high for local mode, so use one per core there unless set.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_OPTION, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_OPTION))


def get_running_query_id(spark: SparkSession) -> str | None:
    """Return the current micro-batch's streaming query ID, which is stable per checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")
