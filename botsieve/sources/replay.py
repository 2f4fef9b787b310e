"""Replay an archive as a stream, one arrival-time period at a time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from botsieve.functions.clock import arrival_seconds, floor_to
from botsieve.session import session_options
from botsieve.sizing import configure_task_size, get_input_bytes
from botsieve.workspace import Folder

_PERIOD_PREFIX = "period="
# A task writes up to this many periods concurrently, then falls back to sorting its remaining rows.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Replay:
    """Simulates how a streaming job would have processed past traffic, including late events.

    Rows are staged unchanged in a new directory, partitioned by ``arrived_at`` period without a
    shuffle. Releasing a period atomically moves its files into the stream's input directory, so
    they form a single micro-batch regardless of file count.
    """

    def __init__(self, df: DataFrame, period_seconds: int, path: str) -> None:
        spark = df.sparkSession
        self._folder = Folder(spark, path)
        self._folder.make("released")
        with_period_df = df.withColumn(
            "period", floor_to(arrival_seconds(), period_seconds)
        )
        with configure_task_size(spark, get_input_bytes(df)), session_options(
            spark, _CONCURRENT_WRITER_OPTIONS
        ):
            with_period_df.write.partitionBy("period").parquet(f"{path}/waiting")
        reader = spark.readStream.schema(df.schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(
            f"{path}/released"
        )

    def _waiting(self) -> list[int]:
        names = (
            name
            for name in self._folder.names("waiting")
            if name.startswith(_PERIOD_PREFIX)
        )
        return sorted(int(name.removeprefix(_PERIOD_PREFIX)) for name in names)

    def peak_bytes(self) -> int:
        """Return the on-disk size of the largest pending period in bytes."""
        sizes = (
            self._folder.size(f"waiting/{_PERIOD_PREFIX}{period}")
            for period in self._waiting()
        )
        return max(sizes, default=0)

    def releases(self) -> Iterator[int]:
        """Release one period per iteration and yield its start time in epoch seconds."""
        for period in self._waiting():
            self._folder.rename(
                f"waiting/{_PERIOD_PREFIX}{period}", f"released/{period}"
            )
            yield period
