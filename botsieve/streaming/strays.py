"""Spark watermarking and state for in-range event times, with a side table for out-of-range ones.

A watermark requires a timestamp column, which spans a few hundred thousand years. Event times sent
in microseconds fall far outside that range. These rows are flagged ``is_stray``: they bypass the
state store and are buffered in a table until the same watermark, as a 64-bit integer, passes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.settings import Settings
from botsieve.sinks.batch_table import SnapshotTable
from botsieve.streaming.runner import Job, Trigger, with_cached_batch, for_each_batch
from botsieve.streaming.watermark import Watermark
from botsieve.workspace import Folder

# Event times within this many seconds of the Unix epoch are in range.
MAX_IN_RANGE_SECONDS = 4_000_000_000_000
# The clock column has a wider range so that out-of-range events close in-range windows on time.
_MAX_CLOCK_SECONDS = 4_400_000_000_000
# Spark's watermark starts at zero, so shift the Unix epoch to the middle of its range.
CLOCK_OFFSET_SECONDS = 4_500_000_000_000

# Called with the rows closed by a batch, the batch ID, and the event time that closed them.
ClosedRowsHandler = Callable[[DataFrame, int, int | None], object]


def is_in_time_range(seconds: Column, margin: int = 0) -> Column:
    return seconds.between(margin - MAX_IN_RANGE_SECONDS, MAX_IN_RANGE_SECONDS - margin)


def with_watermark(events: DataFrame, settings: Settings) -> DataFrame:
    """Add a ``clock`` timestamp column and define the watermark on it."""
    seconds = F.least(
        F.greatest("unix_time", F.lit(-_MAX_CLOCK_SECONDS)), F.lit(_MAX_CLOCK_SECONDS)
    )
    timestamped_df = events.withColumn(
        "clock", F.timestamp_seconds(seconds + CLOCK_OFFSET_SECONDS)
    )
    return timestamped_df.withWatermark(
        "clock", f"{settings.watermark_seconds} seconds"
    )


def clock_to_epoch_seconds(clock_col: str) -> Column:
    return F.unix_seconds(clock_col) - CLOCK_OFFSET_SECONDS


def _max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def _get_max_clock_before_batch(
    checkpoint: Folder, batch_id: int, settings: Settings
) -> int | None:
    """Return the maximum clock time before a batch, derived from its offset log watermark."""
    metadata = json.loads(checkpoint.read_text(f"offsets/{batch_id}").splitlines()[1])
    seconds = (
        metadata["batchWatermarkMs"] // 1000
        + settings.watermark_seconds
        - CLOCK_OFFSET_SECONDS
    )
    return seconds if seconds > -_MAX_CLOCK_SECONDS else None


def for_closed_rows(
    stateful_df: DataFrame,
    out_of_range_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    handler: ClosedRowsHandler,
    settings: Settings,
    checkpoint: str,
    trigger: Trigger,
    unpack: Callable[[DataFrame, int], DataFrame] | None = None,
) -> Job:
    """Call ``handler`` on each batch's stateful output and the out-of-range rows it closes.

    An out-of-range row has its event's ``unix_time`` and ``closes_at``, the watermark at which it
    closes (null if it never does). ``merge`` aggregates these rows together with any rows of
    ``stateful_df`` flagged ``is_stray``.

    Each row of ``stateful_df`` represents ``event_count`` events. ``unpack`` prepares the closed
    rows for ``handler`` and receives an upper bound on their events plus out-of-range rows.
    """
    spark = stateful_df.sparkSession
    flagged_df = out_of_range_df.withColumn("is_stray", F.lit(True))
    combined_df = stateful_df.unionByName(flagged_df, allowMissingColumns=True)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in out_of_range_df.drop("unix_time").dtypes
    )
    pending_table = SnapshotTable(spark, f"{checkpoint}-strays", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = pending_table.note(batch_id - 1)
        prev_clock = _get_max_clock_before_batch(
            Folder(spark, checkpoint), batch_id, settings
        )
        # This action evaluates the whole batch, which also makes Spark commit its state.
        n_closed, n_new, max_new_time = batch_df.selectExpr(
            "coalesce(sum(event_count) FILTER (WHERE NOT is_stray), 0)",
            "count_if(is_stray)",
            "max(unix_time) FILTER (WHERE is_stray)",
        ).first()
        prev_max_time = _max_time(prev_metadata.get("latest_time"), prev_clock)
        max_time = _max_time(prev_max_time, max_new_time)
        # If out-of-range rows advance the clock, Spark only closes its own rows in the next batch.
        # Those must be emitted first, so keep using the previous event time.
        clamped_clock = _max_time(prev_clock, -_MAX_CLOCK_SECONDS)
        advances_clock = (
            max_new_time is not None
            and min(max_new_time, _MAX_CLOCK_SECONDS) > clamped_clock
        )
        event_time = prev_max_time if advances_clock else max_time

        closed_df = batch_df.filter("NOT is_stray")
        open_df = None
        if n_new or prev_metadata.get("row_count"):
            was_closed = Watermark.at(prev_max_time, settings).has_passed("closes_at")
            is_late = F.isnotnull("unix_time") & was_closed
            new_df = batch_df.filter(F.col("is_stray") & ~is_late).select(
                pending_table.schema.names
            )
            pending_df = pending_table.read_batches(
                [batch_id - 1] if prev_metadata else []
            ).drop("batch_id")
            merged_df = merge(new_df.unionByName(pending_df))
            is_closed = Watermark.at(event_time, settings).has_passed("closes_at")
            closed_df = closed_df.unionByName(
                merged_df.filter(is_closed), allowMissingColumns=True
            )
            open_df = merged_df.filter(~is_closed)
            n_closed += n_new + prev_metadata.get("row_count", 0)
        if not n_closed:
            # limit(0) lets the optimizer prune the handler's scans and shuffles.
            closed_df = closed_df.limit(0)
        handler(
            unpack(closed_df, n_closed) if unpack else closed_df, batch_id, event_time
        )
        pending_table.commit(batch_id, open_df, latest_time=max_time)

    # Cache on disk: a backlog closes in one batch and would starve its tasks of execution memory.
    return for_each_batch(
        combined_df,
        with_cached_batch(process_batch, StorageLevel.DISK_ONLY),
        checkpoint,
        trigger,
    )
