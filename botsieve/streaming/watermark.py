"""An explicit watermark for jobs that need the rows Spark's own would silently drop or buffer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.clock import MAX_EPOCH_SECOND
from botsieve.settings import Settings
from botsieve.sinks.batch_table import BatchTable


@dataclass(frozen=True)
class Watermark:
    """The maximum event time seen so far minus the delay; ``None`` before the first event.

    It is stored as ``watermark`` in an output table's batch metadata, so it is committed together
    with the rows that depend on it and stays consistent across restarts and replays.
    """

    seconds: int | None
    settings: Settings

    @classmethod
    def before(cls, batch_id: int, table: BatchTable, settings: Settings) -> Watermark:
        return cls(table.note(batch_id - 1).get("watermark"), settings)

    @classmethod
    def at(cls, max_event_time: int | None, settings: Settings) -> Watermark:
        """Return the watermark for the given maximum event time."""
        seconds = (
            None
            if max_event_time is None
            else max_event_time - settings.watermark_seconds
        )
        return cls(
            None if seconds is None or seconds < -MAX_EPOCH_SECOND else seconds,
            settings,
        )

    def advanced_by(self, events: DataFrame) -> Watermark:
        batch_watermark = F.try_subtract(
            F.max("unix_time"), F.lit(self.settings.watermark_seconds)
        )
        seconds = events.select(F.greatest(batch_watermark, self.column())).first()[0]
        return Watermark(seconds, self.settings)

    def column(self) -> Column:
        return F.lit(self.seconds).cast("bigint")

    def has_passed(self, time_col: str) -> Column:
        """Return whether ``time_col`` is at or before the watermark; false for nulls."""
        return F.coalesce(F.col(time_col) <= self.column(), F.lit(False))

    def has_closed(self) -> Column:
        """Return whether the window at ``window_start`` ends at or before the watermark."""
        if self.seconds is None:
            return F.lit(False)
        return F.col("window_start") <= self.seconds - self.settings.window_seconds
