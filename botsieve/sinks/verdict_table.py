"""A table of window statistics and verdicts that supports incremental merges of new events."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.categories import bounded_union, set_size, set_union
from botsieve.functions.clock import floor_to
from botsieve.functions.rules import is_bot
from botsieve.operators.stats import (
    COUNTERS,
    WINDOW_KEY,
    compute_capped_window_stats,
    compute_window_stats,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import UpsertTable

_SCHEMA = """ip string, window_start bigint, event_count bigint, click_count bigint,
    view_count bigint, categories array<bigint>, category_count bigint, is_bot boolean,
    added_events bigint, was_bot boolean"""


class VerdictTable(UpsertTable):
    """Statistics and verdicts with one row per IP and window.

    ``added_events`` and ``was_bot`` describe the last merge that updated a row; ``was_bot`` is
    null if that merge inserted it. A ``capped`` table counts categories only up to the limit plus
    one, which keeps rows small without affecting verdicts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings = DEFAULTS,
        *,
        capped: bool = False,
    ) -> None:
        super().__init__(spark, path, _SCHEMA, WINDOW_KEY, time="window_start")
        self._settings = settings
        self._cap = settings.limits.category_cap if capped else None

    def merge_events(
        self,
        batch_id: int,
        events_df: DataFrame,
        time_col: Column | str = "unix_time",
        min_time: int | None = None,
        **metadata: Any,
    ) -> dict[str, Any]:
        """Merge events into their windows and recompute verdicts. Replaying a batch is a no-op.

        Only batches that may overlap the events' windows are read. Pass a known lower bound on
        ``time_col`` as ``min_time`` to avoid an extra scan of the events.
        """
        if self.has(batch_id):
            return self.note(batch_id)
        window_seconds = self._settings.window_seconds
        batch_ids = []
        if batch_id > 0:
            if min_time is None:
                min_time = events_df.select(
                    F.min(floor_to(time_col, window_seconds))
                ).first()[0]
            if min_time is None:
                return self.commit(batch_id, None, **metadata)
            batch_ids = self.batches_since(
                min_time - min_time % window_seconds, before=batch_id
            )
        if self._cap is None:
            delta_df = compute_window_stats(events_df, window_seconds, time_col)
        else:
            delta_df = compute_capped_window_stats(
                events_df, window_seconds, self._cap, time_col
            )
        return self.upsert(
            batch_id, self._merged(self.newest_in(batch_ids), delta_df), **metadata
        )

    def merge_delivery(self, delivery_name: str, events_df: DataFrame) -> DataFrame:
        """Merge a named delivery, such as one day's late events, and return the upserted rows.

        Deliveries are deduplicated by name, so merging one again is a no-op.
        """
        metadata = self.last_note_with(delivery=delivery_name) or self.merge_events(
            self.next_batch_id(), events_df, delivery=delivery_name
        )
        return self.newest_in([metadata["batch_id"]])

    def _merged(self, existing_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        previous_stats = F.struct(*COUNTERS, "categories", "is_bot").alias("before")
        existing = F.expr("coalesce(before.categories, array())")
        incoming = F.col("categories")
        if self._cap is None:
            categories = set_union(existing, incoming)
            category_count = set_size("categories")
        else:
            categories = bounded_union(existing, incoming, self._cap)
            category_count = F.least(set_size("categories"), F.lit(self._cap + 1))
        return (
            delta_df.join(
                existing_df.select(*WINDOW_KEY, previous_stats), WINDOW_KEY, "left"
            )
            .withColumns(
                {
                    **{
                        name: F.expr(f"{name} + coalesce(before.{name}, 0)")
                        for name in COUNTERS
                    },
                    "categories": categories,
                    "added_events": F.col("event_count"),
                    "was_bot": F.col("before.is_bot"),
                }
            )
            .withColumn("category_count", category_count)
            .withColumn("is_bot", is_bot(self._settings.limits))
        )
