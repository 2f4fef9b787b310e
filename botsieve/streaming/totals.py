"""Lifetime statistics per IP address, updated incrementally from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.categories import set_size
from botsieve.operators.stats import count_events
from botsieve.sinks.batch_table import UpsertTable
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    consume_if_stored,
    for_each_batch,
)

_SCHEMA = """ip string, event_count bigint, click_count bigint, view_count bigint,
    category_count bigint, first_seen bigint, last_seen bigint, last_category_id bigint"""


def compute_lifetime_totals(events: DataFrame) -> DataFrame:
    """Aggregate events per IP. The last category is chosen by event time, not arrival order."""
    return events.groupBy("ip").agg(
        *count_events(),
        set_size(F.collect_set("category_id")).alias("category_count"),
        F.min("unix_time").alias("first_seen"),
        F.max("unix_time").alias("last_seen"),
        F.expr("max_by(category_id, struct(unix_time, event_id)) AS last_category_id"),
    )


class TotalsAggregator:
    """Upserts a row into ``totals`` for every IP that has events in a batch.

    Running totals live in the state store, so the cost of a batch scales with its input rather than
    the table size. State per IP is at most one entry per category, regardless of event volume.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, compact_every: int = 360
    ) -> None:
        self.totals = UpsertTable(
            spark, f"{output_dir}/totals", _SCHEMA, ["ip"], compact_every=compact_every
        )
        self._checkpoint = f"{output_dir}/checkpoint"

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        updates_df = compute_lifetime_totals(events)
        return for_each_batch(
            updates_df, self._upsert, self._checkpoint, trigger, "update"
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        consume_if_stored(updates_df, batch_id, self.totals)
        self.totals.upsert(batch_id, updates_df)
