"""Route incoming events, blocking those from IPs listed in the bot registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.clock import arrival_seconds
from botsieve.functions.summaries import BOT_PREFIX
from botsieve.operators.joins import Lookup
from botsieve.operators.keyed_registry import filter_by_key_prefix
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import SCHEMAS
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    Job,
    Trigger,
    for_each_batch,
)


def route_events(events: DataFrame, bot_lookup: Lookup) -> DataFrame:
    """Join each IP's registry entry and set ``route`` to ``blocked`` if unexpired on arrival."""
    is_live = F.isnull("expires_at") | (F.col("expires_at") > arrival_seconds())
    route = F.when(F.isnotnull("reg_key") & is_live, "blocked").otherwise("passed")
    return bot_lookup.join(events, ["ip"], "left").withColumn("route", route)


class EventRouter:
    """Writes each event to exactly one of the two ``route`` partitions of ``routed``."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        schema = (
            f"{SCHEMAS['ad_events']}, summary string, expires_at bigint, route string"
        )
        self.routed = BatchTable(
            spark, f"{job_dir}/routed", schema, partition_by=["route"]
        )
        self._checkpoint = f"{job_dir}/checkpoint"

    def start(
        self,
        events: DataFrame,
        snapshot: DataFrame,
        trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    ) -> Job:
        """Route a stream using a snapshot of the keyed registry as of job start."""
        bot_lookup = Lookup(
            filter_by_key_prefix(snapshot, [BOT_PREFIX]).drop("key_prefix")
        )

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.routed.commit(batch_id, route_events(batch_df, bot_lookup))

        return for_each_batch(events, route_batch, self._checkpoint, trigger)

    def blocked(self) -> DataFrame:
        return self.routed.read().filter("route = 'blocked'").drop("route")

    def passed(self) -> DataFrame:
        return (
            self.routed.read()
            .filter("route = 'passed'")
            .drop("route", "summary", "expires_at")
        )
