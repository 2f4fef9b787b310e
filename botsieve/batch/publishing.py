"""Republish archived events to a topic and load the registries into the lookup store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.messages import encode_message
from botsieve.operators.keyed_registry import apply_first_write_wins, get_live_entries
from botsieve.operators.set_registry import get_live_members
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.store import Store, build_key_commands, build_set_add_commands
from botsieve.sources.topics import Topic


def republish_events(events: DataFrame, topic: Topic) -> None:
    """Publish archived events as JSON messages, using ``event_id`` as the origin."""
    topic.publish(
        events.select(
            encode_message().alias("msg_value"), F.expr("string(event_id) AS origin")
        )
    )


def load_store(
    key_writes: DataFrame,
    set_adds: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Populate an empty store with the state of both registries as of the latest write.

    Each key and set is written with its remaining TTL. Expired entries are skipped.
    """
    write_times = key_writes.select("written_at").unionByName(
        set_adds.select("written_at")
    )
    as_of = F.lit(write_times.selectExpr("max(written_at)").first()[0]).cast("bigint")
    ttl = F.col("seconds_left")
    key_cmds = build_key_commands(
        get_live_entries(apply_first_write_wins(key_writes), as_of), ttl
    )
    set_cmds = build_set_add_commands(get_live_members(set_adds, as_of, settings), ttl)
    store.send(key_cmds.unionByName(set_cmds))
