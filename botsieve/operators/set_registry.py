"""Set registry operators: members are deduplicated, and each add resets the whole set's TTL.

An *add* has ``set_name``, ``summary`` and ``written_at``. Members never expire individually. A set
that receives no add within its TTL is cleared, and the next add starts a new *generation*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.clock import floor_to
from botsieve.functions.summaries import (
    BOT_PREFIX,
    BOT_SET,
    STATISTICS_PREFIX,
    STATISTICS_SET,
    is_well_formed,
    registry_key,
    summary_fields,
)
from botsieve.operators.joins import join_lookup
from botsieve.operators.sequences import sessionize
from botsieve.settings import DEFAULTS, Settings


def get_set_ttl(settings: Settings) -> Column:
    """Return the TTL of the set named in ``set_name``."""
    return F.expr(
        f"if(set_name = '{BOT_SET}', {settings.bot_ttl}, {settings.statistics_ttl})"
    )


def _compute_generations(adds: DataFrame, ttl: Column) -> DataFrame:
    return sessionize(adds, "set_name", "written_at", ttl).select(
        "set_name",
        "stretch",
        F.col("run_first").alias("generation_start"),
        (F.col("run_last") + ttl).alias("expires_at"),
    )


def _assign_members_to_generations(
    adds: DataFrame, generations: DataFrame, ttl: Column
) -> DataFrame:
    """Aggregate adds per generation and member. With few sets, grouping or sorting by set alone would skew."""
    return (
        adds.withColumn("stretch", floor_to("written_at", ttl))
        .transform(join_lookup, generations, ["set_name", "stretch"])
        .groupBy("set_name", "generation_start", "summary")
        .agg(
            F.min("written_at").alias("first_added_at"),
            F.count("*").alias("add_count"),
            F.max("expires_at").alias("expires_at"),
        )
    )


def get_members_by_generation(
    adds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per set, generation and member, with the generation's expiry time."""
    ttl = get_set_ttl(settings)
    return _assign_members_to_generations(adds, _compute_generations(adds, ttl), ttl)


def get_current_members(adds: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the members of each set as of its latest add."""
    ttl = get_set_ttl(settings)
    latest_start = F.max("generation_start").over(Window.partitionBy("set_name"))
    generations = _compute_generations(adds, ttl).withColumn("newest", latest_start)
    return _assign_members_to_generations(
        adds, generations.filter("generation_start = newest").drop("newest"), ttl
    )


def get_live_members(
    adds: DataFrame, instant: int | Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members of sets that are live at ``instant`` (epoch seconds), with ``seconds_left``."""
    members = get_current_members(adds.filter(F.col("written_at") <= instant), settings)
    members_with_ttl = members.withColumn("seconds_left", F.col("expires_at") - instant)
    return members_with_ttl.filter("seconds_left > 0")


def convert_to_keyed_entries(
    adds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the statistics and bot sets, as of the latest add, to one entry per set and IP address.

    Each key gets its address's latest summary, by time and ``write_id``, and expires one TTL after
    that write. Malformed members and those still live only because of the shared TTL are dropped.
    """
    summary = F.col("summary")
    prefix = F.expr(
        f"if(set_name = '{BOT_SET}', '{BOT_PREFIX}', '{STATISTICS_PREFIX}')"
    )
    migration_time = adds.select(F.max("written_at")).scalar()
    return (
        adds.filter(F.col("set_name").isin(STATISTICS_SET, BOT_SET))
        .withColumn("expires_at", F.col("written_at") + get_set_ttl(settings))
        .filter((F.col("expires_at") > migration_time) & is_well_formed(summary))
        .groupBy(registry_key(prefix, summary_fields(summary)["ip"]).alias("reg_key"))
        .agg(
            F.max(F.struct("written_at", "write_id", "summary", "expires_at")).alias(
                "last"
            )
        )
        .select("reg_key", "last.summary", "last.expires_at", "last.write_id")
    )
