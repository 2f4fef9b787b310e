"""Keyed registry operators: one value per key, with a separate TTL for each entry.

A *write* has ``write_id``, ``reg_key``, ``summary``, ``written_at`` and ``ttl_seconds``. Writes
are applied in order of time and id, and those without a positive TTL are ignored. An *entry* is
an accepted write; it is live from ``written_at`` (inclusive) to ``expires_at`` (exclusive).

Only one write per key and second can affect the result, so writes are deduplicated before
sorting. This bounds the work for a hot key by the number of seconds it spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.clock import saturating_add_seconds
from botsieve.functions.rules import any_of
from botsieve.functions.summaries import (
    BOT_PREFIX,
    KEY_PREFIXES,
    STATISTICS_PREFIX,
    address_from_key,
    matching_prefix,
    registry_key,
    window_summary,
)
from botsieve.settings import Settings


def build_registry_entries(verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Build the entries to write at each window's end: statistics, plus a bot entry if flagged."""
    window_end = F.col("window_start") + settings.window_seconds

    def build_entry(prefix: str, ttl: int) -> Column:
        expires_at = saturating_add_seconds(window_end, ttl).alias("expires_at")
        return F.struct(registry_key(prefix).alias("reg_key"), expires_at)

    stats_entry = build_entry(STATISTICS_PREFIX, settings.statistics_ttl)
    bot_entry = build_entry(BOT_PREFIX, settings.bot_ttl)
    return verdicts.filter("window_start IS NOT NULL").select(
        window_summary().alias("summary"),
        window_end.alias("written_at"),
        F.inline(
            F.when(F.col("is_bot"), F.array(stats_entry, bot_entry)).otherwise(
                F.array(stats_entry)
            )
        ),
    )


def filter_by_key_prefix(
    df: DataFrame, prefixes: Sequence[str] = KEY_PREFIXES
) -> DataFrame:
    """Keep rows whose ``reg_key`` matches a prefix, and extract ``key_prefix`` and ``ip``."""
    key = F.col("reg_key")
    return (
        df.filter(any_of(key.startswith(prefix) for prefix in prefixes))
        .withColumn("key_prefix", matching_prefix(key, prefixes))
        .withColumn("ip", address_from_key(key, F.col("key_prefix")))
    )


def _deduplicate_writes_per_second(writes: DataFrame, agg_func: str) -> DataFrame:
    return (
        writes.filter("ttl_seconds > 0")
        .groupBy("reg_key", "written_at")
        .agg(
            F.expr(
                f"{agg_func}(struct(write_id, ttl_seconds, summary), write_id) AS chosen"
            ),
            F.count("*").alias("attempts"),
        )
        .selectExpr(
            "chosen.write_id",
            "reg_key",
            "chosen.summary",
            "written_at",
            "written_at + chosen.ttl_seconds AS expires_at",
            "attempts",
        )
    )


def apply_first_write_wins(
    writes: DataFrame, held: DataFrame | None = None
) -> DataFrame:
    """Return the registry entries, accepting a write only if its key has no live entry.

    A rejected write neither changes the value nor extends its TTL; ``refused_writes`` counts the
    rejections per entry. ``held`` lists the ``reg_key`` and ``expires_at`` of existing entries,
    where a null ``expires_at`` means the entry never expires.
    """
    return insert_if_absent(_deduplicate_writes_per_second(writes, "min_by"), held)


def insert_if_absent(candidates: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Like ``apply_first_write_wins``, for candidate entries already unique per key and second.

    ``attempts`` is the number of writes a row represents, and defaults to 1 if the column is absent.

    Whether a write is accepted depends on the last *accepted* one, which no window function can
    express. The sorted rows are therefore streamed through Arrow, a batch at a time, and the scan
    skips directly from each accepted write to the next.
    """

    def filter_accepted_writes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            keys = rows["reg_key"]
            is_new_key = np.append(
                True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(False)
            )
            write_times, expiry_times = (
                rows["written_at"].to_numpy(),
                rows["expires_at"].to_numpy(),
            )
            # Rank the timestamps so that each row's key and time can be encoded in one sorted array.
            unique_times, key_offsets = np.unique(write_times), is_new_key.cumsum() * (
                len(rows) + 1
            )
            write_ranks, expiry_ranks = (
                key_offsets + np.searchsorted(unique_times, times)
                for times in (write_times, expiry_times)
            )
            first_after_expiry = np.searchsorted(write_ranks, expiry_ranks)
            accepted_indices, index = [], 0
            while index < len(rows):
                accepted_indices.append(index)
                index = max(first_after_expiry.item(index), index + 1)
            attempts = np.add.reduceat(rows["attempts"].to_numpy(), accepted_indices)
            accepted = rows.take(np.array(accepted_indices)).set_column(
                rows.schema.get_field_index("attempts"),
                rows.field("attempts"),
                pa.array(attempts),
            )
            # Carry over the last entry, since it may still reject writes in the next batch.
            carryover = [accepted[-1:]]
            yield accepted[:-1]
        yield from carryover

    if "attempts" not in candidates.columns:
        candidates = candidates.withColumn("attempts", F.lit(1).cast("bigint"))
    if held is not None:
        has_conflict = F.expr(
            "reg_key = held_key AND (held_until IS NULL OR written_at < held_until)"
        )
        existing_entries = held.selectExpr(
            "reg_key AS held_key", "expires_at AS held_until"
        )
        candidates = candidates.join(existing_entries, has_conflict, "left_anti")
    return (
        candidates.repartition("reg_key")
        .sortWithinPartitions("reg_key", "written_at")
        .mapInArrow(filter_accepted_writes, candidates.schema)
        .withColumn("refused_writes", F.expr("attempts - 1"))
        .drop("attempts")
    )


def apply_last_write_wins(writes: DataFrame) -> DataFrame:
    """Return the registry history when each write overwrites the key's value and TTL.

    Each value is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); ``ended_by``
    records whether an ``overwrite`` or its ``expiry`` came first.
    """
    next_write_time = F.lead("written_at").over(
        Window.partitionBy("reg_key").orderBy("written_at")
    )
    return (
        _deduplicate_writes_per_second(writes, "max_by")
        .withColumn("replaced_at", next_write_time)
        .selectExpr(
            "write_id",
            "reg_key",
            "summary",
            "written_at AS valid_from",
            "least(expires_at, replaced_at) AS valid_to",
            "if(replaced_at < expires_at, 'overwrite', 'expiry') AS ended_by",
        )
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each key, treating a null ``written_at`` as the oldest."""
    value_cols = [
        name for name in entries.columns if name not in ("reg_key", "written_at")
    ]
    latest_entry = F.max(F.struct("written_at", *value_cols)).alias("last")
    return entries.groupBy("reg_key").agg(latest_entry).select("reg_key", "last.*")


def merge_writes(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge writes into the snapshot, inserting new keys and replacing expired entries."""
    entries = apply_first_write_wins(writes, held=snapshot).drop("refused_writes")
    return get_latest_entries(
        snapshot.unionByName(entries, allowMissingColumns=True)
    ).drop("written_at")


def get_live_entries(entries: DataFrame, instant: int | Column) -> DataFrame:
    """Return the entries that are live at ``instant`` (epoch seconds), with ``seconds_left``."""
    return entries.withColumn("seconds_left", F.col("expires_at") - instant).filter(
        (F.col("written_at") <= instant) & (F.col("seconds_left") > 0)
    )


def scan_prefixes(
    writes: DataFrame, instant: int, prefixes: Sequence[str] = KEY_PREFIXES
) -> DataFrame:
    """Return first-write-wins entries that match a prefix and are live at the given epoch second.

    Later writes and other keys can't affect the result and are filtered out at the source.
    """
    relevant_writes = filter_by_key_prefix(writes, prefixes).filter(
        F.col("written_at") <= instant
    )
    return filter_by_key_prefix(
        get_live_entries(apply_first_write_wins(relevant_writes), instant), prefixes
    )
