"""Queries that replay, read, migrate and publish the keyed and set registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis.registry_usage import (
    resolve_lookups,
    decode_summaries,
    compute_occupancy,
)
from botsieve.batch.publishing import load_store
from botsieve.operators.keyed_registry import (
    apply_first_write_wins,
    apply_last_write_wins,
    scan_prefixes,
)
from botsieve.operators.set_registry import (
    convert_to_keyed_entries,
    get_live_members,
    get_members_by_generation,
)
from botsieve.plans.sql_parts import (
    SUMMARY_PATTERN,
    build_accepted_writes_cte,
    build_floor_expr,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.registry_table import RegistrySnapshots
from botsieve.sinks.store import OutboxStore, Store
from botsieve.sources.tables import read_table
from botsieve.workspace import new_folder_path

# 2025-03-09 00:00 UTC.
SCAN_INSTANT = 1_741_478_400

_KEY_PREFIX = "regexp_extract(reg_key, '^(stat_|bot_)')"


def registry_first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay key writes with first-write-wins semantics, rejecting writes to unexpired keys."""
    return apply_first_write_wins(read_table(spark, data_dir, "key_writes"))


ACCEPTED_WRITES_SQL = f"""
WITH RECURSIVE {build_accepted_writes_cte()},
totals AS (SELECT reg_key, count(*) AS writes FROM numbered GROUP BY reg_key)
SELECT write_id, reg_key, summary, written_at, expires_at,
       lead(place, 1, writes + 1) OVER (PARTITION BY reg_key ORDER BY place) - place - 1
           AS refused_writes
FROM accepted JOIN totals USING (reg_key)
"""


def registry_latest_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay key writes with last-write-wins semantics and return each key's value history."""
    return apply_last_write_wins(read_table(spark, data_dir, "key_writes"))


VALUE_HISTORY_SQL = """
WITH ordered AS (
    SELECT *, written_at + ttl_seconds AS expires_at,
           lead(written_at) OVER (PARTITION BY reg_key ORDER BY written_at, write_id) AS next_at
    FROM key_writes WHERE ttl_seconds > 0
)
SELECT write_id, reg_key, summary, written_at AS valid_from, least(expires_at, next_at) AS valid_to,
       CASE WHEN next_at < expires_at THEN 'overwrite' ELSE 'expiry' END AS ended_by
FROM ordered WHERE valid_to > valid_from
"""


def registry_merge_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry snapshot, merge in the key writes, and return the latest entry per key."""
    writes = read_table(spark, data_dir, "key_writes")
    snapshot = read_table(spark, data_dir, "registry_snapshot")
    registry = RegistrySnapshots(spark, new_folder_path(spark, "registry"))
    registry.replace(snapshot.withColumn("write_id", F.lit(None).cast("bigint")))
    registry.merge(writes)
    as_of = writes.select(F.max("written_at")).scalar()
    return registry.read().withColumn(
        "is_live", F.coalesce(F.col("expires_at") > as_of, F.lit(True))
    )


MERGED_SNAPSHOT_SQL = f"""
WITH RECURSIVE unhindered AS (
    FROM key_writes ANTI JOIN registry_snapshot AS dump
      ON dump.reg_key = key_writes.reg_key AND (expires_at IS NULL OR expires_at > written_at)
), {build_accepted_writes_cte("unhindered")},
entries AS (
    SELECT reg_key, summary, expires_at, write_id, place FROM accepted
    UNION ALL SELECT reg_key, summary, expires_at, NULL, 0 FROM registry_snapshot
)
SELECT * EXCLUDE (place),
       coalesce(expires_at > (SELECT max(written_at) FROM key_writes), true) AS is_live
FROM entries QUALIFY place = max(place) OVER (PARTITION BY reg_key)
"""


def registry_prefix_scan(
    spark: SparkSession, data_dir: str, instant: int = SCAN_INSTANT
) -> DataFrame:
    """Return the unexpired statistics and bot entries as of ``instant`` (epoch seconds)."""
    return scan_prefixes(read_table(spark, data_dir, "key_writes"), instant).select(
        "reg_key", "key_prefix", "ip", "summary", "seconds_left"
    )


LIVE_ENTRIES_SQL = f"""
WITH RECURSIVE {build_accepted_writes_cte()}
SELECT reg_key, {_KEY_PREFIX} AS key_prefix, substr(reg_key, length(key_prefix) + 1) AS ip, summary,
       expires_at - {SCAN_INSTANT} AS seconds_left
FROM accepted WHERE key_prefix <> '' AND written_at <= {SCAN_INSTANT} AND seconds_left > 0
"""


def registry_bulk_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logged key and prefix lookups, each as of its request time."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return resolve_lookups(registry_first_write_wins(spark, data_dir), requests)


LOOKUP_ANSWERS_SQL = f"""
WITH RECURSIVE {build_accepted_writes_cte()},
hits AS (
    SELECT request_id, count(*) AS live_keys, max(summary) FILTER (reg_key = key_prefix) AS summary
    FROM lookup_requests JOIN accepted ON written_at <= asked_at AND asked_at < expires_at
    WHERE starts_with(reg_key, key_prefix) GROUP BY request_id
)
SELECT request_id, coalesce(live_keys, 0) AS live_keys, summary
FROM lookup_requests LEFT JOIN hits USING (request_id)
"""


def registry_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexpired statistics and bot keys and their bytes per minute, for store sizing."""
    return compute_occupancy(registry_first_write_wins(spark, data_dir))


OCCUPANCY_SQL = f"""
WITH RECURSIVE {build_accepted_writes_cte()},
live AS (
    SELECT *, {_KEY_PREFIX} AS key_prefix,
           unnest(range({build_floor_expr("(written_at + 59)", 60)}, expires_at, 60)) AS minute_start
    FROM accepted
)
SELECT key_prefix, minute_start, count(*) AS live_keys,
       sum(strlen(reg_key) + strlen(summary))::BIGINT AS live_bytes
FROM live WHERE key_prefix <> '' GROUP BY ALL
"""


def decode_registry_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse summaries into typed statistics, flagging malformed values and key mismatches."""
    return decode_summaries(read_table(spark, data_dir, "key_writes"))


DECODED_SUMMARIES_SQL = f"""
WITH matched AS (
    SELECT *, {_KEY_PREFIX} AS key_prefix,
           regexp_matches(summary, '{SUMMARY_PATTERN}') AS is_well_formed,
           CASE WHEN is_well_formed THEN regexp_extract(
               summary, '{SUMMARY_PATTERN}', ['ip', 'events', 'clicks', 'views', 'categories']
           ) END AS fields
    FROM key_writes WHERE key_prefix <> ''
)
SELECT write_id, key_prefix, is_well_formed, fields.ip AS ip,
       fields.events::BIGINT AS event_count, fields.clicks::BIGINT AS click_count,
       fields.views::BIGINT AS view_count, fields.categories::BIGINT AS category_count,
       reg_key = key_prefix || fields.ip AS key_matches
FROM matched
"""


def set_registry_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay writes to the set registries and return the members of each generation."""
    return get_members_by_generation(
        read_table(spark, data_dir, "set_writes"), settings
    )


SET_MEMBERS_SQL = """
WITH pauses AS (
    SELECT *, written_at - lag(written_at) OVER (PARTITION BY set_name ORDER BY written_at) AS pause
    FROM set_writes
),
generations AS (
    SELECT *, max(written_at) FILTER (pause IS NULL OR pause >= 600)
                  OVER (PARTITION BY set_name ORDER BY written_at) AS generation_start
    FROM pauses
)
SELECT set_name, generation_start, summary,
       min(written_at) AS first_added_at, count(*) AS add_count,
       max(max(written_at)) OVER (PARTITION BY set_name, generation_start) + 600 AS expires_at
FROM generations GROUP BY set_name, generation_start, summary
"""


def set_registry_scan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    instant: int = SCAN_INSTANT,
) -> DataFrame:
    """Return the unexpired set members as of ``instant`` (epoch seconds)."""
    members = get_live_members(
        read_table(spark, data_dir, "set_writes"), instant, settings
    )
    return members.select("set_name", "summary", "first_added_at", "seconds_left")


LIVE_MEMBERS_SQL = f"""
WITH set_writes AS (FROM main.set_writes WHERE written_at <= {SCAN_INSTANT})
SELECT set_name, summary, first_added_at, expires_at - {SCAN_INSTANT} AS seconds_left
FROM ({SET_MEMBERS_SQL}) WHERE seconds_left > 0
"""


def migrate_sets_to_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Migrate the statistics and bot sets to a stored registry keyed by prefix and IP address."""
    registry = RegistrySnapshots(spark, new_folder_path(spark, "migration"))
    registry.replace(
        convert_to_keyed_entries(read_table(spark, data_dir, "set_writes"), settings)
    )
    return registry.read().drop("write_id")


MIGRATED_KEYS_SQL = f"""
SELECT CASE set_name WHEN 'bots' THEN 'bot_' ELSE 'stat_' END
           || regexp_extract(summary, '{SUMMARY_PATTERN}', 1) AS reg_key,
       summary, written_at + 600 AS expires_at
FROM set_writes
WHERE set_name IN ('statistics', 'bots') AND regexp_matches(summary, '{SUMMARY_PATTERN}')
  AND expires_at > (SELECT max(written_at) FROM set_writes)
QUALIFY row_number() OVER (PARTITION BY reg_key ORDER BY written_at DESC, write_id DESC) = 1
"""


def deliver_registries_to_store(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Convert the unexpired entries of both registries into lookup store commands with TTLs.

    The commands are written to an outbox and returned. If a ``store`` such as a ``RedisStore`` is
    provided, the executors also send the commands to it.
    """
    outbox = OutboxStore(new_folder_path(spark, "outbox"))
    key_writes = read_table(spark, data_dir, "key_writes")
    load_store(key_writes, read_table(spark, data_dir, "set_writes"), outbox, settings)
    commands = outbox.read(spark)
    if store:
        store.send(commands)
    return commands


STORE_COMMANDS_SQL = f"""
WITH RECURSIVE {build_accepted_writes_cte()},
contents AS (
    SELECT 'SETNX' AS command, reg_key AS store_key, summary AS value, expires_at FROM accepted
    UNION ALL SELECT 'SADD', set_name, summary, expires_at FROM ({SET_MEMBERS_SQL})
),
times AS (SELECT written_at FROM key_writes UNION ALL SELECT written_at FROM set_writes)
SELECT * EXCLUDE (expires_at), expires_at - (SELECT max(written_at) FROM times) AS ttl_seconds
FROM contents WHERE expires_at > (SELECT max(written_at) FROM times)
"""
