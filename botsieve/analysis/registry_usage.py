"""Queries over the full history of the keyed registry.

Each entry contributes +1 when written and -1 when it expires. These deltas are summed per
timestamp and then accumulated, which avoids a range join between requests and entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.clock import MINUTE, ceil_to
from botsieve.functions.summaries import is_well_formed, summary_fields
from botsieve.operators.joins import join_lookup
from botsieve.operators.keyed_registry import filter_by_key_prefix
from botsieve.operators.sequences import explode_range


def _match_entries_to_prefixes(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Equi-join keys to prefixes by truncating each key to every requested prefix length."""
    requested_prefixes = requests.select("key_prefix").distinct()
    prefix_lengths = requests.select(F.collect_set(F.length("key_prefix"))).scalar()
    return (
        entries.withColumn("lengths", prefix_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter("length <= length(reg_key)")
        .selectExpr(
            "left(reg_key, length) AS key_prefix",
            "written_at",
            "expires_at",
            "if(length = length(reg_key), struct(expires_at, summary), NULL) AS exact",
        )
        .transform(join_lookup, requested_prefixes, ["key_prefix"], "left_semi")
    )


def resolve_lookups(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each lookup request as of its ``asked_at`` timestamp.

    ``live_keys`` counts the unexpired keys that start with the literal ``key_prefix``, and
    ``summary`` is the value of the unexpired exact match. A null prefix matches nothing.
    """
    deltas = _match_entries_to_prefixes(entries, requests).selectExpr(
        "key_prefix",
        "stack(2, written_at, 1, exact, expires_at, -1, NULL) AS (asked_at, change, exact)",
    )
    request_rows = requests.filter("key_prefix IS NOT NULL").selectExpr(
        "key_prefix", "asked_at", "0 AS change"
    )
    running = Window.partitionBy("key_prefix").orderBy("asked_at")
    results = (
        deltas.unionByName(request_rows, allowMissingColumns=True)
        .groupBy("key_prefix", "asked_at")
        .agg(
            F.sum("change").alias("change"),
            F.first("exact", ignorenulls=True).alias("exact"),
            F.expr("bool_or(change = 0) AS is_asked"),
        )
        .withColumns(
            {
                "live_keys": F.sum("change").over(running),
                "exact": F.last("exact", ignorenulls=True).over(running),
            }
        )
        .filter("is_asked")
        .selectExpr(
            "key_prefix",
            "asked_at",
            "live_keys",
            "if(exact.expires_at > asked_at, exact.summary, NULL) AS summary",
        )
    )
    return join_lookup(
        requests, results, ["key_prefix", "asked_at"], "left"
    ).selectExpr("request_id", "coalesce(live_keys, 0) AS live_keys", "summary")


def compute_occupancy(entries: DataFrame) -> DataFrame:
    """Count live keys and their bytes per key prefix at each minute boundary with a live key."""
    intervals = filter_by_key_prefix(entries).select(
        "key_prefix",
        ceil_to("written_at", MINUTE).alias("enters"),
        ceil_to("expires_at", MINUTE).alias("leaves"),
        F.expr("bigint(octet_length(reg_key)) + octet_length(summary) AS size"),
    )
    running = Window.partitionBy("key_prefix").orderBy("minute")
    occupancy = (
        intervals.selectExpr(
            "key_prefix",
            "stack(2, enters, 1, size, leaves, -1, -size) AS (minute, keys, bytes)",
        )
        .groupBy("key_prefix", "minute")
        .agg(F.sum("keys").alias("keys"), F.sum("bytes").alias("bytes"))
        .withColumns(
            {
                "live_keys": F.sum("keys").over(running),
                "live_bytes": F.sum("bytes").over(running),
                "holds_until": F.lead("minute").over(running) - MINUTE,
            }
        )
        .filter("live_keys > 0")
    )
    return explode_range(
        occupancy, "minute", "holds_until", MINUTE, "minute_start"
    ).select("key_prefix", "minute_start", "live_keys", "live_bytes")


def decode_summaries(writes: DataFrame) -> DataFrame:
    """Parse the counts in each statistics or bot write and check that its IP matches its key."""
    summary = F.col("summary")
    fields = summary_fields(summary)
    return (
        filter_by_key_prefix(writes)
        .withColumnRenamed("ip", "key_ip")
        .withColumn("summary", F.when(is_well_formed(summary), summary))
        .withColumns(fields)
        .selectExpr(
            "write_id",
            "key_prefix",
            "summary IS NOT NULL AS is_well_formed",
            *fields,
            "ip = key_ip AS key_matches",
        )
    )
