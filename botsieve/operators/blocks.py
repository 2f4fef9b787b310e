"""Build and look up block intervals: the periods during which an IP is in the bot registry.

The TTL is stored in the ``bot_ttl`` column, so several TTLs can be evaluated in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.clock import floor_to
from botsieve.operators.joins import join_lookup
from botsieve.operators.keyed_registry import insert_if_absent

_TIME_BUCKET_KEY = ["ip", "bot_ttl", "stretch"]


def build_block_intervals(flagged_windows: DataFrame, window_seconds: int) -> DataFrame:
    """Start a block at the end of each flagged window, unless its IP is already blocked then."""
    registry_writes = flagged_windows.selectExpr(
        "ip",
        "bot_ttl",
        "concat(bot_ttl, ' ', ip) AS reg_key",
        f"try_add(window_start, {window_seconds}) AS written_at",
        f"try_add(window_start, {window_seconds}L + bot_ttl) AS expires_at",
    )
    accepted_writes = insert_if_absent(registry_writes.filter("expires_at IS NOT NULL"))
    return accepted_writes.selectExpr("ip", "bot_ttl", "written_at AS blocked_since")


def with_blocked_since(df: DataFrame, blocks: DataFrame, time_col: str) -> DataFrame:
    """Add ``blocked_since``: the start of the block active for the IP at ``time_col``, or null.

    Time is split into buckets one TTL wide. A block overlaps at most two buckets and a bucket at
    most two blocks per IP, so the range join becomes an equi-join on IP and time bucket.
    """
    ttl = F.col("bot_ttl")
    blocks_by_bucket = (
        blocks.withColumn("first", floor_to("blocked_since", ttl))
        .selectExpr(
            "ip",
            "bot_ttl",
            """stack(2, first, blocked_since, NULL, first + bot_ttl, NULL, blocked_since)
               AS (stretch, begun_here, begun_before)""",
        )
        .groupBy(*_TIME_BUCKET_KEY)
        .agg(
            F.max("begun_here").alias("begun_here"),
            F.max("begun_before").alias("begun_before"),
        )
    )
    blocked_since = F.expr(f"""CASE WHEN {time_col} >= begun_here THEN begun_here
                 WHEN {time_col} < begun_before + bot_ttl THEN begun_before END""")
    return (
        df.withColumn("stretch", floor_to(time_col, ttl))
        .transform(join_lookup, blocks_by_bucket, _TIME_BUCKET_KEY, "left")
        .select(*df.columns, blocked_since.alias("blocked_since"))
    )
