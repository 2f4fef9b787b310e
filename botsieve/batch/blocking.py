"""Split historical traffic into clean and blocked, using the bot registry as of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.blocks import build_block_intervals, with_blocked_since
from botsieve.operators.verdicts import find_bot_windows
from botsieve.settings import DEFAULTS, Settings


def mark_blocked(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``is_blocked`` and ``blocked_since``. Blocked events still count towards verdicts."""
    ttl_columns = {"bot_ttl": F.lit(settings.bot_ttl)}
    bot_windows = find_bot_windows(events, settings).withColumns(ttl_columns)
    block_intervals = build_block_intervals(bot_windows, settings.window_seconds)
    marked = with_blocked_since(
        events.withColumns(ttl_columns), block_intervals, "unix_time"
    )
    return marked.drop("bot_ttl").withColumn("is_blocked", F.isnotnull("blocked_since"))


def split_traffic(
    events: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write ``route=clean`` and ``route=blocked`` partitions to a new folder and read them back."""
    routed = mark_blocked(events, settings).withColumn(
        "route", F.expr("if(is_blocked, 'blocked', 'clean')")
    )
    routed.write.partitionBy("route").parquet(folder)
    return events.sparkSession.read.schema(routed.schema).parquet(folder)
