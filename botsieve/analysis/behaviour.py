"""Per-address event sequence analysis to detect automation that tumbling windows miss.

Events are pre-aggregated to one row per second, then sorted within daily partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.clock import floor_to
from botsieve.operators.histograms import quantile, with_ranks
from botsieve.operators.sequences import assign_time_blocks
from botsieve.operators.stats import WINDOW_KEY, count_events, assign_windows
from botsieve.settings import DEFAULTS, SESSION_GAP_SECONDS, Settings


def find_peak_rates(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find addresses that exceed the event limit in a sliding window of the configured length.

    ``escapes_rule`` marks addresses whose bursts always span a window boundary, so no tumbling
    window exceeds the limit.
    """
    window_seconds = settings.window_seconds
    limit = F.lit(settings.limits.events)
    per_second = events.groupBy("ip", "unix_time").agg(F.count("*").alias("events"))
    offset = F.try_subtract("unix_time", "block")
    sliding = (
        Window.partitionBy("ip", "block")
        .orderBy(offset)
        .rangeBetween(1 - window_seconds, 0)
    )
    tumbling = Window.partitionBy("ip", "block", floor_to("unix_time", window_seconds))
    return (
        assign_time_blocks(per_second, "unix_time", lookback=window_seconds - 1)
        .withColumns(
            {
                "trailing": F.sum("events").over(sliding),
                "aligned": F.sum("events").over(tumbling),
            }
        )
        .filter("is_own")
        .groupBy("ip")
        .agg(
            F.max("trailing").alias("peak_events"),
            F.expr("min_by(unix_time, struct(-trailing, unix_time)) AS peak_at"),
            F.max("aligned").alias("aligned_peak"),
        )
        .filter(F.col("peak_events") > limit)
        .withColumn("escapes_rule", F.col("aligned_peak") <= limit)
    )


def compute_interval_regularity(
    events: DataFrame, min_gaps: int = 20, pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Measure the regularity of the gaps between each address's active seconds.

    Gaps of ``pause`` seconds or more are excluded. ``regular_share`` is the fraction of gaps
    within one second of the median.
    """
    seconds = assign_time_blocks(
        events.select("ip", "unix_time").distinct(), "unix_time", pause
    )
    previous_time = F.lag("unix_time").over(
        Window.partitionBy("ip", "block").orderBy("unix_time")
    )
    histogram = (
        seconds.withColumn("gap", F.try_subtract("unix_time", previous_time))
        .filter(f"is_own AND gap < {pause}")
        .groupBy("ip", "block", "gap")
        .agg(F.count("*").alias("frequency"))
    )
    return (
        with_ranks(histogram, "ip", "gap")
        .filter(F.col("total") >= min_gaps)
        .withColumn("median_gap", quantile("gap", 500).over(Window.partitionBy("ip")))
        .groupBy("ip")
        .agg(
            F.sum("frequency").alias("gap_count"),
            F.max("median_gap").alias("median_gap"),
            F.expr("sum(gap * frequency) / sum(frequency) AS mean_gap"),
            F.expr("""sum(if(abs(gap - median_gap) <= 1, frequency, 0)) / sum(frequency)
                   AS regular_share"""),
        )
    )


def count_clicks_without_prior_view(
    events: DataFrame,
    lookback: int = SESSION_GAP_SECONDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count clicks with no same-category view in the lookback period, per address with clicks.

    ``no_view_clicks`` counts clicks in windows flagged by the no-views rule. ``excused_clicks``
    counts the subset that had a matching view in an earlier window.
    """
    per_second = events.groupBy("ip", "category_id", "unix_time").agg(*count_events())
    running = Window.partitionBy("ip", "category_id", "block").orderBy("unix_time")
    with_last_view = (
        assign_time_blocks(per_second, "unix_time", lookback)
        .withColumn(
            "viewed_at",
            F.expr("max(if(view_count > 0, unix_time, NULL))").over(running),
        )
        .filter("is_own")
    )
    has_prior_view = f"try_subtract(unix_time, viewed_at) <= {lookback}"
    return (
        assign_windows(with_last_view, settings.window_seconds)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("click_count").alias("clicks"),
            F.sum("view_count").alias("views"),
            F.expr(f"sum(if({has_prior_view}, click_count, 0)) AS backed"),
        )
        .filter("clicks > 0")
        .groupBy("ip")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.expr("sum(clicks - backed) AS blind_clicks"),
            F.expr("sum(if(views = 0, clicks, 0)) AS no_view_clicks"),
            F.expr("sum(if(views = 0, backed, 0)) AS excused_clicks"),
        )
    )
