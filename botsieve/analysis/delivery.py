"""Analysis of how the delay between event time and arrival time affects detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.clock import MINUTE, arrival_seconds, floor_to
from botsieve.operators.events import is_usable, filter_usable_events
from botsieve.operators.histograms import quantile, with_ranks
from botsieve.operators.joins import join_lookup
from botsieve.operators.sequences import explode_range
from botsieve.operators.stats import WINDOW_KEY, count_events, assign_windows
from botsieve.operators.verdicts import add_window_verdict, compute_window_verdicts
from botsieve.settings import DEFAULTS, Settings
from botsieve.workspace import materialize

WATERMARK_CANDIDATES = (0, 10, 30, 60, 300, 600, 3600)


def compare_verdicts_by_time_mode(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare event-time and arrival-time verdicts for each address flagged in either mode."""
    limits = settings.limits
    counts = events.groupBy(
        "ip",
        floor_to("unix_time", settings.window_seconds).alias("sent_window"),
        floor_to(arrival_seconds(), settings.window_seconds).alias("arrived_window"),
        (F.col("category_id") if limits.spread_decides else F.lit(0)).alias(
            "category_id"
        ),
    ).agg(*count_events())
    by_event_time = add_window_verdict(counts, "sent_window", limits, "sent")
    verdicts = add_window_verdict(by_event_time, "arrived_window", limits, "arrived")
    return (
        verdicts.filter("sent.is_bot OR arrived.is_bot")
        .groupBy("ip")
        .agg(
            F.expr("""CASE WHEN NOT bool_or(arrived.is_bot) THEN 'event_time'
                        WHEN NOT bool_or(sent.is_bot) THEN 'arrival_time'
                        ELSE 'both' END AS flagged_by"""),
            F.expr("count_if(sent.is_bot AND sent.is_first) AS event_time_windows"),
            F.expr(
                "count_if(arrived.is_bot AND arrived.is_first) AS arrival_time_windows"
            ),
            F.expr(
                "sum(if(sent.is_bot AND arrived.is_bot, event_count, 0)) AS events_both"
            ),
            F.expr("sum(if(arrived.is_bot, 0, event_count)) AS events_event_time_only"),
            F.expr("sum(if(sent.is_bot, 0, event_count)) AS events_arrival_only"),
        )
    )


def estimate_watermark_drops(
    events: DataFrame,
    delays: Sequence[int] = WATERMARK_CANDIDATES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate how much late data the event-time detector would drop for each watermark delay.

    Assumes one micro-batch per batch interval of arrival time. A batch's ``clock`` (the maximum
    event time of all preceding batches) is independent of the delay, so a single aggregation
    covers all delays.
    """
    batched = assign_windows(events, settings.window_seconds).withColumn(
        "batch", floor_to(arrival_seconds(), settings.batch_seconds)
    )
    # This unpartitioned window only processes one row per batch, regardless of event volume.
    preceding_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = (
        batched.groupBy("batch")
        .agg(F.max("unix_time").alias("latest"))
        .select("batch", F.max("latest").over(preceding_batches).alias("clock"))
    )
    drop_count_exprs = (
        f"count_if(window_start <= clock - {settings.window_seconds + delay}) AS dropped_{delay}"
        for delay in delays
    )
    windows = (
        join_lookup(batched, max_event_times, ["batch"])
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("events"), *map(F.expr, drop_count_exprs))
    )
    drop_metrics_sql = ", ".join(
        f"""struct({delay} AS delay_seconds,
                   coalesce(sum(dropped_{delay}), 0) AS dropped_events,
                   sum(dropped_{delay}) / sum(events) AS dropped_share,
                   count_if(dropped_{delay} BETWEEN 1 AND events - 1) AS damaged_windows,
                   count_if(dropped_{delay} = events) AS lost_windows)"""
        for delay in delays
    )
    return windows.selectExpr(f"array({drop_metrics_sql}) AS losses").selectExpr(
        "inline(losses)"
    )


def build_arrival_timeline(
    archive: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate traffic, invalid rows, flagged traffic and median delay by arrival minute.

    Minutes without arrivals are zero-filled so that outages show up in charts. Each window is
    attributed to the minute in which it starts.
    """
    with_minute = archive.withColumn(
        "minute_start", floor_to(arrival_seconds(), MINUTE)
    )
    traffic = (
        compute_window_verdicts(
            filter_usable_events(archive), settings, arrival_seconds()
        )
        .groupBy(floor_to("window_start", MINUTE).alias("minute_start"), "ip")
        .agg(
            F.sum("event_count").alias("events"),
            F.expr("sum(if(is_bot, event_count, 0)) AS flagged"),
        )
        .groupBy("minute_start")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("ip_count"),
            F.sum("flagged").alias("flagged_events"),
            F.expr("count_if(flagged > 0) AS flagged_ips"),
        )
    )
    delay = F.when(is_usable(), F.try_subtract(arrival_seconds(), "unix_time"))
    histogram = with_minute.groupBy("minute_start", delay.alias("delay")).agg(
        F.count_if(is_usable()).alias("frequency"),
        F.count_if(~is_usable()).alias("invalid"),
    )
    quality = materialize(
        with_ranks(histogram, "minute_start", "delay")
        .groupBy("minute_start")
        .agg(
            F.sum("invalid").alias("invalid_rows"),
            quantile("delay", 500).alias("median_delay"),
        )
    )
    time_range = quality.selectExpr(
        "min(minute_start) AS earliest", "max(minute_start) AS latest"
    )
    minutes = explode_range(time_range, "earliest", "latest", MINUTE, "minute_start")
    count_cols = [
        "invalid_rows",
        "event_count",
        "ip_count",
        "flagged_events",
        "flagged_ips",
    ]
    return (
        minutes.join(quality, "minute_start", "left")
        .join(traffic, "minute_start", "left")
        .fillna(0, count_cols)
        .select("minute_start", *count_cols, "median_delay")
    )


def detect_clock_skew(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find addresses whose clock skew degrades event-time detection.

    The offset is event time minus arrival time. A clock that is ahead by more than the watermark
    delay (``runs_ahead``) closes windows early for all addresses. If the median lag is at least
    the window length plus the delay (``lags_behind``), the address's events are dropped as late
    data, so it is rarely evaluated.
    """
    offset = F.try_subtract("unix_time", arrival_seconds()).alias("offset")
    histogram = events.groupBy("ip", offset).agg(F.count("*").alias("frequency"))
    lateness_threshold = settings.window_seconds + settings.watermark_seconds
    return (
        with_ranks(histogram, "ip", "offset")
        .groupBy("ip")
        .agg(
            F.sum("frequency").alias("event_count"),
            quantile("offset", 500).alias("median_offset"),
            F.max("offset").alias("greatest_offset"),
        )
        .withColumn("runs_ahead", F.col("greatest_offset") > settings.watermark_seconds)
        .withColumn("lags_behind", F.col("median_offset") <= -lateness_threshold)
        .filter("runs_ahead OR lags_behind")
    )
