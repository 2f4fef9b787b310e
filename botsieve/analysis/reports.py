"""Reports that aggregate verdicts by period, incident, category, offender and subnet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.addresses import enclosing_subnets
from botsieve.functions.clock import DAY, HOUR, MINUTE, floor_to
from botsieve.operators.joins import join_lookup
from botsieve.operators.sequences import sessionize
from botsieve.operators.stats import (
    WINDOW_KEY,
    count_categories,
    count_events,
    assign_windows,
    sum_counters,
)
from botsieve.operators.verdicts import (
    find_bot_windows,
    add_window_verdict,
    compute_window_verdicts,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.workspace import materialize


def roll_up(
    events: DataFrame,
    periods: Sequence[int] = (MINUTE, HOUR, DAY),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate statistics and verdicts by address and period (a multiple of the window length)."""
    if any(period % settings.window_seconds for period in periods):
        raise ValueError("each period must be a multiple of the window length")
    group_keys = ["period_seconds", "ip", "period_start"]

    def assign_periods(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn(
            "period_seconds", F.explode(F.lit(list(periods)))
        ).withColumn("period_start", floor_to(time_col, F.col("period_seconds")))

    totals = (
        assign_periods(compute_window_verdicts(events, settings), "window_start")
        .groupBy(*group_keys)
        .agg(
            *sum_counters(),
            F.count("*").alias("active_windows"),
            F.count_if("is_bot").alias("flagged_windows"),
            F.max("event_count").alias("peak_events"),
        )
    )
    category_counts = (
        assign_periods(events, "unix_time").groupBy(*group_keys).agg(count_categories())
    )
    return totals.join(category_counts, group_keys).select(
        *group_keys,
        "event_count",
        "click_count",
        "view_count",
        "category_count",
        "active_windows",
        "flagged_windows",
        "peak_events",
    )


def sessionize_attacks(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Group each address's flagged windows into attacks, using the bot TTL as the session gap."""
    group_keys = ["ip", "episode_start"]
    sessionized = sessionize(
        find_bot_windows(events, settings),
        "ip",
        "window_start",
        settings.bot_ttl,
        F.collect_list("window_start").alias("windows"),
        F.sum("event_count").alias("event_count"),
        F.sum("click_count").alias("click_count"),
        F.max("event_count").alias("peak_events"),
    )
    # Each session segment spans at most one TTL, which bounds the size of its window list.
    segments = materialize(sessionized.withColumnRenamed("run_first", "episode_start"))
    totals = segments.groupBy(*group_keys).agg(
        F.expr(f"try_add(max(run_last), {settings.window_seconds}) AS episode_end"),
        F.expr("sum(size(windows)) AS flagged_windows"),
        F.sum("event_count").alias("event_count"),
        F.sum("click_count").alias("click_count"),
        F.max("peak_events").alias("peak_events"),
    )
    flagged_windows = segments.select(
        *group_keys, F.explode("windows").alias("window_start")
    )
    category_counts = (
        assign_windows(events, settings.window_seconds)
        .transform(join_lookup, flagged_windows, WINDOW_KEY)
        .groupBy(*group_keys)
        .agg(count_categories())
    )
    return totals.join(category_counts, group_keys).select(
        *group_keys,
        "episode_end",
        "flagged_windows",
        "event_count",
        "click_count",
        "category_count",
        "peak_events",
    )


def bot_clicks_by_category(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total and bot clicks and views, and the non-bot click rate, per category and hour."""
    counts = (
        assign_windows(events, settings.window_seconds)
        .groupBy(
            *WINDOW_KEY, "category_id", floor_to("unix_time", HOUR).alias("hour_start")
        )
        .agg(*count_events())
    )
    return (
        add_window_verdict(counts, "window_start", settings.limits, "verdict")
        .groupBy("category_id", "hour_start")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.sum("view_count").alias("view_count"),
            F.expr("sum(if(verdict.is_bot, click_count, 0)) AS bot_clicks"),
            F.expr("sum(if(verdict.is_bot, view_count, 0)) AS bot_views"),
            F.expr("count(DISTINCT if(verdict.is_bot, ip, NULL)) AS bot_ips"),
        )
        .withColumn(
            "clean_click_rate",
            F.expr("try_divide(click_count - bot_clicks, view_count - bot_views)"),
        )
    )


def find_top_offenders(
    events: DataFrame, top_n: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each hour's top addresses by flagged events, with the most frequent category of each.

    Categories are counted only for the top addresses, in a second pass that shuffles no events.
    """
    ranking = Window.partitionBy("hour_start").orderBy(F.desc("flagged_events"), "ip")
    report_cols = [
        "hour_start",
        "offender_rank",
        "ip",
        "flagged_windows",
        "flagged_events",
        "flagged_clicks",
    ]
    top_offender_windows = (
        find_bot_windows(events, settings)
        .groupBy(floor_to("window_start", HOUR).alias("hour_start"), "ip")
        .agg(
            F.count("*").alias("flagged_windows"),
            F.sum("event_count").alias("flagged_events"),
            F.sum("click_count").alias("flagged_clicks"),
            F.collect_list("window_start").alias("windows_of_the_hour"),
        )
        .withColumn("offender_rank", F.row_number().over(ranking))
        .filter(F.col("offender_rank") <= top_n)
        .select(*report_cols, F.explode("windows_of_the_hour").alias("window_start"))
    )
    return (
        assign_windows(events, settings.window_seconds)
        .transform(join_lookup, top_offender_windows, WINDOW_KEY)
        .groupBy(*report_cols, "category_id")
        .count()
        .groupBy(*report_cols)
        .agg(
            F.expr(
                "min_by(category_id, struct(-count, category_id)) AS top_category_id"
            )
        )
    )


def bot_share_by_subnet(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count total and flagged addresses and events per /16 and /24 IPv4 subnet."""
    return (
        compute_window_verdicts(events, settings)
        .groupBy("ip")
        .agg(
            F.sum("event_count").alias("events"),
            F.expr("sum(if(is_bot, event_count, 0)) AS flagged"),
        )
        .withColumn("subnet", F.explode(enclosing_subnets(F.col("ip"))))
        .groupBy("subnet")
        .agg(
            F.count("*").alias("ip_count"),
            F.expr("count_if(flagged > 0) AS flagged_ips"),
            F.sum("events").alias("event_count"),
            F.sum("flagged").alias("flagged_events"),
            F.expr("sum(flagged) / sum(events) AS flagged_share"),
        )
    )
