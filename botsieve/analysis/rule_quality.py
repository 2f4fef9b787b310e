"""Evaluation of the detection rules on historical traffic, with and without analyst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.messages import is_click
from botsieve.functions.rules import any_of, is_bot, named_rules, standard_rules
from botsieve.operators.blocks import build_block_intervals, with_blocked_since
from botsieve.operators.joins import join_lookup
from botsieve.operators.stats import (
    WINDOW_KEY,
    count_by,
    count_categories,
    count_events,
    assign_windows,
    compute_window_counts,
)
from botsieve.operators.verdicts import apply_rules, compute_window_verdicts
from botsieve.settings import DEFAULTS, Settings
from botsieve.sizing import (
    materialize_in_bounded_tasks,
    configure_task_size,
    get_input_bytes,
)
from botsieve.workspace import materialize

TTL_CANDIDATES = (60, 300, 600, 1800, 3600)


def count_rule_combinations(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count windows, addresses and events for each combination of triggered rules."""
    rules = standard_rules(settings.limits)
    with configure_task_size(events.sparkSession, get_input_bytes(events)):
        combinations = materialize(
            apply_rules(compute_window_counts(events, settings.window_seconds), rules)
            .groupBy(*(f"by_{name}" for name in rules))
            .agg(
                F.count("*").alias("window_count"),
                F.count_distinct("ip").alias("ip_count"),
                F.sum("event_count").alias("event_count"),
            )
        )
    total_windows = combinations.select(F.sum("window_count")).scalar()
    return combinations.withColumn(
        "window_share", F.col("window_count") / total_windows
    )


def backtest_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report the traffic that each profile (window length and limits) would have flagged.

    Events are scanned once and aggregated once per distinct window length.
    """
    valid_profiles = profiles.filter("window_seconds > 0")
    window_lengths = valid_profiles.select(F.collect_set("window_seconds")).scalar()
    exploded = events.withColumn("lengths", window_lengths).withColumn(
        "window_seconds", F.explode("lengths")
    )
    counts = count_by(
        assign_windows(exploded, F.col("window_seconds")), "window_seconds", *WINDOW_KEY
    )
    rules = named_rules(
        F.col("event_limit"), F.col("ratio_limit"), F.col("category_limit")
    )
    totals = (
        join_lookup(counts, valid_profiles, ["window_seconds"])
        .withColumn("flagged_ip", F.when(any_of(rules.values()), F.col("ip")))
        .groupBy("profile_name")
        .agg(
            F.count("*").alias("window_count"),
            F.count("flagged_ip").alias("flagged_windows"),
            F.count_distinct("flagged_ip").alias("flagged_ips"),
            F.expr("sum(if(flagged_ip IS NULL, 0, event_count)) AS flagged_events"),
            F.expr("sum(if(flagged_ip IS NULL, 0, click_count)) AS flagged_clicks"),
        )
    )
    return (
        valid_profiles.select("profile_name")
        .join(totals, "profile_name", "left")
        .fillna(0)
    )


def evaluate_rules(
    events: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall per rule, and for ``any``, over labelled addresses with events.

    A rule flags an address if it triggers in at least one of the address's windows.
    """
    rules = standard_rules(settings.limits)
    rules["any"] = any_of(rules.values())
    predictions = (
        compute_window_counts(events, settings.window_seconds)
        .groupBy("ip")
        .agg(*(F.bool_or(rule).alias(f"by_{name}") for name, rule in rules.items()))
    )
    confusion_matrices_sql = ", ".join(
        f"""struct('{name}' AS rule_name,
                   count_if(by_{name} AND is_bot) AS true_positives,
                   count_if(by_{name} AND NOT is_bot) AS false_positives,
                   count_if(NOT by_{name} AND is_bot) AS false_negatives,
                   count_if(NOT by_{name} AND NOT is_bot) AS true_negatives)"""
        for name in rules
    )
    return materialize_in_bounded_tasks(
        predictions.join(labels.filter("is_bot IS NOT NULL"), "ip")
        .selectExpr(f"array({confusion_matrices_sql}) AS outcomes")
        .selectExpr("inline(outcomes)")
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def compute_detection_delays(
    events: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each labelled bot's detection time and its traffic before detection.

    A bot is detected when its first flagged window closes, which always happens at the same offset
    into a later window. Each window also counts its events before that offset, which avoids
    rescanning the events once the detection time is known.
    """
    length = settings.window_seconds
    delay = settings.watermark_seconds
    is_before_cutoff = F.expr(f"unix_time - window_start < {delay % length}")
    windows = (
        assign_windows(events, length)
        .groupBy(*WINDOW_KEY)
        .agg(
            *count_events(),
            count_categories(),
            F.min("unix_time").alias("first_at"),
            F.count_if(is_before_cutoff).alias("early_events"),
            F.count_if(is_before_cutoff & is_click()).alias("early_clicks"),
        )
    )

    def sum_before_detection(total_col: str, partial_col: str) -> Column:
        return F.expr(f"""sum(CASE WHEN window_start >= detected_at THEN 0
                         WHEN window_start > detected_at - {length} THEN {partial_col}
                         ELSE {total_col} END)""")

    first_flagged = F.min(F.when(is_bot(settings.limits), F.col("window_start")))
    detected_at = F.try_add(
        first_flagged.over(Window.partitionBy("ip")), F.lit(length + delay)
    )
    return (
        windows.join(labels.filter("is_bot"), "ip", "left_semi")
        .withColumn("detected_at", detected_at)
        .groupBy("ip")
        .agg(
            F.min("first_at").alias("first_seen"),
            F.max("detected_at").alias("detected_at"),
            F.expr(
                "try_subtract(max(detected_at), min(first_at)) AS seconds_to_detect"
            ),
            sum_before_detection("event_count", "early_events").alias("events_before"),
            sum_before_detection("click_count", "early_clicks").alias("clicks_before"),
        )
    )


def find_windows_with_duplicates(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find windows with duplicate events and compare verdicts before and after deduplication."""
    verdict = is_bot(settings.limits)
    raw_counts = {
        "event_count": F.col("raw_events"),
        "click_count": F.col("raw_clicks"),
        "view_count": F.expr("raw_events - raw_clicks"),
    }
    return (
        assign_windows(events, settings.window_seconds)
        .groupBy(*WINDOW_KEY, "event_id", "category_id", "event_type")
        .agg(F.count("*").alias("copies"))
        .groupBy(*WINDOW_KEY)
        .agg(
            *count_events(),
            count_categories(),
            F.sum("copies").alias("raw_events"),
            F.sum(is_click().cast("int") * F.col("copies")).alias("raw_clicks"),
        )
        .filter("raw_events > event_count")
        .withColumns({"unique_events": F.col("event_count"), "unique_is_bot": verdict})
        .withColumns(raw_counts)
        .withColumn("raw_is_bot", verdict)
        .selectExpr(
            *WINDOW_KEY,
            "raw_events",
            "unique_events",
            "raw_is_bot",
            "unique_is_bot",
            "raw_is_bot != unique_is_bot AS verdict_changed",
        )
    )


def evaluate_blocking_by_ttl(
    events: DataFrame,
    labels: DataFrame,
    ttls: Sequence[int] = TTL_CANDIDATES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how much labelled bot and human traffic each bot entry TTL would block.

    TTLs must be multiples of the window length so that block intervals cover whole windows. Events
    are then aggregated once, and block status is looked up per window rather than per event.
    """
    if any(ttl % settings.window_seconds for ttl in ttls):
        raise ValueError("each lifetime must be a multiple of the window length")
    labelled_windows = materialize(
        compute_window_verdicts(events, settings)
        .selectExpr(*WINDOW_KEY, "event_count", "is_bot AS is_flagged")
        .join(labels.filter("is_bot IS NOT NULL").select("ip", "is_bot"), "ip")
    )
    windows = labelled_windows.withColumn("bot_ttl", F.explode(F.lit(list(ttls))))
    block_intervals = build_block_intervals(
        windows.filter("is_flagged"), settings.window_seconds
    )
    return (
        with_blocked_since(windows, block_intervals, "window_start")
        .groupBy("bot_ttl", "is_bot")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.expr("sum(if(blocked_since IS NULL, 0, event_count)) AS blocked_events"),
            F.expr(
                "count(DISTINCT if(blocked_since IS NULL, NULL, ip)) AS blocked_ips"
            ),
        )
        .withColumn("blocked_share", F.expr("blocked_events / event_count"))
    )
