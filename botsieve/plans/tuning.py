"""Queries for tuning rules, windows, the watermark delay and TTLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import behaviour, delivery, rule_quality
from botsieve.plans.sql_parts import (
    COUNT_EXPRS,
    EVENTS_CTE,
    CLASSIFIED_EVENTS_CTE,
    VERDICTS_CTE,
    build_accepted_writes_cte,
    build_floor_expr,
    verdicts,
    build_watermarks_cte,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sources.tables import read_events, read_table

_RULE_FLAGS_CTE = f"""{VERDICTS_CTE},
flags AS (
    SELECT ip, event_count, event_count > 10 AS by_rate, view_count = 0 AS by_no_views,
           view_count > 0 AND click_count >= 4 * view_count AS by_ratio,
           category_count > 10 AS by_spread, is_bot AS by_any
    FROM verdicts
)"""


def rule_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often each combination of rules fires, to find redundant or noisy rules."""
    return rule_quality.count_rule_combinations(read_events(spark, data_dir), settings)


RULE_COMBINATIONS_SQL = f"""
WITH {_RULE_FLAGS_CTE}
SELECT by_rate, by_no_views, by_ratio, by_spread, count(*) AS window_count,
       count(DISTINCT ip) AS ip_count, sum(event_count)::BIGINT AS event_count,
       count(*) / (SELECT count(*) FROM flags) AS window_share
FROM flags GROUP BY by_rate, by_no_views, by_ratio, by_spread
"""


def backtest_rule_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much of the archive each rule profile (window size and limits) would flag."""
    profiles_df = read_table(spark, data_dir, "rule_profiles")
    return rule_quality.backtest_profiles(read_events(spark, data_dir), profiles_df)


PROFILE_BACKTEST_SQL = f"""
WITH {EVENTS_CTE},
profiles AS (FROM rule_profiles WHERE window_seconds > 0),
counted AS (
    SELECT profile_name, ip, {COUNT_EXPRS}
    FROM profiles JOIN usable ON true
    GROUP BY profile_name, ip, {build_floor_expr("unix_time", "window_seconds")}
),
judged AS (
    SELECT *, event_count > event_limit OR category_count > category_limit
              OR (view_count = 0 AND ratio_limit IS NOT NULL)
              OR click_count // nullif(view_count, 0) > ratio_limit AS is_bot
    FROM profiles LEFT JOIN counted USING (profile_name)
)
SELECT profile_name, count(ip) AS window_count, count(*) FILTER (is_bot) AS flagged_windows,
       count(DISTINCT ip) FILTER (is_bot) AS flagged_ips,
       coalesce(sum(event_count) FILTER (is_bot), 0)::BIGINT AS flagged_events,
       coalesce(sum(click_count) FILTER (is_bot), 0)::BIGINT AS flagged_clicks
FROM judged GROUP BY profile_name
"""


def evaluate_rules_against_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure precision and recall on labelled IPs, for each rule and for all rules combined."""
    labels_df = read_table(spark, data_dir, "ip_labels")
    return rule_quality.evaluate_rules(
        read_events(spark, data_dir), labels_df, settings
    )


RULE_ACCURACY_SQL = f"""
WITH {_RULE_FLAGS_CTE},
rules AS (SELECT unnest(['rate', 'no_views', 'ratio', 'spread', 'any']) AS rule_name),
accusations AS (
    SELECT substr(flag, 4) AS rule_name, is_bot, bool_or(holds) AS accused
    FROM (UNPIVOT flags ON COLUMNS('^by_') INTO NAME flag VALUE holds) JOIN ip_labels USING (ip)
    WHERE is_bot IS NOT NULL GROUP BY flag, ip, is_bot
)
SELECT rule_name, count(*) FILTER (accused AND is_bot) AS true_positives,
       count(*) FILTER (accused AND NOT is_bot) AS false_positives,
       count(*) FILTER (NOT accused AND is_bot) AS false_negatives,
       count(*) FILTER (NOT accused AND NOT is_bot) AS true_negatives,
       avg(is_bot::INTEGER) FILTER (accused) AS precision_rate,
       avg(accused::INTEGER) FILTER (is_bot) AS recall_rate
FROM rules LEFT JOIN accusations USING (rule_name) GROUP BY rule_name
"""


def time_to_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each labelled bot's detection delay and its click count before detection."""
    labels_df = read_table(spark, data_dir, "ip_labels")
    return rule_quality.compute_detection_delays(
        read_events(spark, data_dir), labels_df, settings
    )


DETECTION_DELAYS_SQL = f"""
WITH {CLASSIFIED_EVENTS_CTE},
caught AS (
    SELECT judged.*,
           min(window_start) FILTER (judged.is_bot) OVER (PARTITION BY ip) + 20 AS detected_at
    FROM judged JOIN ip_labels USING (ip) WHERE ip_labels.is_bot
)
SELECT ip, min(unix_time) AS first_seen, detected_at,
       detected_at - first_seen AS seconds_to_detect,
       count(*) FILTER (coalesce(unix_time < detected_at, true)) AS events_before,
       count(*) FILTER (coalesce(unix_time < detected_at, true) AND is_click) AS clicks_before
FROM caught GROUP BY ip, detected_at
"""


def verdicts_changed_by_repeats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find windows with duplicate events and report whether duplicates changed the verdict."""
    return rule_quality.find_windows_with_duplicates(
        read_events(spark, data_dir), settings
    )


INFLATED_WINDOWS_SQL = f"""
WITH {VERDICTS_CTE}, {verdicts("(SELECT DISTINCT ON (event_id) * FROM usable)", name="once")}
SELECT ip, window_start, verdicts.event_count AS raw_events, once.event_count AS unique_events,
       verdicts.is_bot AS raw_is_bot, once.is_bot AS unique_is_bot,
       raw_is_bot <> unique_is_bot AS verdict_changed
FROM verdicts JOIN once USING (ip, window_start) WHERE raw_events > unique_events
"""


def compare_time_modes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare arrival-time and event-time verdicts to find IPs misclassified by bursty delivery."""
    return delivery.compare_verdicts_by_time_mode(
        read_events(spark, data_dir), settings
    )


TIME_MODES_SQL = f"""
WITH {CLASSIFIED_EVENTS_CTE}, {verdicts(window="arrival_window", name="arrivals")},
per_address AS (
    SELECT judged.ip,
           count(DISTINCT judged.window_start) FILTER (judged.is_bot) AS event_time_windows,
           count(DISTINCT arrival_window) FILTER (arrivals.is_bot) AS arrival_time_windows,
           count(*) FILTER (judged.is_bot AND arrivals.is_bot) AS events_both,
           count(*) FILTER (judged.is_bot AND NOT arrivals.is_bot) AS events_event_time_only,
           count(*) FILTER (arrivals.is_bot AND NOT judged.is_bot) AS events_arrival_only
    FROM judged JOIN arrivals ON arrivals.ip = judged.ip AND arrivals.window_start = arrival_window
    GROUP BY judged.ip
)
SELECT ip, CASE WHEN arrival_time_windows = 0 THEN 'event_time'
                WHEN event_time_windows = 0 THEN 'arrival_time' ELSE 'both' END AS flagged_by,
       * EXCLUDE (ip)
FROM per_address WHERE event_time_windows + arrival_time_windows > 0
"""


def watermark_loss_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the events the event-time detector would drop for each candidate watermark delay."""
    return delivery.estimate_watermark_drops(
        read_events(spark, data_dir), settings=settings
    )


WATERMARK_LOSSES_SQL = f"""
WITH {EVENTS_CTE}, {build_watermarks_cte(10)},
delays AS (SELECT unnest([0, 10, 30, 60, 300, 600, 3600]) AS delay_seconds),
windows AS (
    SELECT delay_seconds, count(*) AS events,
           count(*) FILTER (window_start + 10 <= mark_before + 10 - delay_seconds) AS dropped
    FROM delays JOIN batched ON true GROUP BY delay_seconds, ip, window_start
)
SELECT delay_seconds, coalesce(sum(dropped), 0)::BIGINT AS dropped_events,
       sum(dropped) / sum(events) AS dropped_share,
       count(*) FILTER (dropped > 0 AND dropped < events) AS damaged_windows,
       count(*) FILTER (dropped = events) AS lost_windows
FROM delays LEFT JOIN windows USING (delay_seconds) GROUP BY delay_seconds
"""


def bursts_across_window_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find peak sliding-window rates per IP and flag bursts that tumbling windows miss."""
    return behaviour.find_peak_rates(read_events(spark, data_dir), settings)


PEAK_RATES_SQL = f"""
WITH {EVENTS_CTE},
rates AS (
    SELECT ip, unix_time, count(*) OVER (PARTITION BY ip, window_start) AS aligned,
           count(*) OVER (PARTITION BY ip ORDER BY unix_time RANGE 9 PRECEDING) AS recent
    FROM usable
)
SELECT ip, max(recent) AS peak_events, first(unix_time ORDER BY recent DESC, unix_time) AS peak_at,
       max(aligned) AS aligned_peak, aligned_peak <= 10 AS escapes_rule
FROM rates GROUP BY ip HAVING peak_events > 10
"""


def bot_ttl_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare blocked bot traffic with blocked human traffic for each candidate bot TTL."""
    events_df = read_events(spark, data_dir)
    labels_df = read_table(spark, data_dir, "ip_labels")
    return rule_quality.evaluate_blocking_by_ttl(
        events_df, labels_df, settings=settings
    )


BLOCKING_BY_LIFETIME_SQL = f"""
WITH RECURSIVE {VERDICTS_CTE},
lifetimes AS (SELECT unnest([60, 300, 600, 1800, 3600]) AS bot_ttl),
writes AS (
    SELECT 0 AS write_id, bot_ttl || ' ' || ip AS reg_key, window_start + 10 AS written_at,
           bot_ttl AS ttl_seconds
    FROM verdicts JOIN lifetimes ON is_bot
), {build_accepted_writes_cte("writes")}
SELECT bot_ttl, is_bot, count(*) AS event_count, count(reg_key) AS blocked_events,
       count(DISTINCT reg_key) AS blocked_ips, blocked_events / event_count AS blocked_share
FROM usable JOIN ip_labels USING (ip) JOIN lifetimes ON is_bot IS NOT NULL
LEFT JOIN accepted
  ON reg_key = bot_ttl || ' ' || ip AND unix_time >= written_at AND unix_time < expires_at
GROUP BY bot_ttl, is_bot
"""


def wrong_sender_clocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find IPs whose clock skew advances the watermark or makes their events consistently late."""
    return delivery.detect_clock_skew(read_events(spark, data_dir), settings)


CLOCK_OFFSETS_SQL = f"""
WITH {EVENTS_CTE}
SELECT ip, count(*) AS event_count, quantile_disc(unix_time - arrival, 0.5) AS median_offset,
       max(unix_time - arrival) AS greatest_offset,
       greatest_offset > 10 AS runs_ahead, median_offset <= -20 AS lags_behind
FROM usable GROUP BY ip HAVING runs_ahead OR lags_behind
"""
