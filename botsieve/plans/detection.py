"""Batch queries for window statistics and verdicts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.batch.backfill import Backfill
from botsieve.batch.blocking import split_traffic
from botsieve.functions.categories import as_set, set_size
from botsieve.functions.clock import arrival_seconds
from botsieve.functions.rules import standard_rules
from botsieve.functions.summaries import event_summary
from botsieve.operators import stats
from botsieve.operators.events import classify, from_user_activity
from botsieve.operators.stats import COUNTERS, WINDOW_KEY
from botsieve.operators.verdicts import apply_rules, find_bot_windows
from botsieve.plans.sql_parts import (
    COUNT_EXPRS,
    EVENTS_CTE,
    LOG_MESSAGES_CTE,
    SUMMARY_EXPR,
    VERDICTS_CTE,
    build_accepted_writes_cte,
    build_json_field_expr,
    verdicts,
)
from botsieve.settings import DEFAULTS, RuleLimits, Settings
from botsieve.sinks.verdict_table import VerdictTable
from botsieve.sizing import materialize_in_bounded_tasks
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import read_events, read_table
from botsieve.workspace import new_folder_path

# Users generate only a few events per day, so their activity is evaluated over a three-day window.
USER_ACTIVITY_SETTINGS = Settings(
    window_seconds=259_200, limits=RuleLimits(events=10, ratio=1, categories=8)
)


def detect_bots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the IP addresses flagged as bots per event-time window, and the rules they trigger."""
    rules = standard_rules(settings.limits)
    rules["ratio"] = rules.pop("no_views") | rules["ratio"]
    counts = stats.compute_window_counts(
        read_events(spark, data_dir), settings.window_seconds
    )
    return materialize_in_bounded_tasks(
        apply_rules(counts, rules).filter("is_bot").drop("is_bot")
    )


BOT_WINDOWS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT * EXCLUDE (categories, is_bot), event_count > 10 AS by_rate,
       click_count >= 4 * view_count AS by_ratio, category_count > 10 AS by_spread
FROM verdicts WHERE is_bot
"""


def detect_bots_in_user_events(
    spark: SparkSession, data_dir: str, settings: Settings = USER_ACTIVITY_SETTINGS
) -> DataFrame:
    """Run the detector on a product's activity log, keyed by user ID instead of IP address."""
    events = from_user_activity(read_table(spark, data_dir, "events"))
    return find_bot_windows(events, settings).withColumnRenamed("ip", "user_id")


BOT_USERS_SQL = f"""
WITH activity AS (
    SELECT user_id, floor(epoch(ts) / 259200)::BIGINT * 259200 AS window_start,
           event_type = 'click' AS is_click,
           CASE WHEN json_valid(props) THEN props::JSON END AS document,
           {build_json_field_expr("document", "k", "BIGINT")} AS category_id
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
)
SELECT user_id, window_start, {COUNT_EXPRS}
FROM activity WHERE category_id IS NOT NULL GROUP BY ALL
HAVING event_count > 10 OR click_count >= 2 * view_count OR category_count > 8
"""


def event_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a click or a view and render its one-line summary."""
    return classify(read_events(spark, data_dir)).select(
        "event_id",
        "unix_time",
        "ip",
        "category_id",
        *COUNTERS,
        event_summary().alias("summary"),
    )


EVENT_SUMMARIES_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, unix_time, ip, category_id, 1::BIGINT AS event_count,
       is_click::BIGINT AS click_count, 1 - click_count AS view_count, {SUMMARY_EXPR} AS summary
FROM (SELECT *, category_id AS category_count FROM usable)
"""


def window_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events, clicks and views and list categories per IP address and event-time window."""
    window_end = F.try_add("window_start", F.lit(settings.window_seconds)).alias(
        "window_end"
    )
    return stats.compute_window_stats(
        read_events(spark, data_dir), settings.window_seconds
    ).select(*WINDOW_KEY, window_end, *COUNTERS, "categories", "category_count")


WINDOW_STATS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT ip, window_start, window_start + 10 AS window_end, event_count, click_count, view_count,
       categories, category_count
FROM verdicts
"""


def arrival_window_stats_capped(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute statistics per arrival-time window, capping categories at the limit plus one."""
    capped_stats = stats.compute_capped_window_stats(
        read_events(spark, data_dir),
        settings.window_seconds,
        settings.limits.category_cap,
        arrival_seconds(),
    )
    over_limit = standard_rules(settings.limits)["spread"].alias("over_limit")
    return capped_stats.select(*WINDOW_KEY, *COUNTERS, over_limit, "categories")


CAPPED_ARRIVAL_STATS_SQL = f"""
WITH {EVENTS_CTE}, {verdicts(window="arrival_window")}
SELECT ip, window_start, event_count, click_count, view_count,
       category_count > 10 AS over_limit, categories[:11] AS categories
FROM verdicts
"""


def _read_partials_with_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partial_stats").filter("ip IS NOT NULL")


def merge_partial_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the collectors' partial counts into exact statistics and apply the bot rules."""
    merged_stats = stats.merge_stats(_read_partials_with_ip(spark, data_dir))
    return apply_rules(merged_stats, standard_rules(settings.limits)).select(
        *WINDOW_KEY, "partial_count", *COUNTERS, "categories", "is_bot"
    )


MERGED_STATS_SQL = """
WITH merged AS (
    SELECT ip, window_start, count(*) AS partial_count, sum(event_count)::BIGINT AS event_count,
           sum(click_count)::BIGINT AS click_count, sum(view_count)::BIGINT AS view_count,
           list_sort(list_distinct(flatten(list(categories)))) AS categories
    FROM partial_stats WHERE ip IS NOT NULL GROUP BY ip, window_start
)
SELECT *, event_count > 10 OR len(categories) > 10
          OR coalesce(click_count // nullif(view_count, 0) > 3, true) AS is_bot
FROM merged
"""


def merge_partial_stats_capped(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge partial counts in order, leaving a category set unchanged once it exceeds the limit."""
    return stats.merge_stats_capped(
        _read_partials_with_ip(spark, data_dir), settings.limits.category_cap
    )


CAPPED_MERGE_SQL = """
WITH merged AS (
    SELECT ip, window_start, sum(event_count)::BIGINT AS event_count,
           sum(click_count)::BIGINT AS click_count, sum(view_count)::BIGINT AS view_count,
           list_sort(list_reduce(
               list(list_distinct(categories) ORDER BY partial_id),
               lambda so_far, more: CASE WHEN len(so_far) > 10 THEN so_far
                                         WHEN len(more) > 10 THEN more
                                         ELSE list_distinct(so_far || more) END
           )) AS categories
    FROM partial_stats WHERE ip IS NOT NULL GROUP BY ip, window_start
)
SELECT *, len(categories) AS category_count FROM merged
"""


def rule_verdicts_on_stored_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply each rule to precomputed statistics, using the stored counts as is.

    ``rules`` overrides the standard rules; an empty mapping flags nothing.
    """
    if rules is None:
        rules = standard_rules(settings.limits)
    partials = read_table(spark, data_dir, "partial_stats")
    with_category_count = partials.withColumn(
        "category_count", set_size(as_set("categories"))
    )
    return apply_rules(with_category_count, rules).drop(
        "window_start", *COUNTERS, "categories", "category_count"
    )


STORED_VERDICTS_SQL = """
SELECT partial_id, ip, event_count > 10 AS by_rate, view_count = 0 AS by_no_views,
       coalesce(click_count // nullif(view_count, 0) > 3, false) AS by_ratio,
       len(list_distinct(categories)) > 10 AS by_spread,
       by_rate OR by_no_views OR by_ratio OR by_spread AS is_bot
FROM partial_stats
"""


def backfill_verdict_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprocess the archived log files into a verdict table partitioned by date."""
    backfill_dir = new_folder_path(spark, "backfill")
    backfill = Backfill(spark, backfill_dir, settings)
    backfill.run(
        SpoolFolder.restore(
            read_table(spark, data_dir, "log_lines"), f"{backfill_dir}/logs"
        )
    )
    return backfill.verdicts.read()


BACKFILLED_VERDICTS_SQL = f"""
WITH {LOG_MESSAGES_CTE}, {verdicts()}
SELECT ip, window_start,
       CASE WHEN window_start BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(window_start * 1000000)::DATE END AS event_date,
       event_count, click_count, view_count, category_count, is_bot
FROM verdicts
"""


def late_event_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store verdicts for on-time events, merge in late-arriving events, and return the changes."""
    events = stats.assign_windows(read_events(spark, data_dir), settings.window_seconds)
    late_threshold_seconds = settings.window_seconds + settings.watermark_seconds
    is_late = arrival_seconds() - late_threshold_seconds >= F.col("window_start")
    table = VerdictTable(spark, new_folder_path(spark, "corrections"), settings)
    table.merge_delivery("timely", events.filter(~is_late))
    return table.merge_delivery("late", events.filter(is_late)).selectExpr(
        *WINDOW_KEY,
        "if(was_bot IS NULL, 'insert', 'update') AS change_kind",
        "added_events AS late_events",
        *COUNTERS,
        "category_count",
        "was_bot",
        "is_bot",
    )


LATE_CORRECTIONS_SQL = f"""
WITH {VERDICTS_CTE},
{verdicts("(FROM usable WHERE arrival < window_start + 20)", name="timely")}
SELECT ip, window_start,
       CASE WHEN timely.is_bot IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       merged.event_count - coalesce(timely.event_count, 0) AS late_events,
       merged.event_count, merged.click_count, merged.view_count, merged.category_count,
       timely.is_bot AS was_bot, merged.is_bot
FROM verdicts AS merged LEFT JOIN timely USING (ip, window_start)
WHERE late_events > 0
"""


def filter_blocked_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split archived events into clean traffic and traffic the bot registry would have blocked."""
    routed_events = split_traffic(
        read_events(spark, data_dir), new_folder_path(spark, "traffic"), settings
    )
    return routed_events.select(
        "event_id", "ip", "unix_time", "is_blocked", "blocked_since"
    )


BLOCKED_TRAFFIC_SQL = f"""
WITH RECURSIVE {VERDICTS_CTE},
writes AS (
    SELECT 0 AS write_id, ip AS reg_key, window_start + 10 AS written_at, 600 AS ttl_seconds
    FROM verdicts WHERE is_bot
), {build_accepted_writes_cte("writes")}
SELECT event_id, ip, unix_time, written_at IS NOT NULL AS is_blocked, written_at AS blocked_since
FROM usable
LEFT JOIN accepted ON reg_key = ip AND unix_time >= written_at AND unix_time < expires_at
"""
