"""Reports on the event archive for analysts and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis import behaviour, delivery, lookalikes, reports, rings, sketches
from botsieve.functions.summaries import BOT_PREFIX
from botsieve.operators.bloom import probe_filter, write_filter
from botsieve.operators.keyed_registry import filter_by_key_prefix
from botsieve.plans.sql_parts import (
    COUNT_EXPRS,
    EVENTS_CTE,
    CLASSIFIED_EVENTS_CTE,
    VERDICTS_CTE,
    build_floor_expr,
    verdicts,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import read_events, read_table
from botsieve.workspace import new_folder_path


def rollup_ip_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up window statistics and verdicts per IP by minute, hour and day."""
    return reports.roll_up(read_events(spark, data_dir), settings=settings)


ROLLUP_SQL = f"""
WITH {CLASSIFIED_EVENTS_CTE},
in_periods AS (
    SELECT *, unnest([60, 3600, 86400]) AS period_seconds
    FROM (SELECT *, count(*) OVER (PARTITION BY ip, window_start) AS window_events FROM judged)
)
SELECT period_seconds, ip, {build_floor_expr("unix_time", "period_seconds")} AS period_start, {COUNT_EXPRS},
       count(DISTINCT window_start) AS active_windows,
       count(DISTINCT window_start) FILTER (is_bot) AS flagged_windows,
       max(window_events) AS peak_events
FROM in_periods GROUP BY ALL
"""


def bot_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each IP's flagged windows into episodes, one row per attack."""
    return reports.sessionize_attacks(read_events(spark, data_dir), settings)


EPISODES_SQL = f"""
WITH {VERDICTS_CTE},
pauses AS (
    SELECT ip, window_start, event_count AS window_events,
           window_start - lag(window_start) OVER (PARTITION BY ip ORDER BY window_start) AS pause
    FROM verdicts WHERE is_bot
),
episodes AS (
    SELECT *, max(window_start) FILTER (pause IS NULL OR pause >= 600)
                  OVER (PARTITION BY ip ORDER BY window_start) AS episode_start
    FROM pauses
)
SELECT ip, episode_start, max(window_start) + 10 AS episode_end,
       count(DISTINCT window_start) AS flagged_windows, count(*) AS event_count,
       count(*) FILTER (is_click) AS click_count, count(DISTINCT category_id) AS category_count,
       max(window_events) AS peak_events
FROM episodes JOIN usable USING (ip, window_start) GROUP BY ALL
"""


def category_bot_clicks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bot clicks and the click rate excluding bots, per category and hour."""
    return reports.bot_clicks_by_category(read_events(spark, data_dir), settings)


CATEGORY_BOT_CLICKS_SQL = f"""
WITH {CLASSIFIED_EVENTS_CTE}
SELECT category_id, hour_start,
       count(*) FILTER (is_click) AS click_count, count(*) FILTER (NOT is_click) AS view_count,
       count(*) FILTER (is_bot AND is_click) AS bot_clicks,
       count(*) FILTER (is_bot AND NOT is_click) AS bot_views,
       count(DISTINCT ip) FILTER (is_bot) AS bot_ips,
       (click_count - bot_clicks) / nullif(view_count - bot_views, 0) AS clean_click_rate
FROM judged GROUP BY category_id, hour_start
"""


def top_offenders_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top 20 IPs by flagged traffic in each hour."""
    return reports.find_top_offenders(read_events(spark, data_dir), settings=settings)


TOP_OFFENDERS_SQL = f"""
WITH {CLASSIFIED_EVENTS_CTE},
flagged AS (
    SELECT *, count(*) OVER (PARTITION BY hour_start, ip, category_id) AS hits
    FROM judged WHERE is_bot
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, ip))::INTEGER
           AS offender_rank,
       ip, count(DISTINCT window_start) AS flagged_windows, count(*) AS flagged_events,
       count(*) FILTER (is_click) AS flagged_clicks,
       first(category_id ORDER BY hits DESC, category_id) AS top_category_id
FROM flagged GROUP BY hour_start, ip QUALIFY offender_rank <= 20
"""


def traffic_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report traffic, invalid rows, delay and flagged traffic per minute of arrival time."""
    return delivery.build_arrival_timeline(
        read_table(spark, data_dir, "ad_events"), settings
    )


TIMELINE_SQL = f"""
WITH {EVENTS_CTE}, {verdicts(window="arrival_window")},
arrivals AS (
    SELECT floor(epoch(arrived_at) / 60)::BIGINT * 60 AS minute_start, count(*) AS row_count
    FROM ad_events GROUP BY ALL
),
minutes AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), 60)) AS minute_start
    FROM arrivals
),
judged AS (
    SELECT {build_floor_expr("arrival", 60)} AS minute_start, usable.ip, is_bot, arrival - unix_time AS delay
    FROM usable JOIN verdicts ON verdicts.ip = usable.ip AND verdicts.window_start = arrival_window
)
SELECT minute_start, coalesce(max(row_count), 0) - count(ip) AS invalid_rows,
       count(ip) AS event_count, count(DISTINCT ip) AS ip_count,
       count(*) FILTER (is_bot) AS flagged_events,
       count(DISTINCT ip) FILTER (is_bot) AS flagged_ips,
       quantile_disc(delay, 0.5) AS median_delay
FROM minutes LEFT JOIN arrivals USING (minute_start) LEFT JOIN judged USING (minute_start)
GROUP BY minute_start
"""


def subnet_bot_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate verdicts by /16 and /24 subnet to find entire IP ranges worth blocking."""
    return reports.bot_share_by_subnet(read_events(spark, data_dir), settings)


SUBNET_SHARES_SQL = f"""
WITH {CLASSIFIED_EVENTS_CTE},
split AS (SELECT *, string_split(ip, '.') AS octets FROM judged),
in_subnets AS (
    SELECT *, unnest([array_to_string(octets[:2], '.') || '.0.0/16',
                      array_to_string(octets[:3], '.') || '.0/24']) AS subnet
    FROM split
    WHERE len(octets) = 4
      AND len([octet FOR octet IN octets IF try_cast(octet AS UTINYINT)::VARCHAR = octet]) = 4
)
SELECT subnet, count(DISTINCT ip) AS ip_count, count(DISTINCT ip) FILTER (is_bot) AS flagged_ips,
       count(*) AS event_count, count(*) FILTER (is_bot) AS flagged_events,
       flagged_events / event_count AS flagged_share
FROM in_subnets GROUP BY subnet
"""


def regular_timing_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event interval regularity per IP to find slow bots that stay under every limit."""
    return behaviour.compute_interval_regularity(read_events(spark, data_dir))


PACE_REGULARITY_SQL = f"""
WITH {EVENTS_CTE},
gaps AS (
    SELECT ip, unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS gap
    FROM (SELECT DISTINCT ip, unix_time FROM usable) QUALIFY gap < 600
)
SELECT ip, count(*) AS gap_count, median_gap, avg(gap) AS mean_gap,
       avg((abs(gap - median_gap) <= 1)::INTEGER) AS regular_share
FROM (SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY ip) AS median_gap FROM gaps)
GROUP BY ip, median_gap HAVING gap_count >= 20
"""


def clicks_without_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks with no prior view and no-views rule false positives, looking across windows."""
    return behaviour.count_clicks_without_prior_view(
        read_events(spark, data_dir), settings=settings
    )


BLIND_CLICKS_SQL = f"""
WITH {EVENTS_CTE},
clicks AS (
    SELECT ip, bool_and(is_click) OVER (PARTITION BY ip, window_start) AS has_no_view,
           bool_or(NOT is_click) OVER (
               PARTITION BY ip, category_id ORDER BY unix_time RANGE 600 PRECEDING
           ) AS is_backed
    FROM usable QUALIFY is_click
)
SELECT ip, count(*) AS click_count, count(*) FILTER (NOT is_backed) AS blind_clicks,
       count(*) FILTER (has_no_view) AS no_view_clicks,
       count(*) FILTER (has_no_view AND is_backed) AS excused_clicks
FROM clicks GROUP BY ip
"""


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bot rings: connected groups of IPs with synchronized clicks."""
    return rings.find_rings(read_events(spark, data_dir))


RINGS_SQL = f"""
WITH RECURSIVE {EVENTS_CTE},
slots AS (
    FROM (SELECT DISTINCT ip, unix_time, category_id FROM usable WHERE is_click)
    QUALIFY count(*) OVER (PARTITION BY unix_time, category_id) <= 50
),
visits AS (SELECT *, count(*) OVER (PARTITION BY ip) AS slot_count FROM slots),
links AS MATERIALIZED (
    SELECT one.ip, other.ip AS partner
    FROM visits AS one JOIN visits AS other USING (unix_time, category_id)
    WHERE one.ip <> other.ip GROUP BY one.ip, other.ip
    HAVING count(*) >= 5 AND 10 * count(*) >= max(greatest(one.slot_count, other.slot_count))
),
reachable AS (
    SELECT ip, partner FROM links
    UNION
    SELECT reachable.ip, links.partner FROM reachable JOIN links ON links.ip = reachable.partner
)
SELECT ip, min(partner) AS ring_ip, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.ip = reachable.ip) AS link_count
FROM reachable GROUP BY ip HAVING ring_size >= 3
"""


def approx_lookalike_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs that visit nearly the same categories."""
    return lookalikes.find_similar_address_pairs(read_events(spark, data_dir))


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per category and hour, then estimate distinct IPs at each grouping level."""
    table = BatchTable(
        spark, new_folder_path(spark, "sketches"), sketches.ADDRESS_SKETCH_SCHEMA
    )
    table.commit(0, sketches.build_address_sketches(read_events(spark, data_dir)))
    return sketches.estimate_distinct_addresses(table.read())


def approx_rule_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the upper quantiles of each rule metric to help choose limits."""
    return sketches.compute_rule_metric_quantiles(
        read_events(spark, data_dir), settings=settings
    )


MEASURE_QUANTILES_SQL = f"""
WITH {VERDICTS_CTE},
measures AS (
    SELECT event_count AS events, category_count AS categories,
           click_count // nullif(view_count, 0) AS ratio
    FROM verdicts
),
sorted AS (
    SELECT measure, list(value ORDER BY value) AS ascending,
           unnest([500, 900, 990, 999]) AS per_mille
    FROM (UNPIVOT measures ON COLUMNS(*) INTO NAME measure VALUE value) GROUP BY measure
)
SELECT measure, per_mille, len(ascending) AS window_count,
       ascending[(window_count * per_mille + 999) // 1000] AS quantile_value
FROM sorted
"""


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy-hitter IPs using a fixed number of counters."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "ad_events"))


def approx_bot_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the bot registry and probe it with each observed IP."""
    bots_df = filter_by_key_prefix(
        read_table(spark, data_dir, "registry_snapshot"), [BOT_PREFIX]
    )
    path = new_folder_path(spark, "bot-filter")
    write_filter(bots_df, "ip", path)
    observed_ips_df = (
        read_table(spark, data_dir, "ad_events")
        .filter("ip IS NOT NULL")
        .groupBy("ip")
        .agg(F.count("*").alias("event_count"))
        .join(bots_df, "ip", "left")
        .selectExpr("ip", "event_count", "reg_key IS NOT NULL AS is_listed")
    )
    return probe_filter(observed_ips_df, "ip", path, "maybe_listed")
