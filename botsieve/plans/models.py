"""Machine learning queries over archived events and analyst labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.learning.anomalies import score_anomalies
from botsieve.learning.clusters import cluster_addresses
from botsieve.learning.labels import split_labels
from botsieve.learning.limits import compute_hourly_event_limits, search_limits
from botsieve.learning.paths import compute_path_surprisal
from botsieve.learning.profiles import build_address_profiles
from botsieve.learning.propagation import propagate_labels
from botsieve.learning.scoring import WindowModel, score_addresses, train_address_model
from botsieve.operators.stats import compute_window_counts
from botsieve.plans.sql_parts import EVENTS_CTE, VERDICTS_CTE, build_floor_expr
from botsieve.settings import DEFAULTS, Settings
from botsieve.sizing import configure_task_size, get_input_bytes
from botsieve.sources.tables import read_events, read_table
from botsieve.sources.topics import open_stored_topic
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from botsieve.streaming.scores import WindowScorer
from botsieve.workspace import materialize, new_folder_path


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_labels(read_table(spark, data_dir, "ip_labels"))


def learn_bot_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a bot classifier, save it with its holdout metrics, and score all IP addresses."""
    profiles = materialize(
        build_address_profiles(read_events(spark, data_dir), settings)
    )
    labels = _read_labels(spark, data_dir)
    model = train_address_model(
        profiles, labels, new_folder_path(spark, "address-model")
    )
    return score_addresses(model, profiles, labels).select(
        "ip", "event_count", "label_use", "bot_score", "predicted_bot"
    )


def stream_model_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save a window model, then score the topic's windows with it as they close."""
    work_dir = new_folder_path(spark, "window-model")
    model = WindowModel.train(
        read_events(spark, data_dir), _read_labels(spark, data_dir), settings
    )
    model.save(f"{work_dir}/model")
    scorer = WindowScorer(spark, work_dir, settings)
    records = open_stored_topic(spark, data_dir).read_stream(spark)
    scorer.start(records, f"{work_dir}/model", AVAILABLE_NOW_TRIGGER).wait()
    return scorer.scores.read()


def cluster_ip_behaviour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group IP addresses into six behavioural clusters without using labels."""
    profiles = build_address_profiles(read_events(spark, data_dir), settings).select(
        "ip", "event_count", "click_count", "category_count", "peak_events"
    )
    return cluster_addresses(materialize(profiles))


def learn_rule_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grid-search rule thresholds on the earlier labels and evaluate them on the later labels."""
    return search_limits(
        read_events(spark, data_dir), _read_labels(spark, data_dir), settings=settings
    )


LIMIT_SEARCH_SQL = f"""
WITH {VERDICTS_CTE},
grid AS (
    FROM unnest([5, 10, 20]) AS a(event_limit), unnest([1, 3, 7]) AS b(ratio_limit),
         unnest([3, 5, 10]) AS c(category_limit), unnest([1, 3, 10]) AS d(min_windows)
),
accusations AS (
    SELECT grid.*, ip_labels.is_bot::INTEGER AS bot, review_round <= 3 AS trains,
           (count(*) FILTER (
               event_count > event_limit OR category_count > category_limit
               OR click_count >= (ratio_limit + 1) * view_count
           ) >= min_windows)::INTEGER AS accused
    FROM verdicts JOIN ip_labels USING (ip) JOIN grid ON ip_labels.is_bot IS NOT NULL
    GROUP BY event_limit, ratio_limit, category_limit, min_windows, ip, bot, trains
),
scores AS (
    SELECT grid.*,
           coalesce(2 * sum(accused * bot) FILTER (trains)
                    / nullif(sum(accused + bot) FILTER (trains), 0), 0) AS train_f1,
           coalesce(2 * sum(accused * bot) FILTER (NOT trains)
                    / nullif(sum(accused + bot) FILTER (NOT trains), 0), 0) AS test_f1
    FROM grid NATURAL LEFT JOIN accusations GROUP BY ALL
)
SELECT *, row_number() OVER (
    ORDER BY (train_f1, event_limit, ratio_limit, category_limit, min_windows) DESC
) = 1 AS is_best
FROM scores
"""


def calibrate_event_limit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive an event limit for each hour from unlabelled traffic by removing outlier windows."""
    return compute_hourly_event_limits(read_events(spark, data_dir), settings=settings)


HOURLY_LIMITS_SQL = f"""
WITH RECURSIVE {VERDICTS_CTE},
sizes AS MATERIALIZED (
    SELECT {build_floor_expr("window_start", 3600)} AS hour_start, event_count::HUGEINT AS size FROM verdicts
),
clipping AS (
    SELECT hour_start, size, 0 AS removals FROM sizes
    UNION ALL
    SELECT hour_start, size, removals + 1
    FROM (
        SELECT *, count(*) OVER hourly * size - sum(size) OVER hourly AS excess,
               excess > 0 AND excess * excess > 9 * (
                   count(*) OVER hourly * sum(size * size) OVER hourly
                   - sum(size) OVER hourly * sum(size) OVER hourly
               ) AS is_outlier
        FROM clipping WINDOW hourly AS (PARTITION BY hour_start)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY hour_start) AND NOT is_outlier
)
SELECT hour_start, max(count(*)) OVER (PARTITION BY hour_start) AS window_count,
       count(*) AS kept_windows, removals AS round_count, avg(size) AS mean_events,
       max(size)::BIGINT AS event_limit
FROM clipping GROUP BY hour_start, removals
QUALIFY removals = max(removals) OVER (PARTITION BY hour_start)
"""


def spread_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels through shared categories to prioritise IP addresses for review."""
    return propagate_labels(read_events(spark, data_dir), _read_labels(spark, data_dir))


SUSPICION_SQL = f"""
WITH RECURSIVE {EVENTS_CTE},
visits AS MATERIALIZED (
    SELECT DISTINCT ip, category_id, is_bot::INTEGER::DOUBLE AS label
    FROM usable LEFT JOIN ip_labels USING (ip)
),
scores AS (
    SELECT DISTINCT ip, coalesce(label, 0) AS suspicion, 0 AS step FROM visits
    UNION ALL
    SELECT ip, coalesce(max(label), avg(category_score)), step + 1
    FROM (
        SELECT *, avg(suspicion) OVER (PARTITION BY category_id) AS category_score
        FROM scores JOIN visits USING (ip) WHERE step < 10
    ) GROUP BY ip, step
)
SELECT ip, count(label) > 0 AS is_labelled, count(*) AS category_count, suspicion
FROM scores JOIN visits USING (ip) WHERE step = 10 GROUP BY ip, suspicion
"""


def score_window_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each window by its squared Mahalanobis distance from traffic labelled as human."""
    events = read_events(spark, data_dir)
    windows = compute_window_counts(events, settings.window_seconds)
    with configure_task_size(spark, get_input_bytes(events)):
        return score_anomalies(
            materialize(windows.drop("event_count")), _read_labels(spark, data_dir)
        )


WINDOW_ANOMALIES_SQL = f"""
WITH {VERDICTS_CTE},
points AS (
    SELECT * EXCLUDE (is_bot), ln(1 + click_count) AS x, ln(1 + view_count) AS y,
           ln(1 + category_count) AS z
    FROM verdicts
),
fit AS (
    SELECT avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           var_pop(x) + 0.001 AS xx, var_pop(y) + 0.001 AS yy, var_pop(z) + 0.001 AS zz,
           covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz
    FROM points JOIN ip_labels USING (ip) WHERE NOT is_bot
)
SELECT ip, window_start, click_count, view_count, category_count,
       (a * a * (yy * zz - yz * yz) + b * b * (xx * zz - xz * xz) + c * c * (xx * yy - xy * xy)
        + 2 * a * b * (xz * yz - xy * zz) + 2 * a * c * (xy * yz - xz * yy)
        + 2 * b * c * (xy * xz - xx * yz))
       / (xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz))
           AS anomaly_score
FROM (SELECT *, x - mean_x AS a, y - mean_y AS b, z - mean_z AS c FROM points JOIN fit ON true)
"""


def score_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP's category transitions by mean surprisal relative to known human traffic."""
    return compute_path_surprisal(
        read_events(spark, data_dir), _read_labels(spark, data_dir)
    )


PATH_SURPRISE_SQL = f"""
WITH {EVENTS_CTE},
moves AS (
    SELECT ip, lag(category_id) OVER path AS source, category_id AS target
    FROM (SELECT DISTINCT ON (event_id) * FROM usable)
    WINDOW path AS (PARTITION BY ip ORDER BY unix_time, event_id)
    QUALIFY unix_time - lag(unix_time) OVER path < 600
),
counted AS (
    SELECT ip, count(*) FILTER (NOT is_bot) OVER (PARTITION BY source, target) AS pair_moves,
           count(*) FILTER (NOT is_bot) OVER (PARTITION BY source) AS source_moves
    FROM moves LEFT JOIN ip_labels USING (ip)
)
SELECT ip, count(*) AS move_count, count(*) FILTER (pair_moves = 0) AS unseen_moves,
       avg(-ln(
           (pair_moves + 1) / (source_moves + (SELECT count(DISTINCT category_id) FROM usable))
       )) AS mean_surprise
FROM counted GROUP BY ip
"""
