"""Compare each built-in query with its DuckDB reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from botsieve import RuleLimits, Settings
from botsieve.plans import (
    detection,
    detectors,
    messages,
    models,
    registries,
    reports,
    streams,
    tuning,
)
from botsieve.plans.catalogue import QUERIES
from botsieve.plans.sql_parts import IS_BOT_EXPR
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    messages.ingest_log_files: messages.PUBLISHED_LINES_SQL,
    messages.audit_log_files: messages.FILE_AUDIT_SQL,
    messages.find_resent_log_files: messages.RESENT_FILES_SQL,
    messages.archive_topic_events: messages.ARCHIVED_EVENTS_SQL,
    messages.parse_messages_nullable: messages.NULLABLE_FIELDS_SQL,
    messages.parse_messages_strict: messages.STRICT_HALTS_SQL,
    messages.quarantine_bad_messages: messages.QUARANTINED_MESSAGES_SQL,
    messages.audit_topic_partitions: messages.PARTITION_AUDIT_SQL,
    messages.consumer_group_lag: messages.CONSUMER_LAG_SQL,
    messages.replay_events_to_topic: messages.REPLAYED_MESSAGES_SQL,
    detection.detect_bots: detection.BOT_WINDOWS_SQL,
    detection.detect_bots_in_user_events: detection.BOT_USERS_SQL,
    detection.event_summaries: detection.EVENT_SUMMARIES_SQL,
    detection.window_stats: detection.WINDOW_STATS_SQL,
    detection.arrival_window_stats_capped: detection.CAPPED_ARRIVAL_STATS_SQL,
    detection.merge_partial_stats: detection.MERGED_STATS_SQL,
    detection.merge_partial_stats_capped: detection.CAPPED_MERGE_SQL,
    detection.rule_verdicts_on_stored_stats: detection.STORED_VERDICTS_SQL,
    detection.backfill_verdict_table: detection.BACKFILLED_VERDICTS_SQL,
    detection.late_event_corrections: detection.LATE_CORRECTIONS_SQL,
    detection.filter_blocked_traffic: detection.BLOCKED_TRAFFIC_SQL,
    detectors.arrival_time_detector: detectors.FINAL_SETS_SQL,
    detectors.arrival_detector_resume: detectors.RESUMED_VERDICTS_SQL,
    detectors.event_time_detector: detectors.DETECTED_KEYS_SQL,
    detectors.log_files_to_bot_registry: detectors.BOT_KEY_WRITES_SQL,
    detectors.event_detector_restart: detectors.DAILY_RUN_WINDOWS_SQL,
    detectors.event_detector_latest_write: detectors.REPLACED_VALUES_SQL,
    detectors.detect_into_shared_store: detectors.SERVED_KEYS_SQL,
    detectors.commit_detector_offsets: detectors.COMMITTED_PROGRESS_SQL,
    streams.stream_window_stats: streams.CLOSED_WINDOW_STATS_SQL,
    streams.stream_late_events: streams.LATE_EVENTS_SQL,
    streams.stream_early_alerts: streams.EARLY_ALERTS_SQL,
    streams.stream_sliding_bots: streams.SLIDING_BOTS_SQL,
    streams.stream_ip_sessions: streams.CLOSED_SESSIONS_SQL,
    streams.stream_drop_repeats: streams.DISTINCT_EVENTS_SQL,
    streams.stream_registry_gate: streams.GATED_EVENTS_SQL,
    streams.stream_ip_totals_upsert: streams.LIFETIME_TOTALS_SQL,
    registries.registry_first_write_wins: registries.ACCEPTED_WRITES_SQL,
    registries.registry_latest_write_history: registries.VALUE_HISTORY_SQL,
    registries.registry_merge_into_snapshot: registries.MERGED_SNAPSHOT_SQL,
    registries.registry_prefix_scan: registries.LIVE_ENTRIES_SQL,
    registries.registry_bulk_lookups: registries.LOOKUP_ANSWERS_SQL,
    registries.registry_occupancy: registries.OCCUPANCY_SQL,
    registries.decode_registry_summaries: registries.DECODED_SUMMARIES_SQL,
    registries.set_registry_members: registries.SET_MEMBERS_SQL,
    registries.set_registry_scan: registries.LIVE_MEMBERS_SQL,
    registries.migrate_sets_to_keys: registries.MIGRATED_KEYS_SQL,
    registries.deliver_registries_to_store: registries.STORE_COMMANDS_SQL,
    tuning.rule_overlap: tuning.RULE_COMBINATIONS_SQL,
    tuning.backtest_rule_profiles: tuning.PROFILE_BACKTEST_SQL,
    tuning.evaluate_rules_against_labels: tuning.RULE_ACCURACY_SQL,
    tuning.time_to_detection: tuning.DETECTION_DELAYS_SQL,
    tuning.verdicts_changed_by_repeats: tuning.INFLATED_WINDOWS_SQL,
    tuning.compare_time_modes: tuning.TIME_MODES_SQL,
    tuning.watermark_loss_sweep: tuning.WATERMARK_LOSSES_SQL,
    tuning.bursts_across_window_edges: tuning.PEAK_RATES_SQL,
    tuning.bot_ttl_sweep: tuning.BLOCKING_BY_LIFETIME_SQL,
    tuning.wrong_sender_clocks: tuning.CLOCK_OFFSETS_SQL,
    reports.rollup_ip_stats: reports.ROLLUP_SQL,
    reports.bot_episodes: reports.EPISODES_SQL,
    reports.category_bot_clicks: reports.CATEGORY_BOT_CLICKS_SQL,
    reports.top_offenders_hourly: reports.TOP_OFFENDERS_SQL,
    reports.traffic_timeline: reports.TIMELINE_SQL,
    reports.subnet_bot_share: reports.SUBNET_SHARES_SQL,
    reports.regular_timing_ips: reports.PACE_REGULARITY_SQL,
    reports.clicks_without_view: reports.BLIND_CLICKS_SQL,
    reports.bot_rings: reports.RINGS_SQL,
    reports.approx_rule_quantiles: reports.MEASURE_QUANTILES_SQL,
    models.learn_rule_limits: models.LIMIT_SEARCH_SQL,
    models.calibrate_event_limit: models.HOURLY_LIMITS_SQL,
    models.spread_suspicion: models.SUSPICION_SQL,
    models.score_window_anomalies: models.WINDOW_ANOMALIES_SQL,
    models.score_category_paths: models.PATH_SURPRISE_SQL,
}

# These results (e.g. estimates) can't be expressed in SQL; other tests check their guarantees.
QUERIES_WITHOUT_SQL = {
    messages.redrive_quarantined_messages,
    detectors.wall_clock_detector,
    reports.approx_lookalike_ips,
    reports.approx_distinct_ips,
    reports.approx_heavy_ips,
    reports.approx_bot_membership,
    models.learn_bot_classifier,
    models.stream_model_scores,
    models.cluster_ip_behaviour,
}


def test_all_queries_are_covered():
    assert set(QUERIES.values()) == set(REFERENCE_SQL) | QUERIES_WITHOUT_SQL


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a serial run leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, data): pool.submit(compare, query, request.getfixturevalue(data))
            for query, data in selected_cases
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_query_matches_its_statement(comparisons, data, query):
    comparisons[query, data].result()


@pytest.mark.parametrize(
    "query",
    [
        detection.filter_blocked_traffic,
        detectors.arrival_detector_resume,
        streams.stream_registry_gate,
        registries.registry_bulk_lookups,
        messages.find_resent_log_files,
        tuning.time_to_detection,
        reports.bot_rings,
        models.score_category_paths,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, awkward_data, configure, query
):
    configure("spark.botsieve.broadcastLimitBytes", "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, awkward_data), awkward_data, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        detection.late_event_corrections,
        detection.filter_blocked_traffic,
        detectors.event_time_detector,
        tuning.time_to_detection,
        tuning.verdicts_changed_by_repeats,
        tuning.compare_time_modes,
        reports.bot_episodes,
        reports.category_bot_clicks,
        reports.top_offenders_hourly,
        reports.traffic_timeline,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_when_custom_limits_trigger_category_rule(
    spark, awkward_data, query
):
    settings = Settings(limits=RuleLimits(events=25, ratio=2, categories=2))
    is_bot_expr = (
        "(event_count > 25 OR category_count > 2 OR click_count >= 3 * view_count)"
    )
    reference_sql = REFERENCE_SQL[query].replace(IS_BOT_EXPR, is_bot_expr)
    assert_matches_sql(
        query(spark, awkward_data, settings), awkward_data, reference_sql
    )


def test_time_to_detection_mid_window(spark, awkward_data):
    delays_df = tuning.time_to_detection(
        spark, awkward_data, Settings(watermark_seconds=13)
    )
    reference_sql = tuning.DETECTION_DELAYS_SQL.replace(
        "+ 20 AS detected_at", "+ 23 AS detected_at"
    )
    assert_matches_sql(delays_df, awkward_data, reference_sql)
