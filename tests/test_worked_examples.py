"""Tests for reports, audits and fitted thresholds on small inputs with hand-computed results.

The inputs cover edge cases: 599 and 600 seconds, ties, lower medians and zero denominators.
"""

from itertools import accumulate, chain
from math import log

import pytest
from pytest import approx

from botsieve.plans import messages, models, registries, reports, tuning
from tests.support import make_event, epoch_to_datetime, message, rows, write_tables


def make_views(ip, event_time, count=1, category=1, arrival=None):
    return [(event_time, ip, "view", category, arrival)] * count


def make_clicks(ip, event_time, count=1, category=1, arrival=None):
    return [(event_time, ip, "click", category, arrival)] * count


def make_archive_rows(*event_groups):
    return [
        make_event(event_id, *fields)
        for event_id, fields in enumerate(chain(*event_groups))
    ]


def make_log_file_rows(file_name, lines, landed=0):
    return [
        (file_name, line_no, line, epoch_to_datetime(landed))
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, *event_groups, **tables):
        tables.setdefault("ad_events", make_archive_rows(*event_groups))
        return rows(query(spark, write_tables(tmp_path / "data", **tables)))

    return run_query


RECORDS = [
    (0, 5, None, b"ab", epoch_to_datetime(0)),
    (0, 6, None, None, epoch_to_datetime(10.0015)),
    (0, 9, None, b"", epoch_to_datetime(1.9)),
    (0, 11, None, b"c", epoch_to_datetime(2)),
    (1, 0, None, b"x", epoch_to_datetime(0)),
]
# Click-to-view ratios of 7:2 and 8:2, a single click, and 11 views across 11 categories.
FOUR_WINDOWS = [
    make_clicks("a", 0, 7) + make_views("a", 9, 2),
    make_clicks("a", 10, 8) + make_views("a", 19, 2),
    make_clicks("b", 0),
    *(make_views("c", 0, category=category) for category in range(11)),
]


def test_log_file_audit(result):
    lines = make_log_file_rows("a", [f"[{message(5)},", ",", " ", f"{message(3)}]"])
    lines += make_log_file_rows("b", [" []"]) + make_log_file_rows("c", ["[]"])
    assert result(messages.audit_log_files, log_lines=lines) == [
        ("a", 4, True, 1, 2, 1, 3, 5),
        ("b", 1, False, 0, 0, 1, None, None),
        ("c", 1, True, 1, 0, 0, None, None),
    ]


def test_original_of_resent_file_is_chosen_by_earliest_arrival_then_name(result):
    lines = (
        make_log_file_rows("a", "xy", landed=2)
        + make_log_file_rows("b", "xy", 1)
        + make_log_file_rows("c", "xy", 1)
    )
    lines += make_log_file_rows("reordered", "yx") + make_log_file_rows(
        "cut short", "x"
    )
    assert result(messages.find_resent_log_files, log_lines=lines) == [
        ("a", "b", 2),
        ("c", "b", 2),
    ]


def test_partition_audit(result):
    assert result(messages.audit_topic_partitions, topic_records=RECORDS) == [
        (0, 4, 5, 11, 3, 2, 2, 3, 8_001),
        (1, 1, 0, 0, 0, 0, 0, 1, None),
    ]


def test_consumer_lag_uses_latest_commit_even_after_offset_rewind(result):
    commits = [
        (1, "g", 0, 11, epoch_to_datetime(0)),
        (2, "g", 0, 7, epoch_to_datetime(0)),
    ]
    assert result(
        messages.consumer_group_lag, topic_records=RECORDS, offset_commits=commits
    ) == [
        ("g", 0, True, 7, 2, 1),
        ("g", 1, False, 1, 0, None),
    ]


def test_strict_parsing_skips_empty_message_and_halts_on_whitespace_message(result):
    payloads = [message(1), "", " ", message(2), "{"]
    records = [
        (0, offset, None, payload.encode(), epoch_to_datetime(0))
        for offset, payload in enumerate(payloads)
    ]
    records.append((1, 0, None, message(3).encode(), epoch_to_datetime(0)))
    partition_results = result(messages.parse_messages_strict, topic_records=records)
    assert partition_results == [(0, 2, 1, 2, 2), (1, None, 1, 0, 0)]


def test_registry_lookups_at_ttl_boundary(result):
    writes = [
        (1, "bot_1", "x", 0, 600),
        (2, "bot_17", "y", 100, 600),
        (3, "bot_1", "z", 599, 600),
    ]
    requests = [
        (1, "bot_1", 599),
        (2, "bot_1", 600),
        (3, "", 0),
        (4, None, 100),
        (5, "bot%", 100),
    ]
    responses = result(
        registries.registry_bulk_lookups, key_writes=writes, lookup_requests=requests
    )
    assert responses == [
        (1, 2, "x"),
        (2, 1, None),
        (3, 1, None),
        (4, 0, None),
        (5, 0, None),
    ]


def test_occupancy_counts_bytes_at_start_of_each_minute(result):
    writes = [
        (1, "bot_é", "x", 60, 120),
        (2, "stat_a", "yy", 61, 60),
        (3, "BOT_a", "", 0, 600),
    ]
    assert result(registries.registry_occupancy, key_writes=writes) == [
        ("bot_", 60, 1, 7),
        ("bot_", 120, 1, 7),
        ("stat_", 120, 1, 8),
    ]


def test_rule_overlap(result):
    assert result(tuning.rule_overlap, *FOUR_WINDOWS) == [
        (False, False, False, False, 1, 1, 9, 0.25),
        (False, False, True, False, 1, 1, 10, 0.25),
        (False, True, False, False, 1, 1, 1, 0.25),
        (True, False, False, True, 1, 1, 11, 0.25),
    ]


def test_null_threshold_disables_rule_in_backtest(result):
    profiles = [("default", 10, 10, 3, 10), ("off", 10, None, None, None)]
    profiles += [("wide", 20, 18, None, None), ("no window", 0, 1, 1, 1)]
    assert result(
        tuning.backtest_rule_profiles, *FOUR_WINDOWS, rule_profiles=profiles
    ) == [
        ("default", 4, 3, 3, 22, 9),
        ("off", 4, 0, 0, 0, 0),
        ("wide", 3, 1, 1, 19, 15),
    ]


def test_precision_is_null_when_rule_flags_no_ips(result):
    labels = [
        ("a", True, 1),
        ("b", False, 1),
        ("c", None, 1),
        ("d", True, 1),
        ("absent", True, 1),
    ]
    traffic = [*FOUR_WINDOWS, make_views("d", 0)]
    assert result(tuning.evaluate_rules_against_labels, *traffic, ip_labels=labels) == [
        ("any", 1, 1, 1, 0, 0.5, 0.5),
        ("no_views", 0, 1, 2, 0, 0.0, 0.0),
        ("rate", 0, 0, 2, 1, None, 0.0),
        ("ratio", 1, 0, 1, 1, 1.0, 0.5),
        ("spread", 0, 0, 2, 1, None, 0.0),
    ]


def test_time_to_detection(result):
    traffic = [
        make_views("a", 3),
        make_clicks("a", 15),
        make_views("a", 29),
        make_clicks("a", 30),
        make_views("b", 7),
    ]
    delays = result(
        tuning.time_to_detection, *traffic, ip_labels=[("a", True, 1), ("b", True, 1)]
    )
    assert delays == [("a", 3, 30, 27, 3, 1), ("b", 7, None, None, 1, 0)]


def test_duplicate_event_can_flip_verdict_in_either_direction(result):
    events = make_archive_rows(
        make_views("a", 0, 10), make_clicks("b", 0, 4), make_views("b", 0)
    )
    changes = result(
        tuning.verdicts_changed_by_repeats, ad_events=[*events, events[0], events[-1]]
    )
    assert changes == [
        ("a", 0, 11, 10, True, False, True),
        ("b", 0, 6, 5, False, True, True),
    ]


def test_compares_event_time_and_arrival_time_modes(result):
    traffic = [make_clicks("a", 0, arrival=10), make_views("a", 10)]
    traffic += [make_clicks("b", 0), make_views("b", 0, arrival=10)]
    assert result(tuning.compare_time_modes, *traffic, make_clicks("c", 0)) == [
        ("a", "event_time", 1, 0, 0, 1, 0),
        ("b", "arrival_time", 0, 1, 0, 0, 1),
        ("c", "both", 1, 1, 1, 0, 0),
    ]


def test_late_events_are_dropped_when_window_end_equals_watermark(result):
    first_batch = [make_views("a", 100), make_views("b", 85, arrival=109)]
    second_batch = [
        make_views(ip, event_time, arrival=110)
        for ip, event_time in (("b", 89), ("c", 90), ("d", 69))
    ]
    assert result(tuning.watermark_loss_sweep, *first_batch, *second_batch) == [
        (0, 3, 0.6, 1, 2),
        (10, 2, 0.4, 1, 1),
        (30, 1, 0.2, 0, 1),
        *((delay, 0, 0.0, 0, 0) for delay in (60, 300, 600, 3_600)),
    ]


def test_burst_includes_events_nine_seconds_apart_but_not_ten(result):
    traffic = [
        make_views("a", 5, 6),
        make_views("a", 14, 5),
        make_views("b", 5, 6),
        make_views("b", 15, 5),
    ]
    peaks = result(tuning.bursts_across_window_edges, *traffic, make_views("c", 3, 11))
    assert peaks == [("a", 11, 14, 6, True), ("c", 11, 3, 11, False)]


def test_rollup_counts_distinct_categories_over_whole_period(result):
    traffic = [
        make_clicks("a", 0),
        make_views("a", 59, 2),
        make_views("a", 60, category=2),
    ]
    assert result(reports.rollup_ip_stats, *traffic) == [
        (60, "a", 0, 3, 1, 2, 1, 2, 1, 2),
        (60, "a", 60, 1, 0, 1, 1, 1, 0, 1),
        *((period, "a", 0, 4, 1, 3, 2, 3, 1, 2) for period in (3_600, 86_400)),
    ]


def test_episode_ends_when_windows_start_600_seconds_apart(result):
    traffic = [
        make_clicks("a", 0),
        make_clicks("a", 599, 2, category=2),
        make_views("a", 700),
        make_clicks("a", 1_190),
    ]
    assert result(reports.bot_episodes, *traffic) == [
        ("a", 0, 600, 2, 3, 3, 2, 2),
        ("a", 1_190, 1_200, 1, 1, 1, 1, 1),
    ]


def test_click_rate_is_null_for_category_without_clean_views(result):
    traffic = [
        make_clicks("a", 0, 4),
        make_views("a", 0, category=2),
        make_clicks("b", 0),
        make_views("b", 0, 2),
    ]
    assert result(reports.category_bot_clicks, *traffic) == [
        (1, 0, 5, 2, 4, 0, 1, 0.5),
        (2, 0, 0, 1, 0, 1, 1, None),
    ]


def test_top_offenders_breaks_rank_ties_by_ip_and_category_ties_by_id(result):
    traffic = [make_clicks(f"{i:02}", 0) for i in range(21)]
    traffic += [make_clicks("z", 0, category=9), make_clicks("z", 0, category=3)]
    assert result(reports.top_offenders_hourly, *traffic) == [
        (0, 1, "z", 1, 2, 2, 3),
        *((0, i + 2, f"{i:02}", 1, 1, 1, 1) for i in range(19)),
    ]


def test_timeline_fills_empty_minutes_and_uses_lower_median(result):
    traffic = [
        make_clicks("a", 0, arrival=5.9),
        make_views("b", 50, arrival=59),
        make_views(None, 120),
    ]
    assert result(reports.traffic_timeline, *traffic) == [
        (0, 0, 2, 2, 1, 1, 5),
        (60, 0, 0, 0, 0, 0, None),
        (120, 1, 0, 0, 0, 0, None),
    ]


def test_subnet_share_counts_only_canonical_ipv4_addresses(result):
    traffic = [
        make_clicks(ip, 0)
        for ip in ("10.2.7.1", "10.2.7.01", "10.2.7.256", "10.2.7.1:80")
    ]
    assert result(
        reports.subnet_bot_share, *traffic, make_views("10.2.8.255", 0, 3)
    ) == [
        ("10.2.0.0/16", 2, 1, 4, 1, 0.25),
        ("10.2.7.0/24", 1, 1, 1, 1, 1.0),
        ("10.2.8.0/24", 1, 0, 3, 0, 0.0),
    ]


def test_regular_timing_requires_twenty_gaps_below_600_seconds(result):
    gaps = {"a": [2] * 10 + [3] * 4 + [4] * 5 + [0, 599, 600], "b": [1] * 19 + [600]}
    traffic = [
        make_views(ip, event_time)
        for ip in gaps
        for event_time in accumulate(gaps[ip], initial=0)
    ]
    assert result(reports.regular_timing_ips, *traffic) == [("a", 20, 2, 32.55, 0.7)]


def test_click_is_attributed_to_same_category_view_within_600_seconds(result):
    traffic = [
        make_views("a", 0),
        make_clicks("a", 0, category=2),
        make_clicks("a", 600),
        make_clicks("a", 601),
    ]
    assert result(reports.clicks_without_view, *traffic) == [("a", 3, 2, 2, 1)]


def test_bot_ring_requires_five_shared_slots_and_three_ips(result):
    shared_slots = {
        "ab": range(5),
        "bc": range(10, 15),
        "cd": range(20, 24),
        "ef": range(30, 35),
    }
    traffic = [
        make_clicks(ip, event_time)
        for pair, event_times in shared_slots.items()
        for ip in pair
        for event_time in event_times
    ]
    rings = result(reports.bot_rings, *traffic)
    assert rings == [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]


def test_grid_search_breaks_ties_by_highest_thresholds(result):
    labels = [("a", True, 1), ("b", False, 3), ("c", True, 4)]
    traffic = [make_views("a", 0, 6), make_views("b", 0), make_views("c", 0)]
    grid = result(models.learn_rule_limits, *traffic, ip_labels=labels)
    assert sorted(row[4] for row in grid) == [0.0] * 72 + [1.0] * 9
    assert [row for row in grid if row[-1]] == [(5, 7, 10, 1, 1.0, 0.0, True)]


def test_calibration_keeps_window_at_exactly_three_standard_deviations(result):
    traffic = [make_views("a", 10 * n) for n in range(9)]
    traffic += [make_views("a", 3_600 + 10 * n) for n in range(10)]
    thresholds = result(
        models.calibrate_event_limit,
        *traffic,
        make_views("b", 0, 2),
        make_views("b", 3_600, 2),
    )
    assert thresholds == [(0, 10, 10, 0, 1.1, 2), (3_600, 11, 10, 1, 1.0, 1)]


def test_label_propagation_halves_score_gap_to_known_bot_for_ten_iterations(result):
    traffic = [
        make_views("a", 0, 3),
        make_views("b", 0),
        make_views("c", 0, category=2),
    ]
    labels = [("a", True, 1), ("c", None, 1)]
    assert result(models.spread_suspicion, *traffic, ip_labels=labels) == [
        ("a", True, 1, 1.0),
        ("b", False, 1, approx(1 - 2**-10)),
        ("c", False, 1, 0.0),
    ]


def test_anomaly_scores_with_single_baseline_window(result):
    traffic = [make_views("a", 0), make_clicks("b", 0)]
    labels = [("a", False, 1)]
    assert result(models.score_window_anomalies, *traffic, ip_labels=labels) == [
        ("a", 0, 0, 1, 1, approx(0)),
        ("b", 0, 1, 0, 1, approx(2 * log(2) ** 2 / 0.001)),
    ]


def test_category_transition_requires_gap_below_600_seconds(result):
    traffic = [
        make_views("a", 0),
        make_views("a", 599, category=2),
        make_views("a", 1_199, category=3),
    ]
    traffic += [make_views("b", 0), make_views("b", 1, category=3)]
    path_scores = result(
        models.score_category_paths, *traffic, ip_labels=[("a", False, 1)]
    )
    assert path_scores == [("a", 1, 0, approx(log(2))), ("b", 1, 1, approx(log(4)))]
