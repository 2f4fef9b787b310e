"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from botsieve import RuleLimits, Settings
from botsieve.operators.parsing import invalid_messages, valid_events
from botsieve.operators.stats import compute_window_counts
from botsieve.operators.verdicts import find_bot_windows
from botsieve.plans import detection, messages, registries, reports, tuning
from botsieve.sources.tables import read_events, read_table
from tests.support import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_detection_prunes_columns_and_pushes_down_filters(spark, sample_data):
    plan = get_physical_plan(detection.detect_bots(spark, sample_data), "formatted")
    assert (
        "struct<unix_time:bigint,category_id:bigint,ip:string,event_type:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: \[IsNotNull\(unix_time\).*IsNotNull\(event_type\)", plan
    )


@pytest.mark.parametrize("category_limit, expected", [(10, 1), (5, 2)])
def test_categories_are_counted_only_when_they_can_affect_verdict(
    spark, sample_data, category_limit, expected
):
    settings = Settings(limits=RuleLimits(categories=category_limit))
    flagged = find_bot_windows(read_events(spark, sample_data), settings)
    assert count_shuffles(flagged.select("ip", "window_start")) == expected


def test_events_are_partially_aggregated_before_single_shuffle(spark, sample_data):
    plan = get_physical_plan(detection.window_stats(spark, sample_data))
    _, map_side_plan = plan.split("Exchange ")
    assert "partial_count" in map_side_plan


@pytest.mark.parametrize(
    "use",
    [
        lambda records: compute_window_counts(
            valid_events(records).filter("ip != ''"), 10
        ),
        lambda records: valid_events(records, fail_on_invalid=True),
        invalid_messages,
    ],
)
def test_messages_are_parsed_once_without_python_udfs(spark, sample_data, use):
    plan = get_physical_plan(use(read_table(spark, sample_data, "topic_records")))
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_partition_audit_scans_twice_and_reads_payloads_once(spark, sample_data):
    plan = get_physical_plan(
        messages.audit_topic_partitions(spark, sample_data), "formatted"
    )
    scans = re.findall("ReadSchema: .*", plan)
    assert sorted("msg_value" in scan for scan in scans) == [False, True]


def test_prefix_scan_pushes_down_filters(spark, sample_data):
    plan = get_physical_plan(
        registries.registry_prefix_scan(spark, sample_data), "formatted"
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert (
        "StringStartsWith(reg_key,bot_)" in pushed_filters
        and "LessThanOrEqual(written_at" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        messages.consumer_group_lag,
        registries.registry_bulk_lookups,
        reports.approx_lookalike_ips,
        reports.bot_episodes,
        reports.traffic_timeline,
        tuning.backtest_rule_profiles,
        tuning.bot_ttl_sweep,
        tuning.watermark_loss_sweep,
    ],
    ids=lambda query: query.__name__,
)
def test_range_prefix_and_similarity_matches_are_equi_joins(spark, awkward_data, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, awkward_data))
    )
