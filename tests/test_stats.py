"""Tests for window statistics and merging partial aggregates."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from botsieve import RuleLimits, Settings
from botsieve.analysis.behaviour import find_peak_rates
from botsieve.operators.stats import (
    WINDOW_COUNTS,
    WINDOW_KEY,
    compute_capped_window_stats,
    count_events,
    assign_windows,
    merge_stats,
    merge_stats_capped,
    compute_window_counts,
    compute_window_stats,
)
from botsieve.operators.verdicts import add_window_verdict, compute_window_verdicts
from botsieve.sources.tables import read_events
from tests.support import make_event, make_df, rows


@pytest.fixture
def events(spark, awkward_data):
    return read_events(spark, awkward_data)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    click = make_event(2, 9, kind="click")
    data = [make_event(1, 0, category=9), click, click, make_event(3, 10)]
    assert rows(compute_window_stats(make_df(spark, "ad_events", data), 10)) == [
        ("a", 0, 3, 2, 1, [1, 9], 2),
        ("a", 10, 1, 0, 1, [1], 1),
    ]


def test_int64_boundary_timestamps_do_not_overflow(spark):
    times = [-(2**63), 5, 2**63 - 1]
    data = [make_event(0, time, str(time), arrival=0) for time in times]
    events = make_df(spark, "ad_events", data * 11)
    assert rows(compute_window_stats(events, 10), "event_count") == [(11,)] * 3
    assert rows(find_peak_rates(events), "peak_at", "peak_events") == [
        (time, 11) for time in times
    ]


def test_window_counts_match_window_stats_after_repartitioning(events):
    expected = rows(compute_window_stats(events, 10), *WINDOW_COUNTS)
    assert rows(compute_window_counts(events.repartition(13), 10)) == expected
    assert sum(row[2] for row in expected) == events.count()


@pytest.mark.parametrize("limit", [0, 1, 10])
def test_cap_truncates_only_categories(events, limit):
    expected = [
        (*counts, categories[: limit + 1], min(category_count, limit + 1))
        for *counts, categories, category_count in rows(
            compute_window_stats(events, 10)
        )
    ]
    assert rows(compute_capped_window_stats(events, 10, limit)) == expected


def test_merge_sums_counts_and_unions_categories(spark):
    partials = [
        (1, "a", 0, 1, 1, 0, [2]),
        (2, "a", 0, 1, 0, 1, [1, 2, None]),
        (3, "a", 0, 0, 0, 0, []),
    ]
    merged = merge_stats(make_df(spark, "partial_stats", partials))
    assert rows(merged) == [("a", 0, 3, 2, 1, 1, [1, 2], 2)]


def test_merged_partials_match_full_aggregation(events):
    bucket = F.pmod("event_id", F.lit(2))
    partials = [
        compute_window_stats(events.filter(bucket == bucket_id), 10)
        for bucket_id in (0, 1)
    ]
    merged = merge_stats(partials[0].unionByName(partials[1])).drop("partial_count")
    assert rows(merged) == rows(compute_window_stats(events, 10))


@pytest.mark.parametrize("limit", [1, 3])
def test_capped_merge_matches_sequential_merge_in_id_order(spark, limit):
    rng = random.Random(limit)
    choices = [None, *range(7)]
    partials = [
        (
            partial_id,
            "a",
            rng.randrange(400),
            1,
            0,
            1,
            rng.choices(choices, k=rng.randrange(7)),
        )
        for partial_id in range(1_500)
    ]
    window_categories = defaultdict(set)
    for _, _, window, *_, partial_categories in partials:
        incoming = set(partial_categories) - {None}
        if len(window_categories[window]) <= limit:
            window_categories[window] = (
                incoming
                if len(incoming) > limit
                else window_categories[window] | incoming
            )
    merged = merge_stats_capped(make_df(spark, "partial_stats", partials[::-1]), limit)
    expected = sorted(
        (window, sorted(categories)) for window, categories in window_categories.items()
    )
    assert rows(merged, "window_start", "categories") == expected


def test_sub_window_aggregates_get_verdict_of_full_window(events):
    settings = Settings(limits=RuleLimits(events=25, ratio=2, categories=2))
    by_second = assign_windows(events, 10).groupBy(
        *WINDOW_KEY, "category_id", "unix_time"
    )
    partial_counts = by_second.agg(*count_events())
    with_verdict = add_window_verdict(
        partial_counts, "window_start", settings.limits, "verdict"
    )
    expected = rows(compute_window_verdicts(events, settings), *WINDOW_KEY, "is_bot")
    assert (
        rows(with_verdict.filter("verdict.is_first"), *WINDOW_KEY, "verdict.is_bot")
        == expected
    )
    assert (
        rows(with_verdict.select(*WINDOW_KEY, "verdict.is_bot").distinct()) == expected
    )
