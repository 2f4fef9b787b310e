"""Tests for column expressions: framing, classification, rules, summaries, category sets and time."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from botsieve import RuleLimits
from botsieve.functions.addresses import enclosing_subnets
from botsieve.functions.categories import as_set, bounded_union
from botsieve.functions.clock import (
    CALENDAR_END,
    CALENDAR_START,
    ceil_to,
    floor_to,
    to_utc_date,
)
from botsieve.functions.messages import strip_array_framing
from botsieve.functions.rules import is_bot, standard_rules
from botsieve.functions.summaries import is_well_formed, summary_fields, window_summary
from botsieve.operators.events import classify
from botsieve.operators.verdicts import apply_rules
from tests.support import make_df, rows

STATS_SCHEMA = "ip string, event_count long, click_count long, view_count long, category_count long"


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return {
        row[0]: row[1]
        for row in df.select("value", column_fn(F.col("value"))).collect()
    }


def test_strip_array_framing_removes_at_most_one_character_per_end(spark):
    body = '{"key": "value"}'
    expected = {
        **{
            prefix + body + suffix: body
            for prefix, suffix in product(["", "["], ["", ",", "]"])
        },
        **dict.fromkeys(["[]", "[", "]", ",", "[,", ""], ""),
        "[[{}]]": "[{}]",
        "{}],": "{}]",
        " [{}, ": " [{}, ",
        "{},\r": "{},\r",
        "[😀é,": "😀é",
        None: None,
    }
    assert evaluate(spark, "string", expected, strip_array_framing) == expected


def test_click_classification_requires_exact_match(spark):
    event_types = ["click", "view", "Click", "click ", "purchase", ""]
    classified_df = classify(
        make_df(
            spark, "event_type string", [(event_type,) for event_type in event_types]
        )
    )
    assert rows(classified_df) == sorted(
        [("click", 1, 1, 0), *((event_type, 1, 0, 1) for event_type in event_types[1:])]
    )


def test_each_rule_triggers_just_above_its_threshold(spark):
    cases = {
        ("at the event limit", 10, 5, 5, 1): set(),
        ("past the event limit", 11, 5, 5, 1): {"rate"},
        ("lone click", 1, 1, 0, 1): {"no_views"},
        ("nothing at all", 0, 0, 0, 0): {"no_views"},
        ("3 to 1", 4, 3, 1, 1): set(),
        ("7 to 2", 9, 7, 2, 1): set(),
        ("4 to 1", 5, 4, 1, 1): {"ratio"},
        ("8 to 2", 10, 8, 2, 1): {"ratio"},
        ("at the category limit", 2, 1, 1, 10): set(),
        ("past the category limit", 2, 1, 1, 11): {"spread"},
        ("several", 20, 19, 1, 20): {"rate", "ratio", "spread"},
    }
    rules = standard_rules(RuleLimits())
    for row in apply_rules(make_df(spark, STATS_SCHEMA, cases), rules).collect():
        assert {name for name in rules if row[f"by_{name}"]} == cases[row[:5]]
        assert row.is_bot is bool(cases[row[:5]])


def test_lower_category_limit_flags_exactly_the_bots(spark):
    bots = [
        ("b1", 1, 1, 0, 1),
        ("b2", 2, 1, 1, 2),
        ("b3", 11, 5, 5, 1),
        ("b4", 5, 4, 1, 1),
    ]
    non_bots = [(f"p{i}", 1, 1, 1, 1) for i in range(3)]
    rules = standard_rules(RuleLimits(categories=1))
    verdicts_df = apply_rules(make_df(spark, STATS_SCHEMA, bots + non_bots), rules)
    assert rows(verdicts_df.filter("is_bot"), "ip") == [bot[:1] for bot in bots]


def test_rules_can_be_disabled_or_replaced(spark):
    stats_df = make_df(spark, STATS_SCHEMA, [("a", 99, 99, 0, 99)])
    assert rows(apply_rules(stats_df, {}), "is_bot") == [(False,)]
    rules_disabled_df = apply_rules(
        stats_df, standard_rules(RuleLimits(None, None, None))
    )
    assert rows(rules_disabled_df)[0][5:] == (False,) * 5
    custom_rule_df = apply_rules(stats_df, {"name": F.col("ip") == "a"})
    assert rows(custom_rule_df, "by_name", "is_bot") == [(True, True)]


@pytest.mark.parametrize(
    "events, categories", [(3, 3), (3, 2), (2, 3), (None, 3), (3, None)]
)
def test_skipping_redundant_category_rule_preserves_verdicts(spark, events, categories):
    limits = RuleLimits(events, 3, categories)
    stats_rows = [
        ("a", event_count, click_count, event_count - click_count, category_count)
        for event_count in range(1, 7)
        for click_count in range(event_count + 1)
        for category_count in range(1, event_count + 1)
    ]
    verdicts_df = apply_rules(
        make_df(spark, STATS_SCHEMA, stats_rows), standard_rules(limits)
    )
    assert verdicts_df.filter(F.col("is_bot") != is_bot(limits)).isEmpty()


def test_window_summary_format(spark):
    summary = (
        make_df(spark, STATS_SCHEMA, [("10.0.4.9", 5, 4, 1, 2)])
        .select(window_summary())
        .first()[0]
    )
    assert (
        summary
        == "ip: 10.0.4.9, event rate: 5, clickRate: 4, viewRate: 1, categories: 2"
    )


def test_window_summary_round_trip(spark):
    ips = [
        "",
        "a, b",
        "::1",
        " x ",
        "line\nbreak",
        "😀",
        "a, event rate: 1, clickRate: 2",
    ]
    stats_rows = [(ip, 10**18 - 1, 0, 7, 12) for ip in ips]
    summaries_df = make_df(spark, STATS_SCHEMA, stats_rows).select(
        window_summary().alias("text")
    )
    parsed_df = summaries_df.filter(is_well_formed(summaries_df.text)).withColumns(
        summary_fields(summaries_df.text)
    )
    assert rows(parsed_df.drop("text")) == sorted(stats_rows)


@pytest.mark.parametrize(
    "left, right, merged",
    [
        ([2], [1], [1, 2]),
        ([1, 2, 3], [4], [1, 2, 3]),
        ([4], [1, 2], [1, 2]),
        ([5, 6], [1, 2], [5, 6]),
    ],
)
def test_bounded_union_returns_over_limit_set_unchanged(spark, left, right, merged):
    assert (
        spark.range(1).select(bounded_union(F.lit(left), F.lit(right), 1)).first()[0]
        == merged
    )


def test_as_set_deduplicates_sorts_and_drops_nulls(spark):
    arrays_df = make_df(spark, "items array<bigint>", [([3, None, 1, 3],), ([None],)])
    assert rows(arrays_df, as_set("items")) == [([],), ([1, 3],)]


def test_intervals_are_half_open_including_before_epoch(spark):
    expected_floors = {
        -11: -20,
        -10: -10,
        -1: -10,
        0: 0,
        9: 0,
        10: 10,
        2**63 - 1: 2**63 - 8,
        -(2**63): None,
    }
    assert (
        evaluate(
            spark, "bigint", expected_floors, lambda time_col: floor_to(time_col, 10)
        )
        == expected_floors
    )
    expected_ceilings = {-61: -60, -1: 0, 0: 0, 1: 60, 60: 60}
    assert (
        evaluate(
            spark, "bigint", expected_ceilings, lambda time_col: ceil_to(time_col, 60)
        )
        == expected_ceilings
    )


def test_dates_are_utc_and_null_outside_supported_range(spark):
    expected = {
        CALENDAR_START - 1: None,
        CALENDAR_START: date(1, 1, 1),
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        CALENDAR_END: date(9999, 12, 31),
        CALENDAR_END + 1: None,
        2**63 - 1: None,
    }
    assert evaluate(spark, "bigint", expected, to_utc_date) == expected


def test_only_canonical_ipv4_addresses_have_subnets(spark):
    invalid_ips = [
        "1.2.7",
        "1.2.7.1.1",
        "1.2.07.1",
        "1.2.256.1",
        "1.2.7.1\n",
        "1.2.3.4:80",
        "１.2.3.4",
    ]
    expected = {
        "255.0.7.199": ["255.0.0.0/16", "255.0.7.0/24"],
        **dict.fromkeys(invalid_ips),
    }
    assert evaluate(spark, "string", expected, enclosing_subnets) == expected
