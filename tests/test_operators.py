"""Test the sequence, connected component and lookup join operators against brute-force results."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from botsieve.functions.clock import DAY
from botsieve.operators.components import connected_components
from botsieve.operators.joins import BROADCAST_LIMIT_OPTION, Lookup, join_lookup
from botsieve.operators.sequences import (
    explode_range,
    assign_time_blocks,
    pair_consecutive_rows,
)
from tests.support import make_df, get_physical_plan, rows


def test_rows_within_lookback_are_copied_to_next_block(spark):
    times = make_df(spark, "time bigint", [(DAY - 10,), (DAY - 9,), (DAY,)])
    assert rows(assign_time_blocks(times, "time", lookback=9)) == [
        (DAY - 10, 0, True),
        (DAY - 9, 0, True),
        (DAY - 9, DAY, False),
        (DAY, DAY, True),
    ]


@pytest.mark.parametrize("slice_rows", [3, 40, 10_000])
def test_consecutive_pairs_are_independent_of_hot_key_slice_size(spark, slice_rows):
    rng = random.Random(5)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(2**60, 2**60 + 50),
        *rng.sample(range(10**9), 500),
    ]
    data = [
        (
            rng.choice("aaab"),
            rng.choice([7, rng.randrange(-9_000, 9_000)]),
            row_id,
            row_id,
        )
        for row_id in ids
    ]
    df = make_df(
        spark, "key string, time bigint, id bigint, value bigint", data + data[:99]
    )
    pairs = pair_consecutive_rows(df, "key", "time", "id", "value", slice_rows)
    expected = [
        (prev[2], curr[2])
        for prev, curr in pairwise(sorted(data))
        if prev[0] == curr[0]
    ]
    actual = pairs.selectExpr("earlier.value AS one", "later.value AS other")
    assert rows(actual) == sorted(expected)


def test_long_ranges_explode_without_gaps_or_overlaps(spark):
    ranges = make_df(
        spark, "low bigint, high bigint", [(-60, 60 * 25_000), (60, 0), (None, None)]
    )
    exploded = explode_range(ranges, "low", "high", 60, "minute")
    assert rows(exploded, "minute") == [
        (minute,) for minute in range(-60, 60 * 25_001, 60)
    ]


def generate_edges(shape):
    rng = random.Random(11)
    if shape == "ascending chain":
        return list(pairwise(range(200)))
    if shape == "shuffled chain":
        return list(pairwise(rng.sample(range(200), 200)))
    if shape == "star around the greatest":
        return [(leaf, 99) for leaf in range(50)]
    return [tuple(rng.sample(range(300), 2)) for _ in range(200)]


@pytest.mark.parametrize(
    "shape", ["ascending chain", "shuffled chain", "star around the greatest", "random"]
)
def test_connected_components_match_set_union_reference(spark, shape):
    edges = {tuple(sorted(edge)) for edge in generate_edges(shape)}
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    actual = connected_components(make_df(spark, "low int, high int", edges))
    assert rows(actual) == sorted(
        (node, min(members)) for node, members in component_by_node.items()
    )


def test_long_chain_forms_single_component(spark):
    chain = spark.range(10_000).selectExpr("id AS low", "id + 1 AS high")
    assert rows(connected_components(chain).groupBy("root").count()) == [(0, 10_001)]


@pytest.mark.parametrize(
    "width, join", [(10, "BroadcastHashJoin"), (5_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, configure, width, join):
    configure(BROADCAST_LIMIT_OPTION, 4_000)
    lookup = make_df(spark, "id bigint, text string", [(1, "x" * width), (2, None)])
    assert join in get_physical_plan(
        join_lookup(spark.range(100), lookup, ["id"], "left")
    )


@pytest.fixture
def skewed_facts(spark):
    """Return a skewed DataFrame where half the rows are duplicates with key 7 and some keys are null."""
    ids = spark.range(0, 64_000, numPartitions=16)
    return ids.selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 99 > 0 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, skewed_facts, how):
    configure(BROADCAST_LIMIT_OPTION, 0)
    lookup = make_df(
        spark, "key int, text string", [(7, "a"), (7, "b"), (9, "c"), (None, "d")]
    )
    salted = join_lookup(skewed_facts, lookup, ["key"], how)
    assert rows(salted) == rows(skewed_facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, configure, skewed_facts):
    configure(BROADCAST_LIMIT_OPTION, 0)
    configure("spark.sql.adaptive.enabled", False)
    joined = join_lookup(skewed_facts, make_df(spark, "key bigint", [(7,)]), ["key"])
    partition_sizes = rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) >= 4 and max(partition_sizes) <= (16_000,)


def test_lookup_rejects_nested_columns_of_unknown_size(spark):
    with pytest.raises(TypeError, match="nested column items"):
        Lookup(make_df(spark, "items array<int>", [([1],)]))
