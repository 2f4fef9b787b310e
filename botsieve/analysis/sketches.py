"""Traffic metrics computed from mergeable sketches and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.clock import HOUR, arrival_seconds, floor_to
from botsieve.functions.rules import click_view_ratio
from botsieve.operators.histograms import quantile, with_ranks
from botsieve.operators.stats import compute_window_counts
from botsieve.settings import DEFAULTS, Settings

ADDRESS_SKETCH_SCHEMA = (
    "category_id bigint, hour_start bigint, event_count bigint, sketch binary"
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# With this many counters, a frequent-items sketch's error is below 0.05% of its input row count.
_TRACKED_ADDRESSES = 6_000
_MERGE_GROUPS = 256


def build_address_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact ``event_count`` and a HyperLogLog sketch of IPs per category and hour."""
    # Hash first: the sketch ignores empty strings, which count as valid addresses here.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), _REGISTER_BITS)
    return events.groupBy(
        "category_id", floor_to("unix_time", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("event_count"), sketch.alias("sketch"))


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs over the cube of category and hour; null marks a rolled-up key."""
    merge_aggs = [
        F.expr("coalesce(sum(event_count), 0) AS event_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    cube = sketches
    for keys in (["category_id"], ["hour_start"], []):
        cube = cube.unionByName(
            sketches.groupBy(*keys).agg(*merge_aggs), allowMissingColumns=True
        )
    return cube.selectExpr(
        "category_id",
        "hour_start",
        "event_count",
        "hll_sketch_estimate(sketch) AS approx_ips",
    )


def compute_rule_metric_quantiles(
    events: DataFrame,
    per_milles: Sequence[int] = (500, 900, 990, 999),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact quantiles of the three rule metrics across all windows.

    The quantiles come from a histogram, which stays small because counts that sum to n have
    at most about sqrt(2n) distinct values.
    """
    histogram = (
        compute_window_counts(events, settings.window_seconds)
        .select(
            F.col("event_count").alias("events"),
            F.col("category_count").alias("categories"),
            click_view_ratio().alias("ratio"),
        )
        .unpivot([], None, "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("frequency"))
        .filter("value IS NOT NULL")
    )
    return (
        with_ranks(histogram, "measure", "value")
        .withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .groupBy("measure", "per_mille")
        .agg(
            F.max("total").alias("window_count"),
            quantile("value", "per_mille").alias("quantile_value"),
        )
    )


def find_heavy_hitters(archive: DataFrame, one_in: int = 250) -> DataFrame:
    """Find IPs estimated to account for at least ``1 / one_in`` of the rows in an arrival hour.

    Each task keeps a fixed-size sketch per hour, and only the sketches are shuffled. They are
    merged in two stages so that no single task receives all of them.
    """
    max_items = max(_TRACKED_ADDRESSES, 24 * one_in)
    return (
        archive.filter("ip IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(floor_to(arrival_seconds(), HOUR).alias("hour_start"), "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(ip, {max_items}) AS sketch"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("hour_events"),
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .withColumn("leaders", F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        .selectExpr(
            "hour_start", "hour_events", "inline(leaders) AS (ip, approx_events)"
        )
        .filter(f"approx_events * {one_in} >= hour_events")
        .select("hour_start", "ip", "hour_events", "approx_events")
    )
