"""Tests that approximate queries match exact results within their error bounds."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from botsieve.analysis.lookalikes import (
    find_candidate_pairs,
    find_similar_address_pairs,
)
from botsieve.analysis.sketches import (
    build_address_sketches,
    estimate_distinct_addresses,
    find_heavy_hitters,
)
from botsieve.operators.bloom import probe_filter, write_filter
from botsieve.plans import reports
from botsieve.plans.sql_parts import EVENTS_CTE
from tests.support import make_event, make_df, rows, fetch_sql_rows


def test_approx_distinct_ips_at_all_grouping_levels(spark, any_data):
    expected = fetch_sql_rows(
        any_data,
        f"""WITH {EVENTS_CTE} SELECT category_id, hour_start, count(*), count(DISTINCT ip)
            FROM usable GROUP BY CUBE (category_id, hour_start)""",
    )
    actual = rows(reports.approx_distinct_ips(spark, any_data))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_address_sketches_stay_small_and_merge_without_double_counting(spark):
    events_df = spark.range(600_000).selectExpr(
        "id % 2 AS category_id", "id div 100 AS unix_time", "string(id % 200001) AS ip"
    )
    sketches_df = build_address_sketches(events_df)
    assert max(len(sketch) for (sketch,) in rows(sketches_df, "sketch")) < 17_000
    grand_total_df = estimate_distinct_addresses(sketches_df).filter(
        "category_id IS NULL AND hour_start IS NULL"
    )
    assert grand_total_df.first().approx_ips == pytest.approx(200_001, rel=0.03)


def assert_heavy_hitters(actual, exact_counts):
    estimates = {(hour, ip): (total, count) for hour, ip, total, count in actual}
    assert len(estimates) == len(actual)
    for hour, ip, total, count in exact_counts:
        if (hour, ip) in estimates:
            assert count >= 0.003 * total
            assert estimates.pop((hour, ip)) == (
                total,
                pytest.approx(count, abs=0.001 * total),
            )
        else:
            assert count < 0.005 * total
    assert not estimates


def test_heavy_hitters_are_within_error_bounds(spark, any_data):
    exact_counts = fetch_sql_rows(
        any_data,
        """SELECT floor(epoch(arrived_at) / 3600)::BIGINT * 3600 AS hour_start, ip,
                  (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT, count(*)
           FROM ad_events WHERE ip IS NOT NULL GROUP BY hour_start, ip""",
    )
    assert_heavy_hitters(rows(reports.approx_heavy_ips(spark, any_data)), exact_counts)


def test_heavy_hitters_when_ip_cardinality_far_exceeds_counters(spark):
    events_df = spark.range(500_000).selectExpr(
        "timestamp_seconds(0) AS arrived_at",
        """CASE WHEN id % 1000 < 5 THEN '' WHEN id % 1000 < 7 THEN 'light'
                WHEN id % 1000 < 340 THEN 'proxy' ELSE string(id) END AS ip""",
    )
    exact_counts = [
        (0, "", 500_000, 2_500),
        (0, "light", 500_000, 1_000),
        (0, "proxy", 500_000, 166_500),
    ]
    assert_heavy_hitters(rows(find_heavy_hitters(events_df)), exact_counts)


def test_approx_bot_membership(spark, any_data):
    expected = fetch_sql_rows(
        any_data,
        """SELECT ip, count(*), 'bot_' || ip IN (SELECT reg_key FROM registry_snapshot)
           FROM ad_events WHERE ip IS NOT NULL GROUP BY ip""",
    )
    actual = rows(reports.approx_bot_membership(spark, any_data))
    assert [row[:3] for row in actual] == expected
    assert all(might_contain for *_, is_member, might_contain in actual if is_member)
    non_member_results = [
        might_contain for *_, is_member, might_contain in actual if not is_member
    ]
    assert sum(non_member_results) <= 0.02 * len(non_member_results) + 5


@pytest.mark.parametrize("listed", [0, 100, 150_000])
def test_stored_bloom_filter_is_compact_with_no_false_negatives(
    spark, tmp_path, listed
):
    ips_df = spark.range(listed + 50_000).selectExpr(
        "string(id) AS ip", f"id < {listed} AS listed"
    )
    write_filter(ips_df.filter("listed"), "ip", str(tmp_path / "filter"))
    stored_bytes = sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
    assert stored_bytes <= 2.1 * listed + 4_096

    probed_df = probe_filter(ips_df, "ip", str(tmp_path / "filter"), "maybe")
    counts = {
        row[:2]: row[2] for row in rows(probed_df.groupBy("listed", "maybe").count())
    }
    assert counts.get((True, True), 0) == listed
    assert counts[False, False] >= 49_500


def assert_lookalikes(actual, ip_categories):
    category_sets = {
        ip: set(categories)
        for ip, categories in ip_categories
        if len(set(categories)) >= 20
    }
    expected = {
        (ip_a, ip_b, intersection_size, intersection_size / union_size)
        for ip_a, ip_b in combinations(sorted(category_sets), 2)
        for intersection_size, union_size in [
            (
                len(category_sets[ip_a] & category_sets[ip_b]),
                len(category_sets[ip_a] | category_sets[ip_b]),
            )
        ]
        if 5 * intersection_size >= 4 * union_size
    }
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.05 * len(expected))


def test_similar_ip_pairs_are_within_error_bounds(spark, any_data):
    sql = f"WITH {EVENTS_CTE} SELECT ip, list(category_id) FROM usable GROUP BY ip"
    ip_categories = fetch_sql_rows(any_data, sql)
    assert_lookalikes(
        rows(reports.approx_lookalike_ips(spark, any_data)), ip_categories
    )


def test_finds_pairs_at_jaccard_threshold_with_and_without_bucket_splitting(spark):
    rng = random.Random(2)
    ip_categories = []
    for group_id in range(150):
        categories = rng.sample(range(4_000), 25)
        ip_categories += [
            (f"{group_id} whole", categories),
            (f"{group_id} copy", categories),
            (f"{group_id} four fifths", categories[:20]),
            (f"{group_id} just under", [*categories[5:], -1]),
            (
                f"{group_id} own tail",
                [*categories[:24], *rng.sample(range(10**6, 10**9), 3)],
            ),
            (
                f"{group_id} other tail",
                [*categories[:24], *rng.sample(range(10**6, 10**9), 3)],
            ),
        ]
    events = [
        make_event(0, 0, ip, category=category)
        for ip, category_ids in ip_categories
        for category in category_ids
    ]
    actual = rows(find_similar_address_pairs(make_df(spark, "ad_events", events)))
    assert_lookalikes(actual, ip_categories)
    assert (
        rows(
            find_similar_address_pairs(
                make_df(spark, "ad_events", events), crowd_size=1
            )
        )
        == actual
    )


def test_shared_categories_do_not_explode_candidate_pairs(spark):
    rng = random.Random(4)
    category_sets = [
        (set_id, 36, [*range(30), *rng.sample(range(99, 4_000), 6)])
        for set_id in range(3_000)
    ]
    sets_df = make_df(
        spark, "set_id bigint, size int, categories array<bigint>", category_sets
    )
    assert find_candidate_pairs(sets_df).count() < 0.02 * math.comb(
        len(category_sets), 2
    )


def test_pairs_from_large_group_are_balanced_across_partitions(spark, configure):
    configure("spark.botsieve.broadcastLimitBytes", "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    visits_df = spark.range(2_000 * 20).selectExpr(
        "string(id div 20) AS ip", "id % 20 AS category_id"
    )
    by_partition = (
        find_similar_address_pairs(visits_df)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
    )
    partition_sizes = [count for _, count in by_partition.count().collect()]
    assert (
        sum(partition_sizes) == 1_999_000 and max(partition_sizes) < 1.5 * 1_999_000 / 8
    )
