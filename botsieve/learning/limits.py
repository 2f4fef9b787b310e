"""Tune rule thresholds by grid search on analyst labels, or from unlabelled traffic."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.clock import HOUR, floor_to
from botsieve.functions.rules import any_of, named_rules
from botsieve.operators.stats import COUNTERS, compute_window_counts
from botsieve.settings import DEFAULTS, Settings
from botsieve.workspace import materialize

_LIMITS = ["event_limit", "ratio_limit", "category_limit"]


@dataclass(frozen=True)
class LimitGrid:
    """Parameter grid. An address with at least ``min_windows`` flagged windows counts as a bot."""

    event_limits: Sequence[int] = (5, 10, 20)
    ratio_limits: Sequence[int] = (1, 3, 7)
    category_limits: Sequence[int] = (3, 5, 10)
    min_windows: Sequence[int] = (1, 3, 10)

    def with_limits(self, df: DataFrame) -> DataFrame:
        combinations = product(
            self.event_limits, self.ratio_limits, self.category_limits
        )
        structs = ", ".join(f"struct{combination}" for combination in combinations)
        return df.selectExpr("*", f"inline(array({structs})) AS ({', '.join(_LIMITS)})")

    def with_min_windows(self, df: DataFrame) -> DataFrame:
        return df.withColumn("min_windows", F.explode(F.lit(list(self.min_windows))))


def search_limits(
    events: DataFrame,
    labels: DataFrame,
    grid: LimitGrid = LimitGrid(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the train and test F1 scores for each parameter combination in the grid.

    ``is_best`` marks the highest training F1, with ties going to the most lenient limits. Window
    counts are computed once, and an address's windows with identical counts are evaluated together.
    """
    param_cols = [*_LIMITS, "min_windows"]
    is_flagged = any_of(named_rules(*map(F.col, _LIMITS)).values())
    window_histogram = (
        compute_window_counts(events, settings.window_seconds)
        .groupBy("ip", *COUNTERS, "category_count")
        .count()
        .repartition("ip")
        .join(labels, "ip")
    )
    flagged_counts = (
        grid.with_limits(window_histogram)
        .groupBy("ip", "is_bot", "label_use", *_LIMITS)
        .agg(F.sum(F.when(is_flagged, F.col("count")).otherwise(0)).alias("flagged"))
    )
    f1 = "try_divide(2 * count_if(accused AND is_bot), count_if(accused) + count_if(is_bot))"
    scores = (
        grid.with_min_windows(flagged_counts)
        .withColumn("accused", F.expr("flagged >= min_windows"))
        .groupBy(*param_cols)
        .pivot("label_use", ["train", "test"])
        .agg(F.expr(f1))
    )
    grid_df = grid.with_min_windows(
        grid.with_limits(events.sparkSession.range(0, 1, 1, 1))
    )
    results = materialize(
        grid_df.join(scores, param_cols, "left").selectExpr(
            *param_cols,
            "coalesce(train, 0) AS train_f1",
            "coalesce(test, 0) AS test_f1",
        )
    )
    rank_key = F.struct("train_f1", *param_cols)
    return results.withColumn(
        "is_best", rank_key == results.select(F.max(rank_key)).scalar()
    )


def compute_hourly_event_limits(
    events: DataFrame, n_sigma: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each hour's maximum window size, in events, after sigma clipping.

    Sizes more than ``n_sigma`` standard deviations above the mean are removed until convergence.
    Clipping runs on each hour's size histogram, which has at most sqrt(2n) rows for n events. The
    comparison is squared and uses Python's arbitrary-precision integers, so it is exact.
    """

    def sigma_clip(key: tuple[pa.Scalar, ...], histogram: pa.Table) -> pa.Table:
        bins = dict(
            zip(histogram["event_count"].to_pylist(), histogram["count"].to_pylist())
        )
        window_count, round_count = sum(bins.values()), 0
        while True:
            n, total, sum_squares = (
                sum(count * size**power for size, count in bins.items())
                for power in range(3)
            )
            scaled_cutoff = total + math.isqrt(
                n_sigma**2 * (n * sum_squares - total**2)
            )
            if n * max(bins) <= scaled_cutoff:
                break
            bins = {
                size: count for size, count in bins.items() if n * size <= scaled_cutoff
            }
            round_count += 1
        return pa.table(
            {
                "hour_start": pa.array(key, pa.int64()),
                "window_count": [window_count],
                "kept_windows": [n],
                "round_count": pa.array([round_count], pa.int32()),
                "mean_events": [total / n],
                "event_limit": [max(bins)],
            }
        )

    return (
        compute_window_counts(events, settings.window_seconds)
        .groupBy(floor_to("window_start", HOUR).alias("hour_start"), "event_count")
        .count()
        .groupBy("hour_start")
        .applyInArrow(
            sigma_clip,
            """hour_start bigint, window_count bigint, kept_windows bigint, round_count int,
               mean_events double, event_limit bigint""",
        )
    )
