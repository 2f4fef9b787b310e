"""Aggregate events into one behavioural profile per address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.stats import count_categories
from botsieve.operators.verdicts import compute_window_verdicts
from botsieve.settings import DEFAULTS, Settings


def build_address_profiles(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute totals, distinct categories, window counts and peak window size per address."""
    activity = (
        compute_window_verdicts(events, settings)
        .groupBy("ip")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("click_count").alias("click_count"),
            F.max("event_count").alias("peak_events"),
            F.count("*").alias("active_windows"),
            F.count_if("is_bot").alias("flagged_windows"),
        )
    )
    category_counts = events.groupBy("ip").agg(count_categories())
    return activity.join(category_counts, "ip")
