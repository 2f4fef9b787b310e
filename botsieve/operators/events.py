"""Validate and transform events.

A valid event has a non-null ``unix_time``, ``category_id``, ``ip`` and ``event_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.messages import is_click
from botsieve.operators.json_fields import INTEGER, read_json_fields

EVENT_COLUMNS = ("unix_time", "category_id", "ip", "event_type")


def is_usable() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS))


def filter_usable_events(raw_events: DataFrame) -> DataFrame:
    """Keep only the rows in which all four event columns are non-null."""
    return raw_events.filter(is_usable())


def classify(events: DataFrame) -> DataFrame:
    """Add per-event ``event_count``, ``click_count`` and ``view_count`` for window aggregation."""
    clicks = is_click().cast("bigint")
    return events.withColumns(
        {
            "event_count": F.lit(1).cast("bigint"),
            "click_count": clicks,
            "view_count": 1 - clicks,
        }
    )


def from_user_activity(
    activity_log: DataFrame, category_property: str = "k"
) -> DataFrame:
    """Convert a product activity log (``ts``, ``user_id``, ``event_type``, ``props``) to events.

    ``user_id`` maps to ``ip``, and the integer property ``category_property`` to ``category_id``.
    """
    parsed_df = read_json_fields(activity_log, "props", {category_property: INTEGER})
    return filter_usable_events(
        parsed_df.selectExpr(
            "unix_seconds(ts) AS unix_time",
            f"{category_property} AS category_id",
            "user_id AS ip",
            "event_type",
        )
    )
