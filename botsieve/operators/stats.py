"""Compute statistics per IP address and tumbling window, from events or partial statistics.

The window is part of every grouping key. Regardless of an address's event volume, a task holds at
most one row for it per window and category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.categories import as_set, set_size
from botsieve.functions.clock import floor_to
from botsieve.functions.messages import is_click
from botsieve.sizing import repartition_by_keys

WINDOW_KEY = ["ip", "window_start"]
COUNTERS = ["event_count", "click_count", "view_count"]
WINDOW_COUNTS = [*WINDOW_KEY, *COUNTERS, "category_count"]


def count_events() -> list[Column]:
    """Return aggregates that count events, clicks and views, including duplicate events."""
    event_count = F.count("*")
    click_count = F.count_if(is_click())
    return [
        event_count.alias("event_count"),
        click_count.alias("click_count"),
        (event_count - click_count).alias("view_count"),
    ]


def build_event_counters() -> dict[str, Column]:
    """Return the event, click and view counters for a single event row."""
    flags = (F.lit(True), is_click(), ~is_click())
    return {
        name: flag.cast("bigint") for name, flag in zip(COUNTERS, flags, strict=True)
    }


def sum_counters() -> list[Column]:
    """Return aggregates that sum the existing event, click and view counters."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNTERS]


def count_categories() -> Column:
    """Return an aggregate that counts distinct categories exactly, without collecting a list."""
    return F.expr("count(DISTINCT category_id) AS category_count")


def collect_categories() -> Column:
    """Return an aggregate that collects the distinct categories in ascending order."""
    return F.expr("sort_array(collect_set(category_id)) AS categories")


def assign_windows(
    events: DataFrame,
    window_seconds: int | Column,
    time_col: Column | str = "unix_time",
) -> DataFrame:
    """Add ``window_start``. Pass the arrival time as ``time_col`` to ignore the senders' clocks."""
    return events.withColumn("window_start", floor_to(time_col, window_seconds))


def count_by(events: DataFrame, *keys: str) -> DataFrame:
    """Count events, clicks, views and distinct categories per group."""
    return (
        repartition_by_keys(events, *keys)
        .groupBy(*keys)
        .agg(*count_events(), count_categories())
    )


def compute_window_counts(
    events: DataFrame, window_seconds: int, time_col: Column | str = "unix_time"
) -> DataFrame:
    """Compute the counts used by the bot rules, per IP address and window."""
    return count_by(assign_windows(events, window_seconds, time_col), *WINDOW_KEY)


def compute_window_stats(
    events: DataFrame, window_seconds: int, time_col: Column | str = "unix_time"
) -> DataFrame:
    """Like ``compute_window_counts``, plus the exact ``categories`` so rows can be merged later."""
    return (
        assign_windows(events, window_seconds, time_col)
        .groupBy(*WINDOW_KEY)
        .agg(*count_events(), collect_categories())
        .withColumn("category_count", set_size("categories"))
    )


def compute_capped_window_stats(
    events: DataFrame,
    window_seconds: int,
    category_limit: int | None,
    time_col: Column | str = "unix_time",
) -> DataFrame:
    """Like ``compute_window_stats``, keeping only the ``category_limit + 1`` smallest categories.

    That is enough to evaluate the category rule, and the full set is never held in memory. The
    counters remain exact. If ``category_limit`` is None, all categories are kept.
    """
    if category_limit is None:
        return compute_window_stats(events, window_seconds, time_col)
    category_stats = (
        assign_windows(events, window_seconds, time_col)
        .groupBy(*WINDOW_KEY, "category_id")
        .agg(*count_events())
    )
    window_spec = Window.partitionBy("window_start", "ip")
    smallest_categories = F.expr(
        f"collect_list(if(place <= {category_limit + 1}, category_id, NULL))"
    )
    return (
        category_stats.withColumn(
            "place", F.row_number().over(window_spec.orderBy("category_id"))
        )
        .select(
            *WINDOW_KEY,
            *(F.sum(name).over(window_spec).alias(name) for name in COUNTERS),
            F.sort_array(smallest_categories.over(window_spec)).alias("categories"),
            "place",
        )
        .filter("place = 1")
        .drop("place")
        .withColumn("category_count", set_size("categories"))
    )


def _explode_categories(partials: DataFrame) -> DataFrame:
    """Explode ``categories``, keeping each partial's counters only on its first output row."""
    exploded = partials.selectExpr(
        "*", "posexplode_outer(categories) AS (place, category_id)"
    )
    first_row_counters = {
        name: F.expr(f"if(place > 0, 0, {name})") for name in COUNTERS
    }
    return exploded.withColumns(
        {**first_row_counters, "partial_count": F.expr("if(place > 0, 0, 1)")}
    )


def merge_stats(partials: DataFrame) -> DataFrame:
    """Merge partial statistics per IP address and window: sum counters and union categories.

    The category lists are exploded first, so a group's memory usage depends on its distinct
    categories rather than its number of partials.
    """
    return (
        _explode_categories(partials)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("partial_count").alias("partial_count"),
            *sum_counters(),
            collect_categories(),
        )
        .withColumn("category_count", set_size("categories"))
    )


def merge_stats_capped(partials: DataFrame, category_limit: int | None) -> DataFrame:
    """Merge partials with the same result as folding ``bounded_union`` in ``partial_id`` order.

    No fold is executed. The set stops changing at the partial that takes the running union over
    the limit. If that partial exceeds the limit on its own, the result is its set; otherwise it is
    the union up to and including it. Both cases are derived from the first partial that contains
    each category. If ``category_limit`` is None, all categories are kept.
    """
    if category_limit is None:
        return merge_stats(partials).drop("partial_count")
    flagged_partials = partials.withColumn(
        "categories", as_set("categories")
    ).withColumn(
        "oversized_id",
        F.expr(f"if(size(categories) > {category_limit}, partial_id, NULL)"),
    )
    category_stats = (
        _explode_categories(flagged_partials)
        .groupBy(*WINDOW_KEY, "category_id")
        .agg(
            *sum_counters(),
            F.expr(
                "min(partial_id) FILTER (WHERE category_id IS NOT NULL) AS first_id"
            ),
            F.expr("min(oversized_id) AS first_oversized_id"),
        )
    )
    window_spec = (
        Window.partitionBy(*WINDOW_KEY)
        .orderBy(F.asc_nulls_last("first_id"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_retained = F.expr("""CASE WHEN deciding_id IS NULL THEN true
                WHEN deciding_id = earliest_oversized_id THEN first_oversized_id = deciding_id
                ELSE first_id <= deciding_id END""")
    return (
        category_stats.withColumns(
            {
                "deciding_id": F.nth_value("first_id", category_limit + 1).over(
                    window_spec
                ),
                "earliest_oversized_id": F.min("first_oversized_id").over(window_spec),
            }
        )
        .withColumn("category_id", F.when(is_retained, F.col("category_id")))
        .groupBy(*WINDOW_KEY)
        .agg(*sum_counters(), collect_categories())
        .withColumn("category_count", set_size("categories"))
    )
