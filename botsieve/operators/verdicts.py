"""Apply the bot rules to statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.rules import any_of, is_bot
from botsieve.operators.stats import COUNTERS, compute_window_counts
from botsieve.settings import DEFAULTS, RuleLimits, Settings


def apply_rules(stats: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``by_<name>`` flag for each rule, and ``is_bot``, which is true if any rule matches.

    Any boolean column over the statistics can serve as a rule.
    """
    flags = {f"by_{name}": rule for name, rule in rules.items()}
    return stats.withColumns({**flags, "is_bot": any_of(rules.values())})


def compute_window_verdicts(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    time_col: Column | str = "unix_time",
) -> DataFrame:
    """Compute the counts and the ``is_bot`` flag for each IP address and window."""
    counts = compute_window_counts(events, settings.window_seconds, time_col)
    return counts.withColumn("is_bot", is_bot(settings.limits))


def find_bot_windows(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    time_col: Column | str = "unix_time",
) -> DataFrame:
    """Return the counts for windows in which an IP address triggers a bot rule."""
    return (
        compute_window_verdicts(events, settings, time_col)
        .filter("is_bot")
        .drop("is_bot")
    )


def add_window_verdict(
    category_stats: DataFrame, window_col: str, limits: RuleLimits, output_col: str
) -> DataFrame:
    """Add the window-level verdict to each row, without joining back to the events.

    Each input row holds the counters for an ``ip``, a ``category_id`` and the window starting at
    ``window_col``, possibly at a finer grain. The added struct ``output_col`` holds ``is_bot`` and
    ``is_first``, which is true for one row per IP address and window.
    """
    window_spec = Window.partitionBy(window_col, "ip")
    ordered_window = window_spec.orderBy("category_id")
    totals = category_stats.select(
        F.struct("*").alias("cell"),
        "ip",
        window_col,
        (F.row_number().over(ordered_window) == 1).alias("is_first"),
        F.dense_rank().over(ordered_window).alias("category_rank"),
        *(F.sum(counter).over(window_spec).alias(counter) for counter in COUNTERS),
    ).withColumn("category_count", F.max("category_rank").over(window_spec))
    return totals.select(
        "cell.*", F.struct(is_bot(limits).alias("is_bot"), "is_first").alias(output_col)
    )
