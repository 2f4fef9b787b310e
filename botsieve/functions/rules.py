"""Bot detection rules, expressed as boolean columns over per-IP window statistics.

Rules read ``event_count``, ``click_count``, ``view_count`` and ``category_count``. A value equal
to its limit is not flagged, a null limit disables the rule, and rules never evaluate to null.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.settings import RuleLimits

Limit = int | Column | None


def _exceeds(metric: Column, limit: Limit) -> Column:
    return F.coalesce(metric > limit, F.lit(False))


def click_view_ratio() -> Column:
    """Return clicks per view using integer division, or null if there are no views."""
    return F.expr("click_count div nullif(view_count, 0)")


def too_many_events(limit: Limit) -> Column:
    return _exceeds(F.col("event_count"), limit)


def has_no_views(ratio_limit: Limit) -> Column:
    """Flag windows with no views, where the ratio is undefined, even if there is only one click."""
    return F.expr("view_count <=> 0") & F.isnotnull(F.lit(ratio_limit))


def too_many_clicks(limit: Limit) -> Column:
    """Flag a truncated click/view ratio above ``limit``; a limit of 3 flags 8:2 but not 7:2."""
    return _exceeds(click_view_ratio(), limit)


def too_many_categories(limit: Limit) -> Column:
    return _exceeds(F.col("category_count"), limit)


def named_rules(
    event_limit: Limit, ratio_limit: Limit, category_limit: Limit
) -> dict[str, Column]:
    """Return the four standard rules keyed by name. Limits may be numbers or columns."""
    return {
        "rate": too_many_events(event_limit),
        "no_views": has_no_views(ratio_limit),
        "ratio": too_many_clicks(ratio_limit),
        "spread": too_many_categories(category_limit),
    }


def standard_rules(limits: RuleLimits) -> dict[str, Column]:
    """Return the four standard rules keyed by name, using the configured limits."""
    return named_rules(limits.events, limits.ratio, limits.categories)


def any_of(rules: Iterable[Column]) -> Column:
    """Combine rules with logical OR; an empty iterable evaluates to false."""
    return reduce(operator.or_, rules, F.lit(False))


def is_bot(limits: RuleLimits) -> Column:
    """Evaluate the standard rules on statistics aggregated from events.

    A window never has more categories than events, so the category rule is omitted when the event
    rule makes it redundant. Spark then prunes the distinct count and its shuffle from the plan.
    For stored counts that may be inconsistent, use ``any_of`` on ``standard_rules``.
    """
    category_limit = limits.categories if limits.spread_decides else None
    return any_of(named_rules(limits.events, limits.ratio, category_limit).values())
