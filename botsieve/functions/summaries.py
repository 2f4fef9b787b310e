"""Format and parse the keys and summary values published to the registries."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry consumers depend on the value format, the key prefixes and the set names.
SUMMARY_FORMAT = "ip: %s, event rate: %d, clickRate: %d, viewRate: %d, categories: %d"
STATISTICS_PREFIX = "stat_"
BOT_PREFIX = "bot_"
STATISTICS_SET = "statistics"
BOT_SET = "bots"

KEY_PREFIXES = (STATISTICS_PREFIX, BOT_PREFIX)

_LABELS = re.split("%[sd]", SUMMARY_FORMAT)[:-1]
_COUNTS = ("event_count", "click_count", "view_count", "category_count")
_SUMMARY_PATTERN = r"(?s)\A{}\z".format(
    SUMMARY_FORMAT.replace("%s", ".*").replace("%d", "[0-9]{1,18}")
)


def _format_summary(*columns: str) -> Column:
    """Concatenate labels and values to avoid parsing the format string for every row."""
    parts = (
        part for label, name in zip(_LABELS, columns) for part in (F.lit(label), name)
    )
    return F.concat(*parts)


def window_summary() -> Column:
    """Format a one-line summary of an IP's window, ending with ``category_count``."""
    return _format_summary("ip", *_COUNTS)


def event_summary() -> Column:
    """Format a one-line summary of a classified event, ending with ``category_id``."""
    return _format_summary(
        "ip", "event_count", "click_count", "view_count", "category_id"
    )


def is_well_formed(summary: Column) -> Column:
    """Check whether the entire string matches the summary format, with counts that fit a bigint."""
    return summary.rlike(_SUMMARY_PATTERN)


def summary_fields(summary: Column) -> dict[str, Column]:
    """Parse a well-formed summary into its IP and four counts, keyed by column name.

    The IP is free text and may contain commas, so fields are located from the end of the string.
    """
    prefix_len = len(_LABELS[0])
    suffix_len = F.length(F.substring_index(summary, ",", -len(_COUNTS))) + 1
    fields = {
        "ip": F.substring(
            summary, prefix_len + 1, F.length(summary) - prefix_len - suffix_len
        )
    }
    for position, name in enumerate(_COUNTS, start=-len(_COUNTS)):
        digits = F.substring_index(F.substring_index(summary, ": ", position), ",", 1)
        fields[name] = digits.try_cast("bigint")
    return fields


def registry_key(prefix: str | Column, ip: Column | str = "ip") -> Column:
    return F.concat(F.lit(prefix), ip)


def matching_prefix(key: Column, prefixes: Sequence[str] = KEY_PREFIXES) -> Column:
    """Return the first literal prefix that ``key`` starts with, or null if none match."""
    return F.coalesce(*(F.when(key.startswith(prefix), prefix) for prefix in prefixes))


def address_from_key(key: Column, prefix: str | Column) -> Column:
    """Extract the IP address from a registry key by stripping its prefix."""
    return F.substr(key, F.length(F.lit(prefix)) + 1)
