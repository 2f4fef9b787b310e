"""Time expressions over epoch seconds.

Window boundaries use integer arithmetic, so results don't depend on the session time zone and
an out-of-range event time from a producer can't overflow a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The first second of the year 1 and the last second of the year 9999.
CALENDAR_START = -62_135_596_800
CALENDAR_END = 253_402_300_799

MAX_EPOCH_SECOND = 2**63 - 1


def floor_to(seconds: Column | str, step: int | Column) -> Column:
    """Round ``seconds`` down to the start of its epoch-aligned, half-open ``step`` interval."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(step)))


def ceil_to(seconds: Column | str, step: int) -> Column:
    """Round ``seconds`` up to a multiple of ``step``."""
    return floor_to(F.try_add(seconds, F.lit(step - 1)), step)


def arrival_seconds() -> Column:
    """Return ``arrived_at`` truncated to whole epoch seconds."""
    return F.unix_seconds("arrived_at")


def to_timestamp_or_null(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        seconds.between(CALENDAR_START, CALENDAR_END), F.timestamp_seconds(seconds)
    )


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    days = F.floor(seconds / DAY).cast("int")
    return F.when(
        seconds.between(CALENDAR_START, CALENDAR_END), F.date_from_unix_date(days)
    )


def saturating_add_seconds(seconds: Column, duration: int | Column) -> Column:
    """Add ``duration`` to ``seconds``, returning ``MAX_EPOCH_SECOND`` on overflow."""
    return F.coalesce(F.try_add(seconds, F.lit(duration)), F.lit(MAX_EPOCH_SECOND))
