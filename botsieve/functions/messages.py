"""The wire format: one JSON object per event, written to log files as one JSON array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_array_framing(line: Column) -> Column:
    """Strip one leading ``[`` and one trailing ``,`` or ``]`` from a line, keeping whitespace."""
    prefix_len = line.startswith("[").cast("int")
    suffix_len = (line.endswith(",") | line.endswith("]")).cast("int")
    return line.substr(prefix_len + 1, F.length(line) - prefix_len - suffix_len)


def encode_message() -> Column:
    """Serialize the event columns as a JSON message."""
    return F.to_json(
        F.struct("unix_time", "category_id", "ip", F.col("event_type").alias("type"))
    )


def is_click() -> Column:
    """Check whether ``event_type`` is exactly ``click``; every other type counts as a view."""
    return F.expr("event_type = 'click'")
