"""Parse log lines and topic records into typed events.

The message payload is stored in ``msg_value``, as bytes or text. It is valid if it is a single JSON
object with 64-bit integers ``unix_time`` and ``category_id`` and strings ``ip`` and ``type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.messages import strip_array_framing
from botsieve.operators.events import EVENT_COLUMNS
from botsieve.operators.json_fields import (
    INTEGER,
    TEXT,
    is_simple_json,
    read_json_fields,
)

# The fields of a message, in wire order.
MESSAGE_FIELDS = {
    "unix_time": INTEGER,
    "category_id": INTEGER,
    "ip": TEXT,
    "type": TEXT,
}

_VALIDATION_FLAGS = ("is_event", "is_invalid")


def unframe_lines(lines: DataFrame) -> DataFrame:
    """Add ``msg_value``, the log line without array framing. No line is dropped or validated."""
    return lines.withColumn("msg_value", strip_array_framing(F.col("line_text")))


def has_message() -> Column:
    """Check that ``msg_value`` is not null or empty. Whitespace counts as an (invalid) message."""
    return F.expr("coalesce(octet_length(msg_value), 0) > 0")


def parse_messages(records: DataFrame) -> DataFrame:
    """Add the four nullable event fields and ``is_object``, ``reason`` and ``bad_field``."""
    parsed = read_json_fields(records, "msg_value", MESSAGE_FIELDS)
    return parsed.withColumnRenamed("type", "event_type")


def _is_event(fail_on_invalid: bool) -> Column:
    is_valid = F.isnull("reason")
    if not fail_on_invalid:
        return is_valid
    error_message = F.expr(
        "concat_ws(' ', 'invalid message:', reason, bad_field, try_validate_utf8(msg_value))"
    )
    return F.when(has_message() & ~is_valid, F.raise_error(error_message)).otherwise(
        is_valid
    )


def _is_validated(records: DataFrame) -> bool:
    return {*EVENT_COLUMNS, *_VALIDATION_FLAGS} <= set(records.columns)


def valid_events(records: DataFrame, *, fail_on_invalid: bool = False) -> DataFrame:
    """Return the events parsed from valid messages, preserving the other input columns.

    Empty messages are always skipped. Invalid ones are skipped too and can be retrieved with
    ``invalid_messages``. If ``fail_on_invalid`` is set, the first invalid message fails the job.
    """
    parsed = (
        records.drop(*_VALIDATION_FLAGS)
        if _is_validated(records)
        else parse_messages(records)
    )
    events = parsed.filter(_is_event(fail_on_invalid))
    return events.drop("msg_value", "is_object", "reason", "bad_field")


def validate_messages(
    records: DataFrame, *, fail_on_invalid: bool = False
) -> DataFrame:
    """All records, parsed, for jobs that want both the events and the invalid messages.

    These are marked ``is_event`` and ``is_invalid``; an empty message is neither. Only an invalid
    one keeps its ``msg_value``, so that the rows are cheap to cache. ``valid_events`` and
    ``invalid_messages`` take these rows without parsing them again.
    """
    is_invalid = has_message() & F.isnotnull("reason")
    flags = {"is_event": _is_event(fail_on_invalid), "is_invalid": is_invalid}
    parsed = parse_messages(records).drop("is_object")
    return parsed.withColumns(
        flags | {"msg_value": F.when(is_invalid, F.col("msg_value"))}
    )


def invalid_messages(records: DataFrame) -> DataFrame:
    """Return records whose message is non-empty and invalid, with ``reason`` and ``bad_field``."""
    if _is_validated(records):
        return records.filter("is_invalid").drop(*EVENT_COLUMNS, *_VALIDATION_FLAGS)
    is_simple = is_simple_json(F.col("msg_value").cast("string"), MESSAGE_FIELDS)
    candidates = parse_messages(records.filter(~is_simple & has_message()))
    return candidates.filter("reason IS NOT NULL").select(
        *records.columns, "reason", "bad_field"
    )
