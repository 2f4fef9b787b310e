"""Recover and republish quarantined messages that still contain a complete event."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.messages import encode_message
from botsieve.operators.json_fields import INTEGER
from botsieve.operators.parsing import MESSAGE_FIELDS, valid_events
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.topics import Topic
from botsieve.workspace import Folder

_OFFSET_KEY = ["partition_id", "msg_offset"]
_RECOVERED_SCHEMA = """partition_id bigint, msg_offset bigint, unix_time bigint, category_id bigint,
    ip string, event_type string"""

# Matches braces and string literals in reversed JSON, where escaped quotes precede the backslash.
_REVERSED_TOKEN = re.compile(r'[{}]|"(?:[^"]|"(?=\\))*+"?')
_DIGITS = re.compile("[0-9]{1,18}")
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def _repair_message(message: Column) -> Column:
    """Rebuild the event JSON from a message's trailing object, or return null if there is none.

    Uses a UDF because finding the object's start requires brace matching, which Spark SQL lacks.
    """

    def extract_trailing_object(text: str) -> str:
        depth = 0
        for token in _REVERSED_TOKEN.finditer(text[::-1]):
            depth += {"}": 1, "{": -1}.get(token[0], 0)
            if depth <= 0:
                return text[-token.end() :] if token[0] == "{" else ""
        return ""

    def repair_json(text: str | None) -> str | None:
        try:
            pairs = json.loads(
                extract_trailing_object(text or ""),
                object_pairs_hook=list,
                parse_int=lambda digits: (
                    int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else None
                ),
                parse_constant=int,
            )
        except (ValueError, RecursionError):
            return None
        fields = {name.lower(): value for name, value in pairs if name.isascii()}
        event = {}
        for name, field_type in MESSAGE_FIELDS.items():
            value = fields.get(name)
            if (
                field_type == INTEGER
                and isinstance(value, str)
                and _DIGITS.fullmatch(value)
            ):
                value = int(value)
            event[name] = value if isinstance(value, int | str) else None
        return json.dumps(event)

    def repair_batch(payloads):
        return pa.array(map(repair_json, payloads.to_pylist()), pa.string())

    return F.arrow_udf(repair_batch, "string")(F.try_validate_utf8(message))


def recover_events(invalid: DataFrame) -> DataFrame:
    """The events of invalid messages whose damage leaves nothing to guess.

    That is debris before the object, such as a message that was cut off; field names in another
    case; and integers of up to 18 digits in quotes. Of a repeated field, the last counts.
    """
    repaired = invalid.select(
        *_OFFSET_KEY, _repair_message(F.col("msg_value")).alias("msg_value")
    )
    return valid_events(repaired)


class Redrive:
    """Batch job that appends repairable messages to ``recovered`` and publishes each one once."""

    def __init__(
        self, spark: SparkSession, folder: str, quarantine: BatchTable
    ) -> None:
        self.recovered = BatchTable(spark, f"{folder}/recovered", _RECOVERED_SCHEMA)
        self._published = Folder(spark, f"{folder}/published")
        self._quarantine = quarantine

    def remaining(self) -> DataFrame:
        """Return the quarantined messages not yet recovered, with their raw payloads."""
        return self._quarantine.read().join(
            self.recovered.read(), _OFFSET_KEY, "left_anti"
        )

    def run(self, topic: Topic) -> None:
        self.recovered.commit(
            self.recovered.next_batch_id(), recover_events(self.remaining())
        )
        for batch_id in self.recovered.batch_ids():
            if not self._published.exists(str(batch_id)):
                origin = F.concat_ws(":", *_OFFSET_KEY).alias("origin")
                events = self.recovered.read_batches([batch_id])
                messages = events.select(encode_message().alias("msg_value"), origin)
                topic.publish(messages, self._published.path, batch_id)
                self._published.make(str(batch_id))
