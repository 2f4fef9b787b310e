"""Test message parsing against Python's JSON parser. The malformed messages are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from botsieve.functions.messages import encode_message
from botsieve.operators.parsing import invalid_messages, parse_messages, valid_events
from tests.awkward_tables import ADDRESSES, MALFORMED_MESSAGES
from tests.support import make_df, message, rows

FIELD_TYPES = {"unix_time": int, "category_id": int, "ip": str, "type": str}
VALID_MESSAGE = message(1_700_000_000, "10.0.0.1", "click", 3_000_000_000)
EDGE_CASE_MESSAGES = [
    *MALFORMED_MESSAGES,
    *(
        message(time)
        for time in (0, -1, 10**18 - 1, 10**18, 2**63 - 1, -(2**63), -(2**63) - 1)
    ),
    *(message(1, ip) for ip in [*ADDRESSES, "_", "_7", "\x00", "\x7f", "a:"]),
    *(message(1, ip) for ip in (True, {"a": "b"}, ["a"])),
    *(
        VALID_MESSAGE.replace("1700000000", text)
        for text in "01 +1 1.0 1e3 1e999 -0 NaN".split()
    ),
    *(VALID_MESSAGE + suffix for suffix in (" \r\n", ",", "]", "}", ",{}", "\x00")),
    *(VALID_MESSAGE + suffix for suffix in ('],"x":[1', ',{"closing":true}]}')),
    *(prefix + VALID_MESSAGE for prefix in ("\t ", "\ufeff", "[", ",", "/* note */")),
    *(
        VALID_MESSAGE[:-1] + extra + "}"
        for extra in (
            ",",
            ', "ip": "second"',
            ', "ip": null',
            ', "unix_time": "5"',
            ', "ip": {"a": {"b": 1, "b": 2}}',
            ', "relay": {"ip": "other"}',
            ', "_ip": 1, "closing": true, "damage": "x"',
            ', "\\u0069p": "escaped name"',
            ', "note": "raw\ttab"',
            ', "note": "bad \\x escape"',
            ', "note": "' + 'long \\" ' * 40_000 + '"',
        )
    ),
    VALID_MESSAGE.replace('"', "'"),
    VALID_MESSAGE.replace(" ", ""),
    f"[{VALID_MESSAGE}]",
    json.dumps(VALID_MESSAGE),
    '"' + '\\"' * 50_000,
]


def parse_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return False, None, None, None, None, "not_object", None

    def is_valid_field(name):
        value = document.get(name)
        return type(value) is FIELD_TYPES[name] and (
            FIELD_TYPES[name] is str or -(2**63) <= value < 2**63
        )

    invalid_field = next(
        (name for name in FIELD_TYPES if not is_valid_field(name)), None
    )
    reason = invalid_field and (
        "missing_field" if document.get(invalid_field) is None else "wrong_type"
    )
    return (
        True,
        *(document[name] if is_valid_field(name) else None for name in FIELD_TYPES),
        reason,
        invalid_field,
    )


def make_records_df(spark, payloads):
    return make_df(spark, "place int, msg_value binary", enumerate(payloads))


def assert_parses_like_python(spark, payloads):
    parsed = rows(parse_messages(make_records_df(spark, payloads)))
    assert len(parsed) == len(payloads)
    for _, payload, *actual in parsed:
        assert tuple(actual) == parse_in_python(payload), payload[:200]


def test_edge_case_messages_match_python_parser(spark):
    invalid_sequences = (b"\xff", b"\xc3(", b"\xed\xa0\x80")
    invalid_utf8 = [
        VALID_MESSAGE.encode().replace(b"click", sequence)
        for sequence in invalid_sequences
    ]
    assert_parses_like_python(
        spark, [text.encode() for text in EDGE_CASE_MESSAGES] + invalid_utf8
    )


def test_fuzzed_messages_match_python_parser(spark):
    rng = random.Random(1)
    payloads = []
    for _ in range(8_000):
        payload = bytearray(VALID_MESSAGE.encode())
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            replacement = rng.choices(b'{}[]",:\\ \t-.0e_u\xe9', k=rng.randrange(3))
            payload[position : position + rng.randrange(3)] = bytes(replacement)
        payloads.append(bytes(payload))
    assert_parses_like_python(spark, payloads)


def test_records_are_classified_as_valid_invalid_or_empty(spark):
    batch = make_records_df(
        spark,
        [VALID_MESSAGE.encode(), None, b"", b" ", b'{"ip": "\xff"}', b'{"ip": "a"}'],
    )
    assert rows(valid_events(batch)) == [
        (0, 1_700_000_000, 3_000_000_000, "10.0.0.1", "click")
    ]
    assert rows(invalid_messages(batch)) == [
        (3, b" ", "not_object", None),
        (4, b'{"ip": "\xff"}', "not_object", None),
        (5, b'{"ip": "a"}', "missing_field", "unix_time"),
    ]


def test_strict_mode_fails_on_invalid_but_not_on_empty_messages(spark):
    valid_or_empty = [VALID_MESSAGE.encode(), None, b""]
    assert (
        valid_events(
            make_records_df(spark, valid_or_empty), fail_on_invalid=True
        ).count()
        == 1
    )
    with pytest.raises(
        PySparkException, match="invalid message: missing_field unix_time"
    ):
        valid_events(
            make_records_df(spark, [*valid_or_empty, b'{"ip": "a"}']),
            fail_on_invalid=True,
        ).count()


def test_encode_and_parse_round_trip(spark):
    events = [
        (-(2**63), 2**63 - 1, ip, ip[::-1]) for ip in [*ADDRESSES, "\x00\t\u2028"]
    ]
    schema = "unix_time bigint, category_id bigint, ip string, event_type string"
    encoded = make_df(spark, schema, events).select(encode_message().alias("msg_value"))
    assert rows(valid_events(encoded)) == sorted(events)
    for (text,) in rows(encoded):
        assert list(json.loads(text)) == list(FIELD_TYPES) and "\n" not in text
