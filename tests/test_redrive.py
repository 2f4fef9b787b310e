"""Tests for repairing and redriving quarantined messages. All malformed messages are synthetic."""

import pytest

from botsieve.batch.redrive import Redrive
from botsieve.operators.parsing import valid_events
from botsieve.plans.messages import redrive_quarantined_messages
from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.intake import QUARANTINE_SCHEMA
from tests.support import (
    fail_once,
    make_df,
    epoch_to_datetime,
    message,
    rows,
    write_tables,
)

VALID_MESSAGE = message(7)
RECOVERABLE_MESSAGES = {
    VALID_MESSAGE[:40] + message(1, ip='}{"\\'): (1, 1, '}{"\\', "view"),
    VALID_MESSAGE + message(2, ip="é") + " \n": (2, 1, "é", "view"),
    VALID_MESSAGE.replace('"ip"', '"IP"'): (7, 1, "a", "view"),
    message("007", category="9" * 18): (7, 10**18 - 1, "a", "view"),
    message(None)[:-1]
    + ', "Unix_Time": -3, "more": {"unix_time": 4}}': (-3, 1, "a", "view"),
}
UNRECOVERABLE_MESSAGES = [
    VALID_MESSAGE + "x",
    VALID_MESSAGE[:-1],
    f"[{VALID_MESSAGE}]",
    f'{{"wrapped": {VALID_MESSAGE}}}',
    *map(message, ("9" * 19, "-1", "", "７", 1.0, 2**63, None, True, float("nan"))),
    message("7", ip=5),
    message("7")[:-1] + ', "TYPE": null}',
    "{" * 50_000,
    " ",
]


def test_recovers_only_unambiguous_messages(spark, tmp_path):
    payloads = [
        text.encode()
        for text in (*RECOVERABLE_MESSAGES, *UNRECOVERABLE_MESSAGES, VALID_MESSAGE)
    ] + [b"\xff" + VALID_MESSAGE.encode()]
    records = [
        (0, offset, None, payload, epoch_to_datetime(0))
        for offset, payload in enumerate([*payloads, None])
    ]
    recovered = redrive_quarantined_messages(
        spark, write_tables(tmp_path, topic_records=records)
    )
    assert rows(recovered) == [
        (0, offset, *fields)
        for offset, fields in enumerate(RECOVERABLE_MESSAGES.values())
    ]


def test_retry_after_crash_publishes_exactly_once(spark, tmp_path, monkeypatch):
    quarantine = BatchTable(spark, f"{tmp_path}/quarantine", QUARANTINE_SCHEMA)
    quarantined_rows = [
        (0, 1, "wrong_type", "unix_time", message("7").encode()),
        (0, 2, "", None, b"\xff"),
    ]
    quarantine.commit(0, make_df(spark, QUARANTINE_SCHEMA, quarantined_rows))
    redrive = Redrive(spark, f"{tmp_path}/job", quarantine)
    topic = FolderTopic(f"{tmp_path}/topic")
    fail_once(monkeypatch, FolderTopic, "publish", after=True)
    with pytest.raises(RuntimeError):
        redrive.run(topic)
    redrive.run(topic)
    assert rows(valid_events(topic.read(spark)), "unix_time", "msg_key") == [(7, None)]
    assert rows(redrive.remaining()) == quarantined_rows[1:]
