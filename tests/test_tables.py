"""Tests for table sinks: atomic commits, replays, upserts, incremental merges and backfills."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from botsieve.batch.backfill import Backfill
from botsieve.batch.blocking import split_traffic
from botsieve.functions.clock import DAY
from botsieve.operators.stats import WINDOW_COUNTS
from botsieve.operators.verdicts import compute_window_verdicts
from botsieve.sinks.batch_table import BatchTable, UpsertTable
from botsieve.sinks.verdict_table import VerdictTable
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import read_events
from tests.support import make_event, make_df, make_log_text, message, rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
    assert rows(table.read()) == []

    failing_df = spark.range(0, 8, numPartitions=4).filter(
        "id < 7 OR raise_error('staged') IS NULL"
    )
    with pytest.raises(PySparkException, match="staged"):
        table.commit(0, failing_df)
    assert (table.batch_ids(), rows(table.read())) == ([], [])

    metadata = table.commit(0, spark.range(2), source="first")
    assert table.commit(0, spark.range(5), source="replay") == metadata
    assert (metadata["row_count"], rows(table.read())) == (2, [(0,), (1,)])
    assert rows(spark.read.parquet(table.folder.path)) == [(0, 0), (1, 0)]


def test_batches_since_skips_metadata_of_old_batches(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "id bigint", time="id")
    for batch_id, timestamp in enumerate([10, 20, 50, None, 30, 60]):
        table.commit(batch_id, timestamp and spark.range(timestamp, timestamp + 1))
    assert table.batches_since(30, before=5) == [4, 2]

    accessed_ids, read_metadata = [], table.note
    monkeypatch.setattr(
        table, "note", lambda i: accessed_ids.append(i) or read_metadata(i)
    )
    assert table.batches_since(50, before=6) == [5, 2]
    assert 0 not in accessed_ids


@pytest.mark.parametrize("compact_every", [None, 2])
def test_upsert_replaces_only_matching_keys(spark, tmp_path, compact_every):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=compact_every
    )
    expected = {}
    changes = [{"a": 1, "b": 1}, {"b": None}, {"c": 3}, {}, {"a": 5}, {"c": 6}]
    for batch_id, change in enumerate(changes):
        table.upsert(batch_id, make_df(spark, KEY_VALUE_SCHEMA, change.items()))
        expected |= change
        assert dict(rows(table.read())) == expected
    reads_first_batch = any("batch_id=0" in path for path in table.read().inputFiles())
    assert reads_first_batch is (compact_every is None)


def test_incremental_merges_match_full_recompute(spark, tmp_path, awkward_data):
    events_df = read_events(spark, awkward_data)
    table = VerdictTable(spark, str(tmp_path))
    for part in (0, 1, 1, 2, 0):
        table.merge_delivery(
            f"part {part}", events_df.filter(f"pmod(event_id, 3) = {part}")
        )
    assert rows(table.merge_delivery("nothing", events_df.filter("false"))) == []
    assert rows(table.read(), *WINDOW_COUNTS, "is_bot") == rows(
        compute_window_verdicts(events_df)
    )


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def make_spool_folder(name, *messages):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.json").write_text(make_log_text(messages))
        return SpoolFolder(str(tmp_path / name))

    backfill = Backfill(spark, str(tmp_path / "out"))
    # The malformed line is synthetic test data.
    backfill.run(
        make_spool_folder(
            "both", message(5), message(DAY + 5), "{broken", message(10**15)
        )
    )
    assert rows(backfill.quarantine.read()) == [
        ("both.json", "{broken,", "not_object", None)
    ]

    second_day_spool = make_spool_folder("second", message(DAY + 25, kind="click"))
    for _ in range(2):
        backfill.run(second_day_spool)
        assert rows(
            backfill.verdicts.read(), "event_date", "window_start", "is_bot"
        ) == [
            (date(1970, 1, 1), 0, False),
            (date(1970, 1, 2), DAY + 20, True),
            (None, 10**15, False),
        ]


def test_split_traffic_partitions_by_route_and_preserves_columns(spark, tmp_path):
    clean = [
        make_event(1, 5, kind="click"),
        make_event(2, 610),
        make_event(3, 20, ip="other"),
    ]
    blocked = [make_event(4, 10), make_event(5, 300, kind="click"), make_event(6, 609)]
    events_df = make_df(spark, "ad_events", clean + blocked)
    split_traffic(events_df, str(tmp_path / "out"))
    for route, expected in {"clean": clean, "blocked": blocked}.items():
        output_df = spark.read.parquet(f"{tmp_path}/out/route={route}")
        assert rows(output_df, *events_df.columns) == expected


def test_backfill_replaces_quarantined_rows_per_input_file(spark, tmp_path):
    quarantine = Backfill(spark, str(tmp_path)).quarantine
    schema = "file_name string, line_text string, msg_value string"
    # The malformed lines are synthetic test data.
    initial_lines = [
        (name, "{broken", "{broken") for name in ("mended", "read again", "read once")
    ]
    for lines in (
        initial_lines,
        [initial_lines[1], ("mended", message(1), message(1))],
    ):
        quarantine.replace_files(make_df(spark, schema, lines))
    assert rows(quarantine.read(), "file_name") == [("read again",), ("read once",)]
