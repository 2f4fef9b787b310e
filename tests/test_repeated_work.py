"""Test that jobs avoid redundant reads and recomputation and handle edge-case rows correctly."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from botsieve.batch.backfill import Backfill
from botsieve.operators.events import filter_usable_events
from botsieve.operators.parsing import validate_messages, invalid_messages, valid_events
from botsieve.operators.stats import WINDOW_COUNTS
from botsieve.plans.detectors import log_files_to_bot_registry
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import read_table
from botsieve.streaming.runner import AVAILABLE_NOW_TRIGGER
from botsieve.streaming.windows import WindowRecorder
from tests.support import (
    ParquetStreamSource,
    make_event,
    epoch_to_datetime,
    make_log_text,
    message,
    get_physical_plan,
    rows,
    write_tables,
)
from tests.test_task_sizes import task_counts


def test_backfill_reads_each_line_once(spark, tmp_path):
    # The malformed lines are synthetic.
    null_ip_message = message(2, ip=None)
    lines = [
        message(1),
        message(1),
        "{broken",
        "{broken",
        "",
        " ",
        null_ip_message,
        message(3, ip=""),
    ]
    spool = tmp_path / "logs"
    spool.mkdir()
    (spool / "odd.json").write_text(make_log_text(lines))
    (spool / "empty.json").touch()
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        read_count.add(1)
        return True

    instrumented_df = (
        SpoolFolder(str(spool)).read(spark).filter(count_read.asNondeterministic()())
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    backfill = Backfill(spark, str(tmp_path / "out"))
    backfill.run(SimpleNamespace(read=lambda session: instrumented_df))

    assert rows(backfill.verdicts.read(), *WINDOW_COUNTS) == [
        ("", 0, 1, 0, 1, 1),
        ("a", 0, 2, 0, 2, 1),
    ]
    assert rows(backfill.quarantine.read()) == [
        ("odd.json", " ,", "not_object", None),
        ("odd.json", f"{null_ip_message},", "missing_field", "ip"),
        ("odd.json", "{broken,", "not_object", None),
        ("odd.json", "{broken,", "not_object", None),
    ]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert read_count.value == len(lines)


def test_prevalidated_and_raw_messages_give_same_results(spark, awkward_data):
    records = read_table(spark, awkward_data, "topic_records")
    for filter_fn in (valid_events, invalid_messages):
        actual = filter_fn(validate_messages(records))
        expected = filter_fn(records)
        assert actual.columns == expected.columns
        assert rows(actual) == rows(expected) != []


def test_batch_computes_totals_once_and_aggregates_only_when_a_window_closes(
    spark, tmp_path
):
    source = ParquetStreamSource(spark, tmp_path / "events", "ad_events")
    recorder = WindowRecorder(spark, str(tmp_path / "job"))

    def run_and_count_stages(*events):
        source.add(*events)
        with task_counts(spark) as counts:
            recorder.start(
                filter_usable_events(source.stream), AVAILABLE_NOW_TRIGGER
            ).wait()
        return sum(count > 0 for count in counts)

    duplicate = make_event(1, 1, kind="click")
    unusable = [make_event(2, 2, ip=None), make_event(3, 3, kind=None)]
    closing_stages = run_and_count_stages(
        duplicate, duplicate, *unusable, make_event(4, 4, ip=""), make_event(5, 20)
    )
    non_closing_stages = [
        run_and_count_stages(duplicate, make_event(6, 20, category=2)),
        run_and_count_stages(),
    ]
    run_and_count_stages(make_event(7, 40))

    assert rows(recorder.windows.read(), *WINDOW_COUNTS, "categories") == [
        ("", 0, 1, 0, 1, 1, [1]),
        ("a", 0, 2, 2, 0, 1, [1]),
        ("a", 20, 2, 0, 2, 2, [1, 2]),
    ]
    # Expected stages: scan, state update, batch totals and an empty write.
    assert max(non_closing_stages) <= 4
    # Closing a window adds a no-data micro-batch: state update, totals, unpacking and counting.
    assert closing_stages <= 8


def test_bot_key_writes_are_aggregated_with_single_shuffle(spark, tmp_path):
    # The malformed lines and the extreme timestamp (which has no valid window start) are synthetic.
    clicks = [(0, "a"), (0, "a"), (10, "a"), (600, "a"), (0, ""), (0, None)]
    clicks += [(-(2**63), "a"), (-(2**63), "never written")]
    texts = [
        *(message(*click, "click") for click in clicks),
        "",
        "{broken",
        message(700, "open"),
    ]
    lines = [
        ("web.json", line_number, text, epoch_to_datetime(0))
        for line_number, text in enumerate(texts)
    ]
    key_writes = log_files_to_bot_registry(
        spark, write_tables(tmp_path / "tables", log_lines=lines)
    )
    plan = get_physical_plan(key_writes)

    assert rows(key_writes) == [("bot_", 1, 1, 10, 610), ("bot_a", 4, 2, 10, 1_210)]
    assert plan.count("Exchange") == 1 and "Join" not in plan
