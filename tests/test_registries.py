"""Tests for TTL expiry in the keyed registry and the set registries."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from botsieve import Settings
from botsieve.operators.keyed_registry import (
    apply_first_write_wins,
    apply_last_write_wins,
    scan_prefixes,
)
from botsieve.operators.set_registry import (
    get_current_members,
    get_members_by_generation,
)
from botsieve.sinks.registry_table import RegistryLog, RegistrySnapshots
from tests.support import make_df, rows


def make_writes_df(spark, *times, key="bot_a"):
    return make_df(
        spark, "key_writes", [(time, key, f"at {time}", time, 600) for time in times]
    )


def test_rejected_writes_do_not_extend_ttl(spark):
    entries = apply_first_write_wins(
        make_writes_df(spark, 0, 10, 590, 600, 610, 1_190, 1_200)
    )
    assert rows(entries, "written_at", "expires_at", "refused_writes") == [
        (0, 600, 2),
        (600, 1_200, 2),
        (1_200, 1_800, 0),
    ]


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_first_write_wins_matches_sequential_replay_for_any_arrow_batch_size(
    spark, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(3)
    writes = [
        (
            write_id,
            rng.choice("aaaabcdé"),
            "",
            rng.randrange(-200, 200),
            rng.choice([0, 1, 5, 90]),
        )
        for write_id in range(1_000)
    ]
    current_entries, rejected_counts = {}, {}
    for write_id, key, _, time, ttl in sorted(
        writes, key=lambda write: (write[3], write[0])
    ):
        if ttl == 0:
            continue
        if key in current_entries and time < current_entries[key][1]:
            rejected_counts[current_entries[key][0]] += 1
        else:
            current_entries[key], rejected_counts[write_id] = (write_id, time + ttl), 0
    entries = apply_first_write_wins(make_df(spark, "key_writes", writes))
    assert dict(rows(entries, "write_id", "refused_writes")) == rejected_counts


def test_write_at_expiry_is_not_an_overwrite(spark):
    history = apply_last_write_wins(make_writes_df(spark, 0, 599, 1_199))
    assert rows(history, "valid_from", "valid_to", "ended_by") == [
        (0, 599, "overwrite"),
        (599, 1_199, "expiry"),
        (1_199, 1_799, "expiry"),
    ]


def test_prefix_scan_matches_literally_and_returns_only_live_entries(spark):
    writes = make_writes_df(spark, 0).unionByName(make_writes_df(spark, 0, key="botxa"))
    remaining_ttls = {
        now: rows(scan_prefixes(writes, now), "ip", "seconds_left")
        for now in (-1, 0, 599, 600)
    }
    assert remaining_ttls == {-1: [], 0: [("a", 600)], 599: [("a", 1)], 600: []}


@pytest.mark.parametrize(
    "replace_live, accepted, value",
    [
        (False, [0, 600, 1_200], "at 600"),
        (True, [0, 10, 590, 600, 610, 1_200], "at 610"),
    ],
)
def test_registry_log_keeps_state_across_batches(
    spark, tmp_path, replace_live, accepted, value
):
    registry = RegistryLog(spark, str(tmp_path), replace_live=replace_live)
    for batch_id, times in enumerate([(0,), (10,), (590, 600), (610, 1_200)]):
        writes = make_writes_df(spark, *times).withColumn(
            "expires_at", F.col("written_at") + 600
        )
        registry.write(batch_id, writes, earliest=times[0])
    assert rows(registry.read(), "written_at") == [(time,) for time in accepted]
    assert rows(registry.lookup("bot_", 700), "summary") == [(value,)]
    assert (
        rows(registry.lookup("stat_", 700))
        == rows(registry.lookup("bot_", 1_800))
        == []
    )


def test_snapshot_merge_is_idempotent_and_atomic(spark, tmp_path):
    registry = RegistrySnapshots(spark, str(tmp_path))
    live_entries = [("live", "old", 101, None), ("pinned", "old", None, None)]
    initial_entries = [("expired", "old", 100, None), *live_entries]
    registry.replace(spark.createDataFrame(initial_entries, registry.schema))
    keys = ["absent", "expired", "live", "pinned"]
    data = [(write_id, key, "new", 100, 5) for write_id, key in enumerate(keys)]
    writes = make_df(spark, "key_writes", data)

    with pytest.raises(PySparkException, match="staged"):
        registry.merge(
            writes.withColumn("summary", F.raise_error("staged").cast("string"))
        )
    assert rows(registry.read()) == initial_entries

    for _ in range(2):
        registry.merge(writes)
        new_entries = [("absent", "new", 105, 0), ("expired", "new", 105, 1)]
        assert rows(registry.read()) == new_entries + live_entries


def test_each_add_refreshes_set_ttl(spark):
    member_times = [("a", 0), ("b", 500), ("a", 500), ("c", 1_100)]
    writes = [
        (write_id, "bots", *member_time)
        for write_id, member_time in enumerate(member_times)
    ]
    assert rows(get_members_by_generation(make_df(spark, "set_writes", writes))) == [
        ("bots", 0, "a", 0, 2, 1_100),
        ("bots", 0, "b", 500, 1, 1_100),
        ("bots", 1_100, "c", 1_100, 1, 1_700),
    ]


def test_bot_and_statistics_sets_have_separate_ttls(spark):
    writes = [
        (0, name, f"at {time}", time)
        for name in ("bots", "statistics")
        for time in (0, 50)
    ]
    settings = Settings(statistics_ttl=50, bot_ttl=51)
    members = get_current_members(make_df(spark, "set_writes", writes), settings)
    assert rows(members, "set_name", "summary", "expires_at") == [
        ("bots", "at 0", 101),
        ("bots", "at 50", 101),
        ("statistics", "at 50", 100),
    ]
