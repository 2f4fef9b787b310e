"""Tests for the CLI, settings and shared working directory."""

import tomllib
from pathlib import Path
from pkgutil import resolve_name
from types import SimpleNamespace

import pytest

from botsieve import DEFAULTS, RuleLimits, Settings
from botsieve.batch.backfill import Backfill
from botsieve.cli.commands import build_parser
from botsieve.cli.options import resolve_endpoints, resolve_settings, resolve_topic
from botsieve.plans.detection import BOT_USERS_SQL
from botsieve.sources.topics import KafkaTopic
from botsieve.workspace import new_folder_path, get_shared_root
from tests.support import (
    assert_matches_sql,
    make_event,
    make_log_text,
    message,
    rows,
    summary,
    write_tables,
)


def parse_cli_args(command_line):
    return build_parser().parse_args(command_line.split())


@pytest.fixture
def command(spark):
    def run_command(command_line):
        args = parse_cli_args(command_line)
        args.run(spark, args)

    return run_command


@pytest.fixture
def spool(tmp_path):
    (tmp_path / "spool").mkdir()
    messages = [message(1), message(2), message(3), message(100, ip="b")]
    (tmp_path / "spool" / "log.json").write_text(make_log_text(messages))
    return tmp_path / "spool"


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(Path(__file__).parents[1] / "settings.example.toml")
        == DEFAULTS
    )


def test_cli_options_override_settings_file(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "bot_ttl = 5\nwindow_seconds = 7\n[limits]\nratio = false\nevents = 0"
    )
    args = parse_cli_args(
        f"detect-by-arrival job --settings {settings_path} --window 3 --category-limit off"
    )
    expected = Settings(window_seconds=3, bot_ttl=5, limits=RuleLimits(0, None, None))
    assert resolve_settings(args) == expected


@pytest.mark.parametrize(
    "setting", [{"window_seconds": 0}, {"bot_ttl": -1}, {"watermark_seconds": -1}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Settings(**setting)


def test_kafka_options():
    args = parse_cli_args(
        "archive job --brokers b:1 --topic t --group g --kafka-option minPartitions 9"
    )
    assert resolve_topic(args) == KafkaTopic(
        "b:1", "t", "g", options={"minPartitions": "9"}
    )


def test_endpoints_use_settings_file_unless_overridden_by_cli(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[endpoints]\nbrokers = "b:1"\ntopic = "t"\ngroup = "g"\nredis = "redis://r"'
    )
    args = parse_cli_args(
        f"detect-by-arrival job --settings {settings_path} --topic other"
    )
    assert resolve_topic(args) == KafkaTopic("b:1", "other", "g")
    assert (
        resolve_endpoints(args).redis == "redis://r"
        and resolve_settings(args) == DEFAULTS
    )


def test_console_entry_point_prints_help(capsys):
    project = tomllib.loads((Path(__file__).parents[1] / "pyproject.toml").read_text())[
        "project"
    ]
    with pytest.raises(SystemExit):
        resolve_name(project["scripts"]["botsieve"])(["--help"])
    assert "detect-by-arrival" in capsys.readouterr().out


def test_prefix_scan_accepts_as_of_time(spark, command, tmp_path):
    data_dir = write_tables(tmp_path / "data", key_writes=[(1, "bot_a", "x", 0, 600)])
    command(f"query registry_prefix_scan {data_dir} --at 599 --output {tmp_path}/live")
    assert rows(spark.read.parquet(f"{tmp_path}/live"), "reg_key", "seconds_left") == [
        ("bot_a", 1)
    ]
    with pytest.raises(SystemExit, match="takes no instant"):
        command(f"query detect_bots {data_dir} --at 599")


@pytest.mark.parametrize(
    "name", ["arrival_window_stats_capped", "merge_partial_stats_capped"]
)
def test_category_sets_are_uncapped_when_category_rule_is_disabled(
    spark, command, tmp_path, name
):
    events = [make_event(i, 0, category=i) for i in range(17)]
    partial_stats = [(i, "a", 0, 1, 0, 1, [i]) for i in range(17)]
    data_dir = write_tables(
        tmp_path / "data", ad_events=events, partial_stats=partial_stats
    )
    command(f"query {name} {data_dir} --category-limit off --output {tmp_path}/stats")
    assert rows(spark.read.parquet(f"{tmp_path}/stats"), "categories") == [
        (list(range(17)),)
    ]


def test_end_to_end_from_log_files_to_lookup(command, tmp_path, spool, capsys):
    topic_args = f"--topic-folder {tmp_path}/topic --once"
    settings_args = "--event-limit 2 --window 5"
    command(
        f"detect-by-event-time {tmp_path}/job --spool {spool} {topic_args} {settings_args}"
    )
    command(f"lookup {tmp_path}/job bot_ --at 5")
    assert f"bot_a  |5         |{summary('a', 3, 0, 3, 1)}" in capsys.readouterr().out


def test_separate_jobs_share_a_topic(spark, command, tmp_path, spool):
    topic_args = f"--topic-folder {tmp_path}/topic --once"
    command(f"ingest {tmp_path}/ingest --spool {spool} {topic_args}")
    command(f"archive {tmp_path}/archive {topic_args}")
    command(f"detect-by-arrival {tmp_path}/job {topic_args} --event-limit 2")
    assert spark.read.parquet(f"{tmp_path}/archive/events").count() == 4
    [(written_at,)] = rows(
        spark.read.parquet(f"{tmp_path}/job/sets/bots"), "written_at"
    )
    command(
        f"members {tmp_path}/job --at {written_at + 600} --output {tmp_path}/expired"
    )
    assert spark.read.parquet(f"{tmp_path}/expired").isEmpty()
    command(
        f"members {tmp_path}/job --at {written_at + 599} --output {tmp_path}/members"
    )
    bots_df = spark.read.parquet(f"{tmp_path}/members").filter("set_name = 'bots'")
    assert rows(bots_df, "summary") == [(summary("a", 3, 0, 3, 1),)]


def test_backfill(spark, command, tmp_path, spool):
    command(f"backfill {tmp_path}/job --spool {spool} --window 60 --event-limit 2")
    verdicts_df = Backfill(spark, f"{tmp_path}/job").verdicts.read()
    assert rows(verdicts_df, "ip", "window_start", "is_bot") == [
        ("a", 0, True),
        ("b", 60, False),
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        ("alerts", "alerts"),
        ("totals", "totals"),
        ("drop-repeats", "events"),
        ("gate", "routed"),
    ],
)
def test_follow_streams_archive_to_output_table(
    spark, command, tmp_path, awkward_data, job, table
):
    command(f"follow {job} {tmp_path} {awkward_data} --once")
    assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()


def test_saved_models_score_ips_and_republished_events(
    spark, command, tmp_path, data_root
):
    data_dir = f"{data_root}/sf0.001"
    topic_args = f"--topic-folder {tmp_path}/topic"
    command(f"train {tmp_path}/models {data_dir}")
    command(
        f"score-addresses {tmp_path}/models {data_dir} --output {tmp_path}/addresses"
    )
    command(f"republish {data_dir} {topic_args}")
    command(f"score-windows {tmp_path}/models {tmp_path}/job {topic_args} --once")
    for output_dir in ("addresses", "job/scores"):
        scores = rows(spark.read.parquet(f"{tmp_path}/{output_dir}"), "bot_score")
        assert (0,) <= min(scores) < (0.5,) < max(scores) <= (1,)


def test_load_store_writes_commands_to_outbox(spark, command, tmp_path, sample_data):
    command(f"load-store {sample_data} --outbox {tmp_path}/outbox")
    commands_df = spark.read.parquet(f"{tmp_path}/outbox").select("command").distinct()
    assert rows(commands_df) == [("SADD",), ("SETNX",)]


def test_queries_accept_settings_only_when_supported(
    spark, command, tmp_path, sample_data
):
    command(
        f"query detect_bots {sample_data} --ratio-limit off --output {tmp_path}/bots"
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/bots").select("by_ratio").distinct()
    ) == [(False,)]
    with pytest.raises(SystemExit, match="takes no detector settings"):
        command(f"query audit_log_files {sample_data} --window 5")


def test_query_specific_defaults_are_preserved(spark, command, tmp_path, sample_data):
    command(f"query detect_bots_in_user_events {sample_data} --output {tmp_path}/bots")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/bots"), sample_data, BOT_USERS_SQL
    )


@pytest.mark.parametrize("name", ["event_time_detector", "stream_drop_repeats"])
def test_streaming_query_raises_on_missing_table(command, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        command(f"query {name} {tmp_path}")


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_folder_path(session, "job").startswith("hdfs:///shared/botsieve/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session({}))
