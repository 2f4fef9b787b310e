"""Shared CLI options and helpers that resolve them to settings, topics, stores and triggers."""

from __future__ import annotations

import time
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from typing import Any

from botsieve.settings import DEFAULTS, Endpoints, RuleLimits, Settings
from botsieve.sinks.console import CONSOLE_ROWS
from botsieve.sinks.store import OutboxStore, RedisStore, Store
from botsieve.sources.topics import FolderTopic, KafkaTopic, Topic
from botsieve.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
)

Option = Callable[[ArgumentParser], object]

_DURATIONS = {
    "--window": "window_seconds",
    "--watermark": "watermark_seconds",
    "--batch-interval": "batch_seconds",
    "--statistics-ttl": "statistics_ttl",
    "--bot-ttl": "bot_ttl",
}
_LIMITS = {
    "--event-limit": "events",
    "--ratio-limit": "ratio",
    "--category-limit": "categories",
}


def option(name: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(name, **kwargs)


def flag_option(name: str, help_text: str) -> Option:
    return option(name, action="store_true", help=help_text)


JOB_FOLDER = option(
    "folder", help="the job's own folder, for its checkpoints and outputs"
)
DATA = option("data", help="folder of the stored tables")
SPOOL = option("--spool", required=True, help="folder of log files")
SETTINGS_FILE = option(
    "--settings", metavar="FILE", help="TOML file; single options override it"
)
AT = option("--at", type=int, metavar="EPOCH_SECOND", help="default: now")
ONCE = flag_option("--once", "stop when the backlog is processed")
STRICT = flag_option(
    "--strict", "fail on an invalid message instead of setting it aside"
)
CONSOLE = option(
    "--console",
    nargs="?",
    type=int,
    const=CONSOLE_ROWS,
    default=0,
    metavar="ROWS",
    help="print each batch of closed windows, by default up to %(const)s rows",
)


def result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=CONSOLE_ROWS, help="how many rows to print"
    )
    parser.add_argument("--output", help="write all rows to this new folder instead")


def _parse_limit(text: str) -> int | None:
    return None if text == "off" else int(text)


def settings_options(parser: ArgumentParser) -> None:
    SETTINGS_FILE(parser)
    group = parser.add_argument_group("detector settings", argument_default=SUPPRESS)
    for flag, name in _DURATIONS.items():
        help_text = f"default: {getattr(DEFAULTS, name)}"
        group.add_argument(flag, dest=name, type=int, metavar="SECONDS", help=help_text)
    for flag, name in _LIMITS.items():
        help_text = f"default: {getattr(DEFAULTS.limits, name)}"
        group.add_argument(
            flag, dest=name, type=_parse_limit, metavar="N|off", help=help_text
        )


def _get_overrides(options: Namespace, config_cls: type) -> dict[str, Any]:
    field_names = (field.name for field in fields(config_cls))
    return {name: getattr(options, name) for name in field_names if name in options}


def resolve_settings(options: Namespace, defaults: Settings = DEFAULTS) -> Settings:
    """Load settings from the settings file or the defaults, then apply CLI overrides."""
    base = Settings.from_toml(options.settings) if options.settings else defaults
    limits = replace(base.limits, **_get_overrides(options, RuleLimits))
    return replace(base, **_get_overrides(options, Settings), limits=limits)


def resolve_endpoints(options: Namespace) -> Endpoints:
    """Load endpoints from the settings file or the defaults, then apply CLI overrides."""
    base = Endpoints.from_toml(options.settings) if options.settings else Endpoints()
    return replace(base, **_get_overrides(options, Endpoints))


def resolve_timestamp(options: Namespace) -> int:
    return int(time.time()) if options.at is None else options.at


def topic_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    for name in ("brokers", "topic", "group"):
        help_text = f"default: {getattr(Endpoints, name)}"
        group.add_argument(f"--{name}", default=SUPPRESS, help=help_text)
    group.add_argument(
        "--partitions", type=int, default=1, help="how many the topic has at least"
    )
    group.add_argument(
        "--kafka-option", nargs=2, action="append", metavar=("KEY", "VALUE")
    )
    group.add_argument("--topic-folder", help="use this folder instead of a broker")


def resolve_topic(options: Namespace, **kafka_defaults: str) -> Topic:
    if options.topic_folder:
        return FolderTopic(options.topic_folder)
    endpoints = resolve_endpoints(options)
    conf = kafka_defaults | dict(options.kafka_option or [])
    return KafkaTopic(
        endpoints.brokers, endpoints.topic, endpoints.group, options.partitions, conf
    )


def store_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--redis", metavar="URL", default=SUPPRESS, help="send the findings here"
    )
    group.add_argument(
        "--outbox", metavar="FOLDER", help="collect the store's commands here"
    )


def resolve_store(options: Namespace) -> Store | None:
    if options.outbox:
        return OutboxStore(options.outbox)
    url = resolve_endpoints(options).redis
    return RedisStore.at(url) if url else None


def resolve_trigger(
    options: Namespace, default: Trigger = ZERO_INTERVAL_TRIGGER
) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if options.once else default
