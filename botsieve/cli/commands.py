"""Find bots in ad clickstreams: ingest logs, run a detector, look up findings or run a query."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from botsieve.batch import publishing
from botsieve.batch.backfill import Backfill
from botsieve.batch.redrive import Redrive
from botsieve.cli.options import (
    AT,
    CONSOLE,
    DATA,
    JOB_FOLDER,
    ONCE,
    SETTINGS_FILE,
    SPOOL,
    STRICT,
    Option,
    resolve_endpoints,
    resolve_timestamp,
    option,
    result_options,
    resolve_settings,
    settings_options,
    resolve_store,
    store_options,
    flag_option,
    resolve_topic,
    topic_options,
    resolve_trigger,
)
from botsieve.learning.labels import split_labels
from botsieve.learning.profiles import build_address_profiles
from botsieve.learning.scoring import AddressModel, WindowModel, train_address_model
from botsieve.operators.events import filter_usable_events
from botsieve.plans.catalogue import QUERIES
from botsieve.session import build_session
from botsieve.settings import DEFAULTS
from botsieve.sinks.console import CONSOLE_ROWS
from botsieve.sources.spool import SpoolFolder
from botsieve.sources.tables import SCHEMAS, read_events, read_table, stream_table
from botsieve.streaming.alerts import EarlyAlerter
from botsieve.streaming.arrival_detector import ArrivalTimeDetector
from botsieve.streaming.event_detector import EventTimeDetector
from botsieve.streaming.gate import EventRouter
from botsieve.streaming.ingest import start_ingest
from botsieve.streaming.intake import TopicIngestor
from botsieve.streaming.late_events import LateEventCollector
from botsieve.streaming.repeats import EventDeduplicator
from botsieve.streaming.runner import processing_time_trigger
from botsieve.streaming.scores import WindowScorer
from botsieve.streaming.sessions import SessionRecorder
from botsieve.streaming.totals import TotalsAggregator
from botsieve.streaming.windows import SlidingDetector, WindowRecorder
from botsieve.workspace import materialize

Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[Command, Sequence[Option]] = {}
_WINDOWED_JOBS = {
    "windows": partial(WindowRecorder, console_rows=CONSOLE_ROWS),
    "sliding": SlidingDetector,
    "sessions": SessionRecorder,
    "late-events": LateEventCollector,
    "alerts": EarlyAlerter,
}


def _command(*options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


@_command(JOB_FOLDER, SPOOL, ONCE, topic_options, SETTINGS_FILE)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Publish the lines of new log files as messages."""
    spool = SpoolFolder(options.spool)
    start_ingest(
        spark, spool, resolve_topic(options), options.folder, resolve_trigger(options)
    ).wait()


@_command(JOB_FOLDER, ONCE, STRICT, topic_options, SETTINGS_FILE)
def archive(spark: SparkSession, options: Namespace) -> None:
    """Store the topic's messages as typed events."""
    ingestor = TopicIngestor(spark, options.folder, strict=options.strict)
    ingestor.start(
        resolve_topic(options).read_stream(spark), resolve_trigger(options)
    ).wait()


@_command(
    JOB_FOLDER,
    ONCE,
    STRICT,
    flag_option("--wall-clock", "cut windows by the job's own clock"),
    option(
        "--commits",
        help="offset commits to resume the group from, such as <job>/commits",
    ),
    store_options,
    topic_options,
    settings_options,
)
def detect_by_arrival(spark: SparkSession, options: Namespace) -> None:
    """Detect bots in arrival-time windows and store the results in two expiring sets."""
    settings = resolve_settings(options)
    commits = None
    if options.commits:
        commits = spark.read.schema(SCHEMAS["offset_commits"]).parquet(options.commits)
    detector = ArrivalTimeDetector(
        spark,
        options.folder,
        settings,
        group_id=resolve_endpoints(options).group,
        wall_clock=options.wall_clock,
        strict=options.strict,
        store=resolve_store(options),
    )
    trigger = resolve_trigger(options, processing_time_trigger(settings.batch_seconds))
    detector.start(resolve_topic(options), trigger, commits).wait()


@_command(
    JOB_FOLDER,
    ONCE,
    STRICT,
    option("--spool", help="also ingest this folder of log files into the topic"),
    CONSOLE,
    flag_option("--replace-live", "let a write replace a live key"),
    store_options,
    topic_options,
    settings_options,
)
def detect_by_event_time(spark: SparkSession, options: Namespace) -> None:
    """Detect bots in event-time windows and store the results as expiring keys."""
    detector = EventTimeDetector(
        spark,
        options.folder,
        resolve_settings(options),
        strict=options.strict,
        replace_live=options.replace_live,
        console_rows=options.console,
        store=resolve_store(options),
    )
    if options.spool:
        # Start from earliest: ingest may publish before the detector fetches the latest offsets.
        topic = resolve_topic(options, startingOffsets="earliest")
        job = detector.start_with_ingest(
            SpoolFolder(options.spool), topic, resolve_trigger(options)
        )
    else:
        job = detector.start(
            resolve_topic(options).read_stream(spark), resolve_trigger(options)
        )
    job.wait()


@_command(
    JOB_FOLDER,
    option("prefix", help="for example bot_ or stat_10.0."),
    AT,
    result_options,
)
def lookup(spark: SparkSession, options: Namespace) -> None:
    """Show the event-time detector's live entries under a key prefix."""
    as_of = resolve_timestamp(options)
    entries = EventTimeDetector(spark, options.folder).registry.lookup(
        options.prefix, as_of
    )
    _output_result(entries.orderBy("reg_key"), options)


@_command(JOB_FOLDER, AT, result_options, settings_options)
def members(spark: SparkSession, options: Namespace) -> None:
    """Show the members of the arrival-time detector's two sets."""
    detector = ArrivalTimeDetector(spark, options.folder, resolve_settings(options))
    _output_result(
        detector.members(resolve_timestamp(options)).orderBy("set_name", "summary"),
        options,
    )


@_command(
    option("job", choices=[*_WINDOWED_JOBS, "totals", "drop-repeats", "gate"]),
    JOB_FOLDER,
    DATA,
    ONCE,
    settings_options,
)
def follow(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job with the event archive as its source."""
    events = stream_table(spark, options.data, "ad_events")
    trigger = resolve_trigger(options)
    match options.job:
        case "gate":
            snapshot = read_table(spark, options.data, "registry_snapshot")
            job = EventRouter(spark, options.folder).start(events, snapshot, trigger)
        case "drop-repeats":
            job = EventDeduplicator(spark, options.folder).start(events, trigger)
        case "totals":
            job = TotalsAggregator(spark, options.folder).start(
                filter_usable_events(events), trigger
            )
        case name:
            windowed_job = _WINDOWED_JOBS[name](
                spark, options.folder, resolve_settings(options)
            )
            job = windowed_job.start(filter_usable_events(events), trigger)
    job.wait()


@_command(JOB_FOLDER, SPOOL, settings_options)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Reprocess a folder of historical log files into a verdict table."""
    Backfill(spark, options.folder, resolve_settings(options)).run(
        SpoolFolder(options.spool)
    )


@_command(JOB_FOLDER, topic_options, SETTINGS_FILE)
def redrive(spark: SparkSession, options: Namespace) -> None:
    """Republish the repairable messages in a job's quarantine."""
    quarantine = TopicIngestor(spark, options.folder).quarantine
    Redrive(spark, f"{options.folder}/redrive", quarantine).run(resolve_topic(options))


@_command(DATA, topic_options, SETTINGS_FILE)
def republish(spark: SparkSession, options: Namespace) -> None:
    """Republish archived events to the topic."""
    publishing.republish_events(
        read_events(spark, options.data), resolve_topic(options)
    )


@_command(DATA, store_options, settings_options)
def load_store(spark: SparkSession, options: Namespace) -> None:
    """Populate an empty lookup store from the stored key writes and set adds."""
    store = resolve_store(options)
    if store is None:
        raise SystemExit("name a store with --redis, --outbox or the settings file")
    keys, sets = (
        read_table(spark, options.data, name) for name in ("key_writes", "set_writes")
    )
    publishing.load_store(keys, sets, store, resolve_settings(options))


@_command(option("models", help="new folder for the models"), DATA, settings_options)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train the address and window models, and print the address model's holdout metrics."""
    events = read_events(spark, options.data)
    settings = resolve_settings(options)
    labels = split_labels(read_table(spark, options.data, "ip_labels"))
    WindowModel.train(events, labels, settings).save(f"{options.models}/window")
    profiles = materialize(build_address_profiles(events, settings))
    train_address_model(profiles, labels, f"{options.models}/address")
    spark.read.json(f"{options.models}/address/quality").show()


@_command(
    option("models", help="folder made by train"),
    DATA,
    result_options,
    settings_options,
)
def score_addresses(spark: SparkSession, options: Namespace) -> None:
    """Score the addresses in the event archive with the saved model, highest bot score first."""
    profiles = build_address_profiles(
        read_events(spark, options.data), resolve_settings(options)
    )
    scored = AddressModel.load(f"{options.models}/address/model").score(profiles)
    _output_result(scored.orderBy("bot_score", ascending=False), options)


@_command(
    option("models", help="folder made by train"),
    JOB_FOLDER,
    ONCE,
    topic_options,
    settings_options,
)
def score_windows(spark: SparkSession, options: Namespace) -> None:
    """Score the topic's windows with the saved model as they close."""
    scorer = WindowScorer(spark, options.folder, resolve_settings(options))
    records = resolve_topic(options).read_stream(spark)
    scorer.start(records, f"{options.models}/window", resolve_trigger(options)).wait()


@_command(
    option("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"),
    DATA,
    option(
        "--at", type=int, metavar="EPOCH_SECOND", help="the instant of a registry scan"
    ),
    result_options,
    settings_options,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over the stored tables."""
    query_fn = QUERIES[options.name]
    parameters = inspect.signature(query_fn).parameters
    if options.at is not None:
        if "instant" not in parameters:
            raise SystemExit(f"{options.name} takes no instant")
        query_fn = partial(query_fn, instant=options.at)
    if settings_param := parameters.get("settings"):
        query_fn = partial(
            query_fn, settings=resolve_settings(options, settings_param.default)
        )
    elif resolve_settings(options) != DEFAULTS:
        raise SystemExit(f"{options.name} takes no detector settings")
    _output_result(query_fn(spark, options.data), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="botsieve", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("botsieve").setLevel(logging.INFO)
    options.run(build_session(master=options.master), options)
