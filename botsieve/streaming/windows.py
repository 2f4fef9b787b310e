"""Event-time windows over a stream of events, each emitted once when the watermark passes.

The watermark is the maximum event time so far minus ``watermark_seconds``. A window that ends at
or before it is closed: it is emitted, its state is evicted, and its late events are dropped.

State store overhead is per row, and most IPs send only one or two events per window. Events in
open windows are therefore buffered in *buckets*: a few rows per window for each task that read
them. A bucket is written once and never grows, and a hot window's buckets are spread across all
partitions. All buckets of a window close in the same batch, where they are first aggregated into
``cells``: counters per window, IP and category. Any 64-bit event time is supported; see ``strays``
for out-of-range handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.rules import is_bot
from botsieve.operators.stats import (
    WINDOW_KEY,
    collect_categories,
    build_event_counters,
    sum_counters,
)
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.sinks.console import show_batch
from botsieve.streaming.runner import ZERO_INTERVAL_TRIGGER, Job, Trigger
from botsieve.streaming.strays import (
    CLOCK_OFFSET_SECONDS,
    ClosedRowsHandler,
    clock_to_epoch_seconds,
    for_closed_rows,
    is_in_time_range,
    with_watermark,
)

COUNTS_SCHEMA = (
    "event_count bigint, click_count bigint, view_count bigint, category_count bigint"
)
WINDOW_SCHEMA = f"""ip string, window_start bigint, window_end bigint, {COUNTS_SCHEMA},
    is_bot boolean"""
WINDOW_WITH_CATEGORIES_SCHEMA = f"{WINDOW_SCHEMA}, categories array<bigint>"

_BUCKETS_PER_TASK = 8
_BUCKET_FIELDS = ("ip", "category_id", "click_count")
_CLOSED_EVENTS_PER_TASK = 250_000


def _aggregate_in_range_buckets(
    events: DataFrame, settings: Settings, slide: int
) -> DataFrame:
    durations = (settings.window_seconds, slide, CLOCK_OFFSET_SECONDS % slide)
    window_start = clock_to_epoch_seconds("window.start")
    bucket_key = {
        "batch_time": F.unix_millis(F.current_timestamp()),
        "task": F.spark_partition_id(),
        "share": F.pmod(F.xxhash64(*events.columns), F.lit(_BUCKETS_PER_TASK)),
    }
    return (
        with_watermark(events, settings)
        .withColumns({**bucket_key, **build_event_counters()})
        .withColumn(
            "window",
            F.window("clock", *(f"{seconds} seconds" for seconds in durations)),
        )
        .filter(is_in_time_range(window_start))
        .groupBy("window", *bucket_key)
        .agg(
            F.count("*").alias("event_count"),
            F.collect_list(F.struct(*_BUCKET_FIELDS)).alias("events"),
        )
        .withColumns({"window_start": window_start, "is_stray": F.lit(False)})
        .drop("window", *bucket_key)
    )


def _build_out_of_range_counts(
    events: DataFrame, duration: int, slide: int
) -> DataFrame:
    """Return counters per event and out-of-range window. ``window_start`` is null on underflow."""
    min_offset = f"pmod(unix_time, {slide})"
    offsets = f"filter(sequence({min_offset}, {min_offset} + {duration}, {slide}), depth -> depth < {duration})"
    return (
        events.filter(~is_in_time_range(F.col("unix_time"), duration))
        .withColumn("depth", F.explode(F.expr(offsets)))
        .select(
            F.expr("try_subtract(unix_time, depth) AS window_start"),
            F.expr(f"try_add(unix_time, {duration} - depth) AS closes_at"),
            "unix_time",
            "ip",
            "category_id",
            *(count.alias(name) for name, count in build_event_counters().items()),
        )
        .filter(F.isnull("window_start") | ~is_in_time_range(F.col("window_start")))
    )


def _sum_category_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("window_start", "closes_at", "ip", "category_id").agg(
        *sum_counters()
    )


def _unpack_closed_buckets(closed: DataFrame, n_events: int) -> DataFrame:
    """Explode closed buckets and sum them with out-of-range rows by window, IP and category."""
    parallelism = closed.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, n_events), n_events // _CLOSED_EVENTS_PER_TASK + 1
    )
    return (
        closed.withColumn("event", F.explode_outer("events"))
        .select(
            "window_start",
            *(F.coalesce(f"event.{name}", name).alias(name) for name in _BUCKET_FIELDS),
            F.expr("if(event IS NULL, event_count, 1) AS event_count"),
        )
        .repartition(n_partitions, *WINDOW_KEY)
        .withColumn("view_count", F.expr("event_count - click_count"))
        .groupBy(*WINDOW_KEY, "category_id")
        .agg(*sum_counters())
    )


def _classify_windows(cells: DataFrame, settings: Settings) -> DataFrame:
    return (
        cells.groupBy("window_start", "ip")
        .agg(
            *sum_counters(), F.count("*").alias("category_count"), collect_categories()
        )
        .withColumn("window_end", F.col("window_start") + settings.window_seconds)
        .withColumn("is_bot", is_bot(settings.limits))
    )


def for_closed_windows(
    events: DataFrame,
    settings: Settings,
    handler: ClosedRowsHandler,
    checkpoint: str,
    trigger: Trigger,
    slide_seconds: int | None = None,
) -> Job:
    """Classify the windows closed by each batch and pass them to ``handler``.

    Uses tumbling windows unless ``slide_seconds`` is set. The ``categories`` array is computed only
    if the handler uses it.
    """

    def classify_batch(cells: DataFrame, batch_id: int, event_time: int | None) -> None:
        handler(_classify_windows(cells, settings), batch_id, event_time)

    slide = slide_seconds or settings.window_seconds
    in_range_df = _aggregate_in_range_buckets(events, settings, slide)
    out_of_range_df = _build_out_of_range_counts(events, settings.window_seconds, slide)
    return for_closed_rows(
        in_range_df,
        out_of_range_df,
        _sum_category_counts,
        classify_batch,
        settings,
        checkpoint,
        trigger,
        _unpack_closed_buckets,
    )


class WindowRecorder:
    """Appends each IP's closed tumbling windows, with their categories, to ``windows``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        *,
        console_rows: int = 0,
    ) -> None:
        self.windows = BatchTable(
            spark, f"{folder}/windows", WINDOW_WITH_CATEGORIES_SCHEMA
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._settings = settings
        self._console_rows = console_rows

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        return for_closed_windows(
            events, self._settings, self._store, self._checkpoint, trigger
        )

    def _store(self, closed: DataFrame, batch_id: int, event_time: int | None) -> None:
        self.windows.commit(batch_id, closed)
        show_batch(self.windows, batch_id, self._console_rows)


class SlidingDetector:
    """Detects bots over sliding windows, catching bursts that span a window boundary."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        slide_seconds: int = 5,
    ) -> None:
        schema = f"ip string, window_start bigint, {COUNTS_SCHEMA}"
        self.bots = BatchTable(spark, f"{folder}/bots", schema)
        self._checkpoint = f"{folder}/checkpoint"
        self._settings = settings
        self._slide_seconds = slide_seconds

    def start(self, events: DataFrame, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> Job:
        return for_closed_windows(
            events,
            self._settings,
            self._store,
            self._checkpoint,
            trigger,
            self._slide_seconds,
        )

    def _store(self, closed: DataFrame, batch_id: int, event_time: int | None) -> None:
        self.bots.commit(batch_id, closed.filter("is_bot"))
