"""Reprocess historical log files into a table of window statistics and verdicts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.clock import to_utc_date
from botsieve.operators.joins import join_lookup
from botsieve.operators.parsing import (
    validate_messages,
    invalid_messages,
    unframe_lines,
    valid_events,
)
from botsieve.operators.verdicts import compute_window_verdicts
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable, PartitionOverwriteTable
from botsieve.sources.spool import SpoolFolder

_VERDICT_SCHEMA = """ip string, window_start bigint, event_date date, event_count bigint,
    click_count bigint, view_count bigint, category_count bigint, is_bot boolean"""
_QUARANTINE_SCHEMA = (
    "file_name string, line_text string, reason string, bad_field string"
)


class FileQuarantine(BatchTable):
    """Quarantine table of each log file's invalid lines, as of the latest run that read it."""

    def replace_files(self, messages: DataFrame) -> None:
        # A marker row with a null reason records that a file was read, even if it is now all valid.
        file_markers = messages.select("file_name").distinct()
        rows = invalid_messages(messages).unionByName(
            file_markers, allowMissingColumns=True
        )
        # Invalid lines are rare, so rebalance to avoid writing one small file per input task.
        self.commit(self.next_batch_id(), rows.hint("rebalance"))

    def read(self) -> DataFrame:
        batches = self.read_batches(self.batch_ids())
        markers_by_file = batches.filter("reason IS NULL").groupBy("file_name")
        latest = markers_by_file.agg(F.max("batch_id").alias("batch_id"))
        invalid = batches.filter("reason IS NOT NULL")
        return join_lookup(
            invalid, latest, ["file_name", "batch_id"], "left_semi"
        ).drop("batch_id")


class Backfill:
    """Batch job that classifies an entire log folder at once, so there are no late events.

    ``verdicts`` is partitioned by the window's UTC date. A run overwrites the partitions it has
    events for in one commit and leaves the others unchanged. In ``quarantine``, it replaces the
    invalid lines of the files that it reads.

    Each line is read and parsed once. The parsed fields are persisted to executor disk until both
    tables are written; the raw text is kept only for invalid lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.verdicts = PartitionOverwriteTable(
            spark, f"{folder}/verdicts", _VERDICT_SCHEMA, "event_date"
        )
        self.quarantine = FileQuarantine(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self._spark = spark
        self._settings = settings

    def run(self, logs: SpoolFolder) -> None:
        parsed = validate_messages(unframe_lines(logs.read(self._spark)))
        messages = parsed.withColumn(
            "line_text", F.when(F.col("is_invalid"), F.col("line_text"))
        )
        # Build before persisting: tasks are sized from the input files, which a cached plan hides.
        verdicts = compute_window_verdicts(valid_events(messages), self._settings)
        messages.persist(StorageLevel.DISK_ONLY)
        try:
            # Write verdicts first, or the quarantine's two scans would race to populate the cache.
            self.verdicts.replace_partitions(
                verdicts.withColumn("event_date", to_utc_date(F.col("window_start")))
            )
            self.quarantine.replace_files(messages)
        finally:
            messages.unpersist()
