"""Source tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a directory.

Schemas are declared rather than inferred, so batch and streaming reads are consistent. BIGINT times
are epoch seconds, and timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.events import filter_usable_events
from botsieve.workspace import Folder

# Moved files keep their modification time. With the default maxFileAge, a stream would skip any
# file more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

SCHEMAS = {
    # Parsed but unvalidated events. Rows with the same event_id are duplicates.
    "ad_events": """event_id bigint, unix_time bigint, category_id bigint, ip string,
        event_type string, arrived_at timestamp""",
    # Raw records from the log topic.
    "topic_records": """partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary,
        arrived_at timestamp""",
    # Files from the spool directory, one row per line.
    "log_lines": "file_name string, line_no bigint, line_text string, landed_at timestamp",
    # Offsets committed by the topic's consumer groups.
    "offset_commits": """commit_id bigint, group_id string, partition_id bigint, next_offset bigint,
        committed_at timestamp""",
    # Partial aggregates from edge collectors, not yet merged.
    "partial_stats": """partial_id bigint, ip string, window_start bigint, event_count bigint,
        click_count bigint, view_count bigint, categories array<bigint>""",
    # Commands sent to the keyed registry and to the set registries.
    "key_writes": """write_id bigint, reg_key string, summary string, written_at bigint,
        ttl_seconds int""",
    "set_writes": "write_id bigint, set_name string, summary string, written_at bigint",
    # Snapshot of the keyed registry; entries with a null expires_at never expire.
    "registry_snapshot": "reg_key string, summary string, expires_at bigint",
    # Prefix lookups against the keyed registry.
    "lookup_requests": "request_id bigint, key_prefix string, asked_at bigint",
    # Labels assigned by analysts; is_bot is null while undecided.
    "ip_labels": "ip string, is_bot boolean, review_round int",
    # Candidate detector settings; a null limit disables its rule.
    "rule_profiles": """profile_name string, window_seconds int, event_limit int, ratio_limit int,
        category_limit int""",
    # Product activity log, keyed by user.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, props string",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path, raising if it is missing since a stream would treat it as empty."""
    path = get_table_path(data_dir, name)
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place: all existing files in the first batch, then any new files."""
    return stream_parquet(
        spark, require_table_path(spark, data_dir, name), SCHEMAS[name]
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or directory that may not exist yet.

    The file source requires an existing directory or a glob, so the path is passed as a glob.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    glob_pattern = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(glob_pattern)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable events from the archive."""
    return filter_usable_events(read_table(spark, data_dir, "ad_events"))


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the usable events from the archive."""
    return filter_usable_events(stream_table(spark, data_dir, "ad_events"))
