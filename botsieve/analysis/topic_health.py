"""Topic and consumer health checks that never sort or buffer an entire topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.joins import join_lookup
from botsieve.operators.parsing import has_message, invalid_messages
from botsieve.sources.topics import get_committed_offsets

_MILLISECOND_BLOCK_BITS = 18


def _count_totals_and_offset_gaps(records: DataFrame) -> DataFrame:
    """Compute per-partition totals and count offset gaps without sorting.

    Offsets are packed into a bitmap of 64-bit words. Each run of consecutive offsets has exactly
    one offset with no predecessor. A word's top bit carries into the next word, where it acts as
    the predecessor of the lowest bit.
    """
    sums = [
        F.sum(name).alias(name)
        for name in ("record_count", "empty_records", "payload_bytes")
    ]
    bounds = [
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    bitmaps = records.groupBy(
        "partition_id", F.expr("shiftright(msg_offset, 6) AS word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"),
        F.struct(
            F.count("*").alias("record_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(~has_message()).alias("empty_records"),
            F.expr("coalesce(sum(octet_length(msg_value)), 0)").alias("payload_bytes"),
        ).alias("totals"),
    )
    return (
        bitmaps.selectExpr(
            "partition_id",
            """stack(2, word, bits, shiftleft(bits, 1), totals,
                        word + 1, 0L, shiftrightunsigned(bits, 63), NULL)
               AS (word, present, preceded, totals)""",
        )
        .select("*", "totals.*")
        .groupBy("partition_id", "word")
        .agg(
            F.expr("bit_count(bit_or(present) & ~bit_or(preceded)) AS runs"),
            *sums,
            *bounds,
        )
        .groupBy("partition_id")
        .agg(F.expr("sum(runs) - 1 AS gap_count"), *sums, *bounds)
    )


def _compute_max_arrival_gaps(records: DataFrame) -> DataFrame:
    """Compute each partition's longest inter-arrival gap, within and then across time blocks."""

    def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
        previous_end = F.lag("last_at").over(
            Window.partitionBy(*keys).orderBy("first_at")
        )
        return (
            spans.withColumn(
                "pause", F.greatest("pause", F.col("first_at") - previous_end)
            )
            .groupBy(*keys)
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("pause").alias("pause"),
            )
        )

    millisecond_spans = (
        records.groupBy(
            "partition_id", F.unix_millis("arrived_at").alias("millisecond")
        )
        .agg(
            F.expr("min(unix_micros(arrived_at)) AS first_at"),
            F.expr("max(unix_micros(arrived_at)) AS last_at"),
            F.expr("if(count(*) > 1, 0L, NULL) AS pause"),
        )
        .withColumn("block", F.shiftright("millisecond", _MILLISECOND_BLOCK_BITS))
    )
    block_spans = merge_spans(millisecond_spans, "partition_id", "block")
    return merge_spans(block_spans, "partition_id").selectExpr(
        "partition_id", "pause div 1000 AS longest_pause_ms"
    )


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report each partition's size, missing offsets, empty payloads and longest arrival gap."""
    return (
        _count_totals_and_offset_gaps(records)
        .join(_compute_max_arrival_gaps(records), "partition_id")
        .selectExpr(
            "partition_id",
            "record_count",
            "first_offset",
            "last_offset",
            "last_offset - first_offset - (record_count - 1) AS missing_offsets",
            "gap_count",
            "empty_records",
            "payload_bytes",
            "longest_pause_ms",
        )
    )


def find_strict_mode_failures(records: DataFrame) -> DataFrame:
    """Per partition: where a reader that refuses invalid messages halts, and what waits behind."""
    failures = (
        invalid_messages(records)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("halt_offset"),
            F.count("*").alias("invalid_messages"),
        )
    )
    # Every message before the first invalid one is valid, so this pass can skip parsing.
    is_parsed = F.expr(
        "has_message AND (halt_offset IS NULL OR msg_offset < halt_offset)"
    )
    return (
        records.select("partition_id", "msg_offset", has_message().alias("has_message"))
        .transform(join_lookup, failures, ["partition_id"], "left")
        .groupBy("partition_id")
        .agg(
            F.max("halt_offset").alias("halt_offset"),
            F.count_if(is_parsed).alias("parsed_events"),
            F.expr("count_if(msg_offset > halt_offset) AS waiting_records"),
            F.expr("coalesce(max(invalid_messages), 0) AS invalid_messages"),
        )
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the records each consumer group would read from each partition on restart.

    Offsets have gaps, so lag is a record count rather than an offset difference. A group with no
    commit on a partition starts at the end offset and has zero lag there.
    """
    lag = (
        join_lookup(records, get_committed_offsets(commits), ["partition_id"])
        .withColumn(
            "unread_at", F.expr("if(msg_offset >= next_offset, arrived_at, NULL)")
        )
        .groupBy("group_id", "partition_id", "next_offset")
        .agg(
            F.count("unread_at").alias("lag_records"),
            F.min("unread_at").alias("unread_at"),
        )
    )
    group_ids = commits.select(F.collect_set("group_id")).scalar()
    return (
        records.groupBy("partition_id")
        .agg(F.expr("max(msg_offset) + 1 AS end_offset"))
        .withColumn("group_ids", group_ids)
        .withColumn("group_id", F.explode("group_ids"))
        .join(lag, ["group_id", "partition_id"], "left")
        .selectExpr(
            "group_id",
            "partition_id",
            "next_offset IS NOT NULL AS has_commit",
            "coalesce(next_offset, end_offset) AS next_offset",
            "coalesce(lag_records, 0) AS lag_records",
            "unix_seconds(unread_at) AS oldest_unread_at",
        )
    )
