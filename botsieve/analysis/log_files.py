"""Quality checks for archived logs, read as ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.joins import join_lookup
from botsieve.operators.parsing import has_message, parse_messages, unframe_lines
from botsieve.workspace import materialize

_LINE_BLOCK_BITS = 17


def audit_files(lines: DataFrame) -> DataFrame:
    """Check each file's enclosing JSON array brackets and count empty, valid and invalid lines."""
    is_valid = F.isnull("reason")
    valid_time = F.when(is_valid, F.col("unix_time"))
    return (
        parse_messages(unframe_lines(lines))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("""min_by(startswith(line_text, '['), line_no)
                   AND max_by(endswith(line_text, ']'), line_no) AS is_framed"""),
            F.count_if(~has_message()).alias("empty_lines"),
            F.count_if(is_valid).alias("valid_lines"),
            F.count_if(has_message() & ~is_valid).alias("invalid_lines"),
            F.min(valid_time).alias("first_time"),
            F.max(valid_time).alias("last_time"),
        )
    )


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Find files with the same line count and order-independent checksum as another file."""
    checksum = F.expr("xxhash64(count(*), bit_xor(xxhash64(line_text))) AS outline")
    checksums = materialize(lines.groupBy("file_name").agg(checksum))
    duplicate_checksums = checksums.groupBy("outline").count().filter("count > 1")
    return join_lookup(checksums, duplicate_checksums, ["outline"], "left_semi").select(
        "file_name"
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` per file, computed by block and ignoring gaps in ``line_no``."""
    with_block = lines.withColumn("block", F.shiftright("line_no", _LINE_BLOCK_BITS))
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        with_block.groupBy("file_name", "block")
        .count()
        .select(
            "file_name", "block", (running_total - F.col("count")).alias("lines_before")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("line_no")
    )
    return with_block.join(offsets, ["file_name", "block"]).withColumn(
        "position", F.col("lines_before") + row_number
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as a file that landed earlier.

    A checksum rules out most files without shuffling their lines. The rest are compared by
    fingerprint: the XOR of each line's SHA-256 of position and text, truncated to 240 bits. Among
    identical files, the original is the first by ``landed_at``, with ties broken by name.
    """
    candidates = join_lookup(
        lines, _find_duplicate_candidates(lines), ["file_name"], "left_semi"
    )
    xor_chunks_sql = ", ".join(
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    fingerprints = materialize(
        _with_line_positions(candidates)
        .withColumn("digest", F.expr("sha2(concat(position, ':', line_text), 256)"))
        .groupBy("file_name")
        .agg(
            F.expr(f"concat_ws('-', {xor_chunks_sql}) AS fingerprint"),
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(struct(landed_at, file_name)).file_name AS original_name")
    )
    return (
        join_lookup(fingerprints, originals, ["fingerprint"])
        .filter("file_name != original_name")
        .select("file_name", "original_name", "line_count")
    )
