"""Whitespace-insensitive exact deduplication, using Patricia tries over the full text.

Length and content hash only assign a text to a subtree; the trie checks equality byte by byte.
Spark's external sort streams subtrees to each task in order, so one is in memory while the rest
can spill to disk. The number of subtrees scales with the corpus, not their size. A subtree skewed
by duplicates is salted into parts across tasks, and a second trie merges only their canonical rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from botsieve.llm.kernels.patricia import TrieNode
from botsieve.llm.kernels.words import WHITESPACE
from botsieve.llm.rows import filter_kept_rows, select_keyed_texts
from botsieve.llm.runtime import prepare_workers, checkpoint_and_free_shuffles
from botsieve.operators.joins import join_lookup
from botsieve.session import get_shuffle_partitions

_SUBTREES_PER_TASK = 64
_ROWS_PER_SUBTREE = 1000
_MIN_PART_ROWS = 100
_MAX_PART_ROWS = 50_000
_ROWS_PER_BATCH = 1000
_VERDICT_SCHEMA = pa.schema(
    {
        "row_key": pa.string(),
        "doc_id": pa.int64(),
        "n_chars": pa.int64(),
        "subtree": pa.int64(),
        "part": pa.int64(),
        "content": pa.binary(),
        "group_size": pa.int64(),
        "keep_id": pa.int64(),
        "kept": pa.bool_(),
        "text_sha256": pa.string(),
    }
)


def _plan_subtrees(n_rows: int, n_tasks: int) -> tuple[int, int]:
    """Return the number of subtrees and the row count above which a subtree is split.

    These balance the load across tasks and keep each trie small, even with very few tasks.
    """
    n_subtrees = max(n_tasks * _SUBTREES_PER_TASK, n_rows // _ROWS_PER_SUBTREE)
    return n_subtrees, min(max(n_rows // (2 * n_tasks), _MIN_PART_ROWS), _MAX_PART_ROWS)


def _build_trie_entries(docs: DataFrame, n_subtrees: int) -> DataFrame:
    """Remove whitespace from each text to get its ``content``, and hash that to a ``subtree``."""

    def normalise(batches):
        for batch in batches:
            texts = batch["text"].fill_null("")
            raw_texts = texts.cast(pa.binary()).to_pylist()
            contents = [text.translate(None, WHITESPACE) for text in raw_texts]
            hashes = (
                xxhash.xxh3_64_intdigest(content, len(content)) for content in contents
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "n_chars": pc.utf8_length(texts).cast(pa.int64()),
                    "subtree": pa.array(
                        [value % n_subtrees for value in hashes], pa.int64()
                    ),
                    "content": pa.array(contents, pa.binary()),
                }
            )

    schema = (
        "row_key string, doc_id bigint, n_chars bigint, subtree bigint, content binary"
    )
    return (
        select_keyed_texts(docs)
        .mapInArrow(normalise, schema)
        .withColumn("group_size", F.lit(1))
    )


def _split_skewed_subtrees(entries: DataFrame, share: int) -> DataFrame:
    """Add a ``part`` salt to subtrees with more than ``share`` rows; it is null for the rest.

    The salt includes the input partition id, which is stable on retry, to spread duplicate ids too.
    """
    skewed_subtrees = (
        entries.groupBy("subtree")
        .agg(F.ceil(F.count("*") / share).alias("n_parts"))
        .where("n_parts > 1")
    )
    return (
        join_lookup(entries, skewed_subtrees, ["subtree"], "left")
        .withColumn(
            "part", F.pmod(F.xxhash64("row_key", F.spark_partition_id()), "n_parts")
        )
        .drop("n_parts")
    )


@dataclass(slots=True)
class _DuplicateGroup:
    """A group's canonical row (``owner``), hash and size, stored at a terminal trie node."""

    owner: dict
    sha256: str
    size: int = 0


def _dedup_sort_key(row: dict) -> tuple:
    return -row["n_chars"], row["doc_id"] is None, row["doc_id"] or 0, row["row_key"]


def _deduplicate_subtree(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield a dedup result per row. Canonical rows in salted parts retain content for the merge."""
    trie, members, part_contents = TrieNode(), [], {}
    for row in rows:
        content = row.pop("content")
        terminal = trie.terminal(content)
        if terminal.value is None:
            terminal.value = _DuplicateGroup(row, hashlib.sha256(content).hexdigest())
            if row["part"] is not None:
                part_contents[terminal] = content
        terminal.value.owner = min(terminal.value.owner, row, key=_dedup_sort_key)
        terminal.value.size += row["group_size"]
        members.append((row, terminal))
    for row, terminal in members:
        group = terminal.value
        yield row | {
            "content": part_contents.get(terminal) if row is group.owner else None,
            "group_size": group.size,
            "keep_id": group.owner["doc_id"],
            "kept": row is group.owner,
            "text_sha256": group.sha256,
        }


def _judge(entries: DataFrame, trie_key: list[str]) -> DataFrame:
    """Partition the entries by ``trie_key`` and mark duplicates using one trie per key."""

    def deduplicate_partition(batches):
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        subtrees = (subtree for _, subtree in groupby(rows, itemgetter(*trie_key)))
        results = chain.from_iterable(map(_deduplicate_subtree, subtrees))
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _VERDICT_SCHEMA)

    return (
        entries.repartition(*trie_key)
        .sortWithinPartitions(*trie_key)
        .mapInArrow(deduplicate_partition, from_arrow_schema(_VERDICT_SCHEMA))
    )


def _compute_verdicts(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    n_subtrees, max_rows = _plan_subtrees(
        docs.count(), get_shuffle_partitions(docs.sparkSession)
    )
    entries = _split_skewed_subtrees(_build_trie_entries(docs, n_subtrees), max_rows)
    first_pass = checkpoint_and_free_shuffles(_judge(entries, ["subtree", "part"]))
    merged = _judge(
        first_pass.where("kept AND part IS NOT NULL"), ["subtree"]
    ).selectExpr("text_sha256", "part", "keep_id", "group_size", "kept AS part_wins")
    salted = first_pass.where("part IS NOT NULL").drop(
        "keep_id", "group_size", "content"
    )
    rejoined = join_lookup(salted, merged, ["text_sha256", "part"])
    columns = ["row_key", "doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return (
        first_pass.where("part IS NULL")
        .select(columns)
        .union(
            rejoined.withColumn("kept", F.expr("kept AND part_wins")).select(columns)
        )
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts of any length are compared and hashed with whitespace removed, so null, empty and blank
    texts form one group. Each group keeps the row with the most code points, breaking ties by
    smallest id, nulls last. Identical rows are all counted and returned, but only one is marked
    ``kept``. Other columns are ignored.
    """
    return _compute_verdicts(docs).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with exactly the input columns."""
    return filter_kept_rows(docs, _compute_verdicts(docs))
