"""Broadcast and salted joins for facts that can't be pre-aggregated and may have skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    LongType,
    StringType,
    StructType,
)

from botsieve.session import get_shuffle_partitions
from botsieve.workspace import materialize

BROADCAST_LIMIT_OPTION = "spark.botsieve.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_COUNTERS_PER_TASK = 20


def _row_size_sql(schema: StructType) -> str:
    """Return a SQL expression for an upper bound on a row's in-memory size in bytes."""
    terms = [str(8 * (len(schema) + 1))]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0) + 8L")
        elif (
            isinstance(field.dataType, ArrayType)
            and field.dataType.elementType == LongType()
        ):
            terms.append(f"9L * coalesce(array_size(`{field.name}`), 0) + 16L")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"can't bound the size of nested column {field.name}")
    return " + ".join(terms)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting hot keys to spread them across the shuffle partitions.

    A key is hot if it holds more than one partition's share of the facts. A top-k sketch finds hot
    keys in an extra pass, and only their lookup rows are replicated. The salt comes from the input
    partition id, which is stable across task retries and also spreads exact duplicate rows.
    """
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in on))
    top_keys, total_rows = (
        facts.select(key_hash.alias("key"))
        .selectExpr(
            f"approx_top_k(key, {n_partitions}, {n_partitions * _COUNTERS_PER_TASK})",
            "count(*)",
        )
        .first()
    )
    is_hot = key_hash.isin(
        [key for key, count in top_keys if count * n_partitions > total_rows]
    )
    salt = F.when(is_hot, F.spark_partition_id() % n_partitions).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_partitions - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn("_salt", all_salts).hint("merge")
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """The smaller side of a join, materialized once and measured to choose a join strategy.

    A lookup within the broadcast limit is broadcast, which avoids shuffling the facts and therefore
    any skew. A larger one uses a shuffle join with salted hot keys.
    """

    def __init__(self, rows: DataFrame) -> None:
        observation = Observation()
        size_bytes = F.expr(f"coalesce(sum({_row_size_sql(rows.schema)}), 0) AS size")
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_OPTION, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.rows = materialize(rows.observe(observation, size_bytes))
        self.is_small = observation.get["size"] <= int(limit)

    def join(self, facts: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
        """Join ``facts`` to this lookup. Supports inner, left, left semi and left anti joins."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), on, how)
        if facts.isStreaming:
            # A stream's hot keys aren't known in advance, so rely on AQE to handle the skew.
            return facts.join(self.rows.hint("merge"), on, how)
        return salted_join(facts, self.rows, on, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` through a single-use ``Lookup``."""
    return Lookup(lookup).join(facts, on, how)
