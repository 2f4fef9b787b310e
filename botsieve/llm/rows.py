"""Join operator results back to the input rows, preserving all input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import Lookup


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a non-null ``row_key`` that only duplicates share."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), _row_key()
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(_row_key(), F.struct("*").alias("row"))


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, which lists every row's ``row_key``.

    Only keys with rows to drop are joined. At most one row is retained for each such key.
    """
    drop_lookup = Lookup(
        keep_flags.groupBy("row_key")
        .agg(F.bool_or("kept").alias("one_stays"), F.count("*").alias("repeats"))
        .filter("NOT one_stays OR repeats > 1")
        .drop("repeats")
    )
    rows = select_keyed_rows(docs)
    retained_rows = drop_lookup.join(rows, ["row_key"], "left_anti")
    if not drop_lookup.rows.filter("one_stays").isEmpty():
        duplicates = (
            drop_lookup.join(rows, ["row_key"]).filter("one_stays").drop("one_stays")
        )
        retained_rows = retained_rows.unionByName(
            duplicates.dropDuplicates(["row_key"])
        )
    return retained_rows.select("row.*")
